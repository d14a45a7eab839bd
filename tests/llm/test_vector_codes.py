"""Vector codes against plain k-means over all distances."""

import numpy as np
import pytest

from quiltline.llm import jobs, vector_codes

SCHEMA = "vec_id bigint, label int, embedding array<float>"


def plain_codes(rows, parts, entries, rounds):
    rows = sorted(rows)
    x = np.floor(np.array([r[1] for r in rows], np.float64) * 4096).astype(np.int64).reshape(len(rows), parts, -1)
    books = x[:entries].swapaxes(0, 1).copy()
    for step in range(rounds + 1):
        apart = ((x[:, :, None] - books) ** 2).sum(3)
        own = apart.argmin(2)
        if step == rounds:
            return {r[0]: ("".join(f"{e:02x}" for e in o), int(a.min(1).sum())) for r, o, a in zip(rows, own, apart)}, books
        for p in range(parts):
            for e in range(books.shape[1]):
                mine = x[own[:, p] == e, p]
                if len(mine):
                    books[p, e] = mine.sum(0) // len(mine)


@pytest.mark.parametrize("count, entries, spread", [(900, 16, 0.1), (300, 16, 0.0005), (9, 16, 1.0), (1, 16, 1.0), (700, 40, 3.0)])
def test_codes_equal_plain_k_means(spark, count, entries, spread):
    rng = np.random.default_rng(count)
    centres = rng.normal(0, 0.3, (12, 24))
    vectors = np.float32(centres[rng.integers(0, 12, count)] + rng.normal(0, spread, (count, 24)))
    vectors[count // 2:count // 2 + count // 4] = vectors[count // 3]  # many copies, so that distances tie
    rows = [(int(i), v.tolist()) for i, v in zip(rng.permutation(count * 3)[:count], vectors)]
    expected, books = plain_codes(rows, 4, entries, 5)
    table = spark.createDataFrame([(i, None, v) for i, v in rows], SCHEMA).repartition(3)
    codes, learned = vector_codes.encode_vectors(table, ["vec_id"], parts=4, entries=entries, rounds=5)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == expected
    assert np.array_equal(learned, books)


def test_unusable_vectors_have_no_code(spark, tmp_path):
    good = [0.5] * 8 + [-0.25] * 8
    rows = [(1, 1, good), (2, None, good), (3, None, None), (4, 1, [float("nan")] + good[1:]), (5, 1, good[1:] + [None]),
            (6, 1, [float("-inf")] + good[1:]), (7, 2, []), (8, None, [0.5] * 16), (None, 1, good)]
    (spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as near", "'y' as row", "1 as error", "2 as code")
     .write.parquet(str(tmp_path / "embeddings.parquet")))
    found = jobs.code_embeddings(spark, str(tmp_path)).collect()
    assert {r.vec_id for r in found} == {1, 2, 8, None}
    assert {r.error for r in found} == {0} and {r.label_error for r in found} == {0}
    assert {r.code for r in found if r.vec_id != 8} == {"00" * 8}


def test_no_vectors_and_uneven_vectors(spark):
    none = spark.createDataFrame([(1, 1, None)], SCHEMA)
    codes, books = vector_codes.encode_vectors(none, ["vec_id"])
    assert codes.count() == 0 and books.size == 0
    uneven = spark.createDataFrame([(1, 1, [0.5] * 8), (2, 1, [0.5] * 16)], SCHEMA)
    with pytest.raises(Exception, match="differ in length"):
        vector_codes.encode_vectors(uneven, ["vec_id"])
