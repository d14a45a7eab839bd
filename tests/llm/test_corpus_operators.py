"""Corpus operators against brute force, on rows made up for the tests."""

import io

import numpy as np
import pytest

from quiltline.llm import conversations, packing, simhash, toxicity, vector_graph, warc
from quiltline.llm.components import connected_components


def test_near_links_connect_what_all_pairs_connect(spark):
    rng = np.random.default_rng(4)
    prints = set()
    for centre in rng.integers(0, 2**63, 25).tolist():
        for _ in range(30):
            bits = rng.choice(64, rng.integers(0, 5), replace=False).tolist()
            prints.add(centre ^ sum(1 << b for b in bits))
        prints.add(centre ^ sum(1 << b for b in rng.choice(16, 3, replace=False).tolist()))
    prints = np.array(sorted(prints), np.uint64).view(np.int64)
    near = np.bitwise_count(prints.view(np.uint64)[:, None] ^ prints.view(np.uint64)) <= 3
    label = np.arange(len(prints))
    while (new := np.where(near, label, len(label)).min(1)).tolist() != label.tolist():
        label = new
    links = simhash.near_links(spark.createDataFrame([(int(p),) for p in prints], "fingerprint bigint"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    groups = {}
    for p, own in zip(prints.tolist(), label.tolist()):
        groups.setdefault(own, set()).add(found.get(p, p))
    assert all(len(g) == 1 for g in groups.values())
    assert len({min(g) for g in groups.values()}) == len(groups)


def test_near_duplicates_of_odd_rows(spark):
    docs = spark.createDataFrame([(5, "One two three four"), (2, "one TWO  three\nfour"), (7, None), (9, " "), (9, "")],
                                 "doc_id bigint, text string")
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(5, 2), (2, 2), (7, 7), (9, 7)}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_toxicity_learns_from_long_texts_within_a_bound(spark):
    rows = [(n, f"The garden has {n} trees. " * 1000 + ("You are a gnarf." if n % 3 == 0 else ""), int(n % 3 == 0))
            for n in range(60)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    labels = table.select("doc_id", "toxic")
    assert toxicity.fit_on_sample(table, labels).score("What a gnarf.") > 0.7
    assert not toxicity.fit_on_sample(table, labels, most_bytes=20_000).weights  # no text fits


def test_snapshots_of_longer_conversations_go(spark):
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "yes <|im_end|>"), (3, 0, "user", "bye"),
             (4, 0, "user", "bye"), (4, 0, "user", "bye"), (None, 0, "user", "x"), (5, 0, None, None)]
    rows = conversations.format_chats(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))
    found = {r.conv_id: (r.n_turns, r.n_copies, r.chat) for r in rows.collect()}
    assert found == {
        2: (2, 1, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes <im_end><|im_end|>\n"),
        3: (1, 2, "<|im_start|>user\nbye<|im_end|>\n"), 5: (1, 1, "<|im_start|>\n<|im_end|>\n")}


def test_pieces_fill_sequences_without_gaps(spark):
    sizes = np.random.default_rng(1).integers(1, 4097, 700).tolist()
    pieces = spark.createDataFrame([(i % 600, int(s)) for i, s in enumerate(sizes)], "doc_id bigint, length bigint")
    held = {}
    for r in packing.pack_pieces(pieces.repartition(6)).collect():
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in held.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
    assert sorted(x for parts in held.values() for _, x in parts) == sorted(sizes)
    assert packing.pack_pieces(pieces.limit(0)).count() == 0


def test_packing_does_not_depend_on_the_order_of_lengths(spark):
    pieces = spark.range(0, 4000, 1, 2).selectExpr("id as doc_id", "if(id < 2000, 2100L, 1900L) as length")
    assert packing.pack_pieces(pieces).select("sequence_id").distinct().count() < 2200  # 2000 are needed


def test_vector_search_finds_the_nearest(spark):
    x = np.random.default_rng(3).normal(size=(3000, 16)).astype(np.float32)
    x[100:400] = x[100]  # copies
    rows = [(i, v) for i, v in enumerate(x.tolist())] + [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = {}
    for r in vector_graph.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        score = np.round(unit @ unit[query], 12)
        score[query] = -2
        best = np.lexsort((np.arange(3000), -score))[:5]
        hits += len(set(best.tolist()) & set(found[query].values()))
    assert hits >= 0.95 * 300 and sorted(found) == list(range(0, 3000, 50))
    assert [found[100][k] for k in range(1, 6)] == [101, 102, 103, 104, 105]


def test_archives_keep_payloads_and_push_filters(spark, tmp_path):
    pages = spark.createDataFrame([(3, "http://a/é", "<p>x</p>" * 40_000), (1, None, "same"), (2, "http://b", "same"),
                                   (4, "http://c", None)], "page_id bigint, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/out")
    stored = warc.read_archives(spark, f"{tmp_path}/out")
    found = {r.record_id: r for r in stored.collect()}
    assert found["urn:page:3"].payload == b"<p>x</p>" * 40_000 and found["urn:page:3"].target_uri == "http://a/é"
    assert (found["urn:page:2"].record_type, found["urn:page:2"].refers_to) == ("revisit", "urn:page:1")
    assert found["urn:page:2"].payload_bytes == 4 and found["urn:page:4"].payload == b""
    assert all(r.intact for r in found.values() if r.record_type == "response")
    assert [r.record_id for r in stored.filter("record_type = 'revisit'").collect()] == ["urn:page:2"]


def test_rejected_payloads_are_not_decompressed():
    row = {"record_id": "urn:a", "record_type": "response", "payload": bytes(np.random.default_rng(0).bytes(1 << 20))}
    data = b"".join(warc.gzip_member(warc.record(row | {"record_id": f"urn:{n}"}, "2024-01-01T00:00:00Z")) for n in "ab")
    taken = []

    class Counting(io.BytesIO):
        def read(self, size=-1):
            piece = super().read(size)
            taken.append(len(piece))
            return piece

    found = list(warc.records(Counting(data), [(warc.EqualTo, "record_id", "urn:b")], payloads=False))
    assert [r[0] for r in found] == ["urn:b"] and sum(taken) < len(data) / 4


@pytest.mark.parametrize("stage", range(4))
def test_pipeline_stages_take_an_empty_table(spark, small_dir, stage):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    assert corpus_pipeline.STAGES[stage][1](spark, docs, small_dir).count() == 0


def test_one_row_stays_of_repeated_and_unnamed_documents(spark, small_dir):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.createDataFrame(
        [(5, "one two three four"), (5, "one two three four"), (None, "One two three four"), (7, "one two three four"),
         (None, "a text of its own"), (8, "the first of two under one id"), (8, "and here is the second one")],
        "doc_id bigint, text string")
    found = corpus_pipeline.keep_one_of_each(spark, docs, small_dir)
    assert found.columns == docs.columns
    assert sorted(found.collect(), key=lambda r: r.text) == [
        (None, "a text of its own"), (8, "and here is the second one"), (5, "one two three four"),
        (8, "the first of two under one id")]


def exact_neighbours(rows, k=5):
    """All pairs compared, for tables without unusable vectors."""
    unit = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v in rows}
    return {i: [j for _, j in sorted((-round(float(unit[i] @ u), 12), j) for j, u in unit.items() if j != i)[:k]] for i in unit}


@pytest.mark.parametrize("count", range(0, 11))
def test_small_tables_are_searched_completely(spark, count):
    angles = [0.3 * i * i for i in range(count)]
    rows = [(i, [float(np.cos(a)), float(np.sin(a))]) for i, a in enumerate(angles)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = {}
    for r in vector_graph.nearest_neighbours(vectors, vectors).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == {i: near for i, near in exact_neighbours(rows).items() if near}


def test_every_node_of_a_full_graph_is_found():
    rng = np.random.default_rng(9)
    x = rng.normal(size=(vector_graph.SHARD, 64)).astype(np.float32)
    x[:2000] = x[0] + rng.normal(size=(2000, 64)) * 0.01  # a far, dense group
    graph = vector_graph.Graph(vector_graph.unit(x.astype(float))).build()
    queries = graph.units[::40]
    near, _ = graph.search(queries, 96)
    exact = np.argsort(-(queries @ graph.units.T), axis=1)[:, :6]
    assert np.mean([len(set(a) & set(b[:12])) / 6 for a, b in zip(exact.tolist(), near.tolist())]) >= 0.9
