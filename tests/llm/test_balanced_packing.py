"""Balanced packing: every token once, no padding, even costs."""

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from quiltline.llm import balanced_packing, jobs


@pytest.mark.parametrize("sizes", [[1], [2048], [2049, 1], [5000] * 7, [1] * 4096, list(range(1, 900)), [3, 100_000, 17], []])
def test_pieces_fill_all_places_exactly(sizes):
    pieces = balanced_packing.balance(np.array(sizes, int))
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for document, start, size, sequence, offset in pieces:
        by_document[document].append((start, size))
        by_sequence[sequence].append((offset, size))
    assert len(by_document) == len(sizes)
    for found, total in [(p, sizes[d]) for d, p in by_document.items()] + [(p, None) for p in by_sequence.values()]:
        end = 0
        for start, size in sorted(found):
            assert start == end and 0 < size <= 1024
            end += size
        assert end == total or total is None and (end == 2048 or end & (end - 1) == 0)
    assert len(by_sequence) <= sum(sizes) // 2048 + 11


def test_costs_are_even():
    sizes = np.random.default_rng(3).lognormal(6.3, 1, 5000).astype(int) + 1
    cost = defaultdict(int)
    for _, _, size, sequence, _ in balanced_packing.balance(sizes):
        cost[sequence] += size * size
    costs = np.array([cost[s] for s in range(sizes.sum() // 2048)])
    assert costs.max() < 1.1 * costs.mean()


def test_packed_ids_are_those_of_the_texts(spark, tmp_path):
    texts = ["", None, "One tree. " * 3000, "Größe, 3 km!", "Größe, 3 km!", "  猫が好き \x1c x", "word " * 900]
    rows = [(i if i != 3 else None, t, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, offset string").write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for i, t, _ in rows}
    covered = defaultdict(int)
    for r in jobs.pack_balanced(spark, str(tmp_path)).collect():
        own = ids[r.doc_id]
        assert r.doc_tokens == len(own) and r.ids_crc32 == crc32(own[r.start:r.start + r.length].tobytes())
        covered[r.doc_id] += r.length
    assert covered == {i: len(own) for i, own in ids.items()}
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert balanced_packing.pack_texts(empty, jobs.tokenizer_file(jobs.WORD_TOKENIZER)).count() == 0
