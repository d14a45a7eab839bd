"""Document fingerprints by I-Match with randomised lexicons.

A fingerprint rests on the terms whose inverse document frequency lies in a
chosen band: common terms say little, one-off strings change with every typo.
The lexicon is split at random into subsets. Per subset the document's distinct
terms are sorted and hashed, so an edit changes only the hashes of the subsets
it touches, and the share of equal hashes tells how alike two texts are.

Subsets must hold few terms of a text to survive an edit. They are therefore
drawn at several densities, each half of the one before, and a fingerprint
carries the hashes for the two densities that suit its number of terms.

Document frequencies are counted in ``2**SKETCH_BITS`` hash buckets, so what
reaches the driver and the tasks has a fixed size however large the corpus is.
Terms that share a bucket count as one.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiltline.llm.batches import text_slices

SKETCH_BITS, SUBSETS = 20, 48
CACHE_ENTRIES = 400_000
TERM = re.compile(r"[^\W_]+")


class Terms:
    """Hashes of a text's distinct terms, sorted; words are hashed once."""

    def __init__(self):
        self.cache: dict[str, int] = {}

    def __missing(self, word: str) -> int:
        if len(self.cache) >= CACHE_ENTRIES:
            self.cache.clear()
        value = xxhash.xxh64_intdigest(word)
        if len(word) <= 40:
            self.cache[word] = value
        return value

    def of(self, text: str) -> np.ndarray:
        known, missing = self.cache.get, self.__missing
        words = set(TERM.findall(text.lower()))
        return np.unique(np.fromiter((known(w) or missing(w) for w in words), np.uint64, len(words)))


def bucket(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def fit_lexicon(docs: DataFrame, least_idf: float = 3.0, least_documents: int = 2,
                text_col: str = "text") -> bytes:
    """The term buckets whose inverse document frequency ``ln(N / df)`` lies in
    the band, as a bit map. All texts count; null texts count as empty. The
    default band drops terms in more than a twentieth of the documents. Its upper
    end, ``ln(N / least_documents)``, moves with the table and drops terms that
    only one document has, such as typos and names of files."""

    def count(batches):
        terms, found = Terms(), np.zeros(1 << SKETCH_BITS, np.int64)
        for part in text_slices(batches, 0):
            for text in part.column(0).to_pylist():
                if text:
                    found[np.unique(bucket(terms.of(text)))] += 1
        filled = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(found[filled])], names=["bucket", "n"])

    idf = F.log(F.lit(float(docs.count())) / F.col("n"))
    words = (docs.select(F.col(text_col).alias("_text")).mapInArrow(count, "bucket bigint, n bigint")
             .groupBy("bucket").agg(F.sum("n").alias("n"))
             .filter((F.col("n") >= least_documents) & (idf >= least_idf))
             .groupBy(F.expr("bucket div 64").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(bucket % 64 as int)))").alias("bits")).toArrow())
    bits = np.zeros((1 << SKETCH_BITS) // 64, "<i8")
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits.tobytes()


def fingerprint(terms: np.ndarray, in_band: np.ndarray) -> str:
    """Hex text: the density, then 16 bits per subset for it and the next
    lower one, zero for a subset without terms. A text without terms in the
    band is described by all its terms; one without any term gets ``ff``."""
    banded = terms[in_band[bucket(terms)]]
    terms = banded if len(banded) else terms
    if not len(terms):
        return "ff"
    density = max(0, math.ceil(math.log2(len(terms) / SUBSETS)))
    draw = terms * np.uint64(0x9E3779B97F4A7C15)  # spreads the bits that choose subsets
    subset = ((draw >> np.uint64(32)) % np.uint64(SUBSETS)).astype(np.int64)
    text = [f"{density:02x}"]
    for level in (density, density + 1):
        drawn = np.flatnonzero((draw >> np.uint64(8)) & np.uint64((1 << level) - 1) == 0)
        drawn = drawn[np.argsort(subset[drawn], kind="stable")]  # terms stay sorted within a subset
        ends = np.searchsorted(subset[drawn], np.arange(SUBSETS + 1))
        held = terms[drawn]
        text += [f"{xxhash.xxh32_intdigest(held[a:b].tobytes()) % 65535 + 1:04x}" if b > a else "0000"
                 for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
    return "".join(text)


def likeness(a: str, b: str) -> float:
    """Share of equal hashes among the subsets that hold terms of either text,
    at a density both carry; 1 for equal fingerprints, 0 if the texts differ
    so much in size that they share no density."""
    if a == b:
        return 1.0
    if "ff" in (a, b):
        return 0.0
    levels = [int(x[:2], 16) for x in (a, b)]
    width, shared = 4 * SUBSETS, max(levels)
    if shared - min(levels) > 1:
        return 0.0
    x, y = (t[2 + (shared - level) * width:][:width] for t, level in zip((a, b), levels))
    pairs = [(x[i:i + 4], y[i:i + 4]) for i in range(0, width, 4)]
    held = [p == q for p, q in pairs if p != "0000" or q != "0000"]
    return sum(held) / len(held) if held else 0.0


def fingerprint_texts(df: DataFrame, lexicon: bytes, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by fingerprints: ``columns`` maps a text column to
    the name of its fingerprint. Other columns stay. Equal texts have equal
    fingerprints; null texts count as empty."""
    rest = [c for c in df.columns if c not in columns]
    rows = df.select(*columns, *rest)
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[len(columns):]]

    def compute(batches):
        terms = Terms()
        in_band = np.unpackbits(np.frombuffer(lexicon, np.uint8), bitorder="little").astype(bool)
        for part in text_slices(batches, 0):
            texts = [part.column(i).to_pylist() for i in range(len(columns))]
            own = {t: fingerprint(terms.of(t or ""), in_band) for t in set().union(*texts)}  # repeated texts once
            prints = [pa.array(map(own.get, column), pa.string()) for column in texts]
            yield pa.RecordBatch.from_arrays(prints + part.columns[len(columns):], names=[*columns.values(), *rest])

    return rows.mapInArrow(compute, ", ".join([*(f"`{name}` string" for name in columns.values()), *kept]))


def likeness_of(a: str, b: str) -> Column:
    """Likeness of two fingerprint columns, 0 to 1."""

    @F.pandas_udf("double")
    def compare(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([likeness(p, q) for p, q in zip(x, y)], dtype=float)

    return compare(a, b)
