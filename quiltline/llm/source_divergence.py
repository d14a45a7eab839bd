"""How far the sources of a language differ in their words.

Only terms in enough documents of their language count. Most distinct terms are
rare, so they are not counted one by one: documents are counted by the first
bytes of their terms, and a prefix in too few documents rules out all its terms.
Each level takes longer prefixes of what is left, until every prefix left is a
whole term. Tasks add up their documents before anything is shuffled, and a
bitmap of fixed size tells them what the last level left; a term that it lets
through by chance is dropped by its own count.

Every source and the language itself then give each kept term a smoothed share
in whole billionths, and sources are compared by these shares.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quiltline.llm.batches import text_slices, to_batch
from quiltline.session import new_run_dir

DOCUMENTS, SMOOTHING, SCALE, TOP = 30, 5, 1_000_000_000, 50
FIRST, BITS, CELLS, SLICE = 8, 1 << 25, 1 << 17, 8 << 20
#: Lower-cases ASCII letters, keeps bytes of other letters and makes the rest zero.
TERMS = np.array([b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 0 for b in range(256)], np.uint8)
#: Keep the first 0 to 8 bytes of a number.
KEEP = np.array([~(2**(64 - 8 * n) - 1) & 2**64 - 1 for n in range(9)], np.uint64)


class Words:
    """All terms of some texts, as places in one array of bytes."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary())
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]
        ends = ends - ends[0]
        self.bytes = np.zeros(len(data) + 8, np.uint8)
        self.bytes[:len(data)] = TERMS[data]
        inside = self.bytes[:len(data)] > 0
        before, after = np.roll(inside, 1), np.roll(inside, -1)
        edges = ends[:-1][np.diff(ends) > 0]  # no term goes on in the next text
        before[edges] = after[edges - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.lengths = np.flatnonzero(inside & ~after) + 1 - self.starts
        self.texts = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(self.starts, ends)))

    def take(self, chosen: np.ndarray) -> None:
        self.starts, self.lengths, self.texts = self.starts[chosen], self.lengths[chosen], self.texts[chosen]

    def numbered(self, size: int) -> tuple[np.ndarray, list[bytes]]:
        """A number for each term, alike for terms with the same first ``size``
        bytes, and these bytes for each number."""
        eight, number = np.ndarray(len(self.bytes) - 7, ">u8", self.bytes, strides=(1,)), None
        for at in range(0, max(min(size, self.lengths.max(initial=0)), 1), 8):
            held = np.clip(self.lengths - at, 0, min(8, size - at))
            part = eight[np.minimum(self.starts + at, len(eight) - 1)].astype(np.uint64) & KEEP[held]
            part, distinct = pd.factorize(part)
            number = part if number is None else pd.factorize(number * len(distinct) + part)[0]
        first = np.zeros(number.max(initial=-1) + 1, np.int64)
        first[number[::-1]] = np.arange(len(number))[::-1]
        text, start = self.bytes.tobytes(), self.starts[first]
        return number, [text[s:e] for s, e in zip(start.tolist(), (start + np.minimum(self.lengths[first], size)).tolist())]


def among(bitmap: bytes, lang: str, terms: list[bytes]) -> list[bool]:
    """Which terms of a language a bitmap has, by chance a few others too."""
    seed = xxh64_intdigest(lang, 42)
    places = [xxh64_intdigest(term, seed) % BITS for term in terms]
    return [bool(bitmap[at >> 3] >> (at & 7) & 1) for at in places]


def bitmap_of(terms: DataFrame) -> bytes:
    """A bit for the hash of every ``(lang, term)``."""
    bits = np.zeros(BITS // 64, np.int64)
    words = (terms.select((F.xxhash64("lang", "term").bitwiseAND(BITS - 1)).alias("at"))
             .groupBy(F.expr("at div 64").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))").alias("bits")).toArrow())
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits.tobytes()


def tally(docs: DataFrame, by: list[str], size: int, once: bool, left: bytes | None = None, shorter: int = 0) -> DataFrame:
    """Count terms by their first ``size`` bytes for every value of ``by`` (text
    columns, a language first), ``once`` for each text or every time. The empty
    term, with a count of zero, stands for the value itself. With a bitmap
    ``left`` only terms count of which it has the first ``shorter`` bytes, or
    without ``shorter`` those of which it has the whole."""
    place = len(by)
    schema = pa.schema([*((c, pa.string()) for c in by), ("term", pa.binary()), ("n", pa.int64())])

    def count(batches):
        for part in text_slices(batches, place, SLICE):
            words = Words(part.column(place))
            keys = list(zip(*(part.column(c).to_pylist() for c in range(place))))
            group, groups = pd.factorize(pd.Series(keys, dtype=object))
            if left is not None:
                words.take(words.lengths >= shorter if shorter else words.lengths <= size)
                number, terms = words.numbered(shorter or size)
                lang, langs = pd.factorize(part.column(0).to_pandas())
                cells, own = np.unique(lang[words.texts] * len(terms) + number, return_inverse=True)
                known = [among(left, name, [terms[c] for c in (cells[cells // len(terms) == k] % len(terms)).tolist()])
                         for k, name in enumerate(langs)] if terms else []
                words.take(np.array([k for some in known for k in some], bool)[own])
            number, terms = words.numbered(size)
            text = words.texts
            if once:
                text, number = np.divmod(pd.unique(text * len(terms) + number), max(len(terms), 1))
            cells, n = np.unique(group[text] * len(terms) + number, return_counts=True)
            owner, term = np.divmod(cells, max(len(terms), 1))
            owner = pa.array(np.append(owner, np.arange(len(groups))))
            term = pa.array(np.append(term, np.full(len(groups), len(terms))))
            yield to_batch(schema, *(pa.array(names, pa.string()).take(owner) for names in zip(*groups)),
                           pa.array([*terms, b""], pa.binary()).take(term), np.append(n, np.zeros(len(groups), np.int64)))

    kinds = ", ".join(f"{c} string" for c in by)
    return (docs.select(*by, "text").mapInArrow(count, f"{kinds}, term binary, n bigint")
            .groupBy(*by, "term").agg(F.sum("n").alias("n")))


def frequent_terms(docs: DataFrame, path: str, documents: int = DOCUMENTS) -> DataFrame:
    """The terms ``(lang, term)`` in at least so many documents ``(lang, text)``
    of their language. Levels are written under ``path``."""
    spark, size, shorter, left, kept = docs.sparkSession, FIRST, 0, None, None
    while True:
        (tally(docs, ["lang"], size, True, left, shorter).filter(F.col("n") >= documents)
         .write.parquet(f"{path}/{size}"))
        level = spark.read.parquet(f"{path}/{size}").select("lang", "term")
        whole, open_ = level.filter(F.length("term") < size), level.filter(F.length("term") == size)
        kept = whole if kept is None else kept.unionAll(whole)
        if open_.isEmpty():
            return kept
        size, shorter, left = 2 * size, size, bitmap_of(open_)


def occurrences(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """How often each source ``(lang, source)`` has each kept term. The empty term
    stands for the source itself, so that sources without terms stay."""
    longest = kept.agg(F.max(F.length("term"))).first()[0] or 1
    return (tally(docs, ["lang", "source"], longest, False, bitmap_of(kept))
            .join(kept.withColumn("kept", F.lit(True)), ["lang", "term"], "left")
            .filter("kept or term = X''").select("lang", "source", F.col("term").cast("string").alias("term"), "n"))


def share(count: str) -> Column:
    """Smoothed share of a term in whole billionths, for a group with ``total``
    occurrences of ``terms`` kept terms."""
    return F.expr(f"1 + (cast({SCALE} as decimal(18, 0)) * ({count} + {SMOOTHING})) div (total + {SMOOTHING} * terms)")


def distances(part: pd.DataFrame) -> pd.DataFrame:
    """Sum the differences of all sources of a language over some terms. Rows of
    the empty term hold a source's share of terms that it lacks."""
    base = part[part["term"] == ""].sort_values("source")
    present = part[part["term"] != ""]
    column = pd.Series(np.arange(len(base)), base["source"])[present["source"]].to_numpy()
    row, terms = pd.factorize(present["term"])
    shares = np.tile(base["p"].to_numpy(), (len(terms), 1))
    shares[row, column] = present["p"]
    names = base["source"].to_numpy()
    return pd.concat([pd.DataFrame({
        "lang": part["lang"].iloc[0], "source": name, "item": np.delete(names, own),
        "value": np.delete(np.abs(shares - shares[:, own:own + 1]).sum(axis=0), own)}) for own, name in enumerate(names)])


def compare_sources(docs: DataFrame, documents: int = DOCUMENTS, top: int = TOP) -> DataFrame:
    """Audit ``docs(text, lang, source)``, nulls read as empty: ``(lang, source,
    part, item, value, rank)``.

    Part ``pair`` has the other sources of the language with the summed difference
    of their shares, part ``term`` the ``top`` terms that the source has more often
    than its language, with the difference. Ranks start with the largest value,
    ties with the smaller item. Terms are runs of letters and of all characters
    beyond ASCII, ASCII letters in lower case; each language keeps those in at
    least ``documents`` of its documents. Repeated rows count as often as they
    occur. Without documents the result is empty."""
    spark, run = docs.sparkSession, new_run_dir(docs.sparkSession, "source-divergence")
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = frequent_terms(docs, f"{run}/prefixes", documents)
    occurrences(docs, kept).write.parquet(f"{run}/occurrences")
    found = spark.read.parquet(f"{run}/occurrences")

    terms = found.filter("term <> ''").groupBy("lang", "term").agg(F.sum("n").alias("n"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("in_lang"))
    sources = found.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sized = sources.join(langs, "lang", "left").withColumn("terms", F.coalesce("terms", F.lit(0)))
    sized.write.parquet(f"{run}/sources")
    sized = spark.read.parquet(f"{run}/sources")

    # terms are dealt out so that sources times terms stay within a bound
    blocks = sized.groupBy("lang").agg(F.expr(f"1 + (count(*) * max(terms)) div {CELLS}").alias("blocks"))
    sized = sized.join(blocks, "lang")
    present = (found.filter("term <> ''").join(sized, ["lang", "source"])
               .select("lang", "source", "term", "in_lang", "terms", share("n").alias("p"),
                       F.expr("pmod(xxhash64(term), blocks)").alias("block")))
    lacking = sized.select("lang", "source", F.lit("").alias("term"),
                           F.when(F.col("terms") > 0, share("0")).otherwise(0).alias("p"),
                           F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"))
    pairs = (present.select(lacking.columns).unionAll(lacking).groupBy("lang", "block")
             .applyInPandas(distances, "lang string, source string, item string, value bigint")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .withColumn("part", F.lit("pair")))
    usual = (terms.join(langs, "lang").withColumnRenamed("in_lang", "total")
             .select("lang", "term", share("n").alias("q")))
    more = (present.join(usual, ["lang", "term"]).filter("p > q")
            .select("lang", "source", F.col("term").alias("item"), F.expr("p - q").alias("value"), F.lit("term").alias("part")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [table.withColumn("rank", F.row_number().over(order)) for table in (pairs, more)]
    return (ranked[0].unionByName(ranked[1].filter(F.col("rank") <= top))
            .select("lang", "source", "part", "item", "value", "rank"))
