"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints within the given bit distance are linked, and linked
documents form components. Links are found by ball hashing that meets in the
middle: every distinct fingerprint emits all variants within half the
distance, and fingerprints that meet in a variant are candidates. Distance 3
has no whole half, so the odd bit is covered by leaving one of four 16-bit
blocks out of the comparison: a fingerprint emits, for every left-out block,
the other 48 bits as they are and with each single bit flipped (196 variants).
Two fingerprints 3 bits apart meet once a block with one of these bits is left
out and each flips one of the other two.

Fingerprints that meet are not compared all with all. Sorted by variant, those
with the same left-out block differ in 2 bits at most and hang on their
smallest; groups whose blocks differ in one bit are linked by one link between
their smallest; and where nothing was flipped, blocks that differ in 3 bits are
looked up. The work is linear in the number of fingerprints, also inside a
group of many thousand near copies.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiltline.llm.batches import text_slices, to_batch
from quiltline.llm.components import connected_components
from quiltline.session import new_run_dir

SEED, BITS, BLOCK = 42, 64, 16
CHUNK = 1 << 18


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """XXH64 of every run of ``words`` words, repeats included; of the whole
    text if it has fewer. Words are split at ASCII white space, A-Z count as
    a-z."""
    found = text.encode("utf-8").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    if len(found) < words:
        runs = [b" ".join(found)]
    else:
        runs = map(b" ".join, zip(*(found[i:] for i in range(words))))
    return np.fromiter((xxhash.xxh64_intdigest(run, SEED) for run in runs), np.uint64)


def simhash(text: str | None, words: int = 3) -> int:
    """64-bit fingerprint: a bit is set if it is set in over half the shingle
    hashes; 0 without words."""
    hashes = shingle_hashes(text or "", words)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at:at + 4096].astype("<u8").view(np.uint8).reshape(-1, 8),
                             axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id_col, fingerprint)`` per row, the fingerprint as a signed long.
    Null texts count as empty."""
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))

    def compute(batches):
        for part in text_slices(batches):
            prints = np.array([simhash(t, words) for t in part.column(1).to_pylist()], np.uint64)
            schema = pa.schema([(id_col, part.schema[0].type), ("fingerprint", pa.int64())])
            yield to_batch(schema, part.column(0), prints.view(np.int64))

    return rows.mapInArrow(compute, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, fingerprint bigint")


def variants(prints: DataFrame) -> DataFrame:
    """``(variant, fingerprint)``: per left-out block, the fingerprint turned so
    that the block comes last and is replaced by its number, as it is and with
    each other bit flipped."""
    flips = F.array(*[F.lit(0).cast("long")],
                    *[F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(BLOCK, BITS)])
    turned = [F.shiftleft("fingerprint", (BITS - BLOCK * b) % BITS)
              .bitwiseOR(F.shiftrightunsigned("fingerprint", BLOCK * b) if b else F.lit(0).cast("long"))
              .bitwiseAND(F.lit(-1 << BLOCK)).bitwiseOR(F.lit(b)) for b in range(BITS // BLOCK)]
    return (prints.select("fingerprint", F.explode(F.array(*turned)).alias("turned"))
            .select("fingerprint", "turned", F.explode(flips).alias("flip"))
            .select(F.col("turned").bitwiseXOR(F.col("flip")).alias("variant"), "fingerprint"))


_TRIPLES = np.array([sum(1 << b for b in bits) for bits in combinations(range(BLOCK), 3)])


def meeting_links(variant: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Links between fingerprints that meet, as rows of two; the input is
    sorted by variant and holds whole groups of equal variants."""
    same = variant[1:] == variant[:-1]
    met = np.r_[False, same] | np.r_[same, False]
    variant, prints = variant[met], prints[met]
    if not len(variant):
        return np.empty((0, 2), np.int64)
    group = np.cumsum(np.r_[False, variant[1:] != variant[:-1]])
    block = (variant & 3).astype(np.uint64)
    bits = prints.view(np.uint64)
    turn = block * np.uint64(BLOCK)
    own = (bits >> turn) & np.uint64((1 << BLOCK) - 1)
    code = (group << BLOCK) | own.astype(np.int64)
    order = np.lexsort((prints, code))
    code, prints, variant, turn = code[order], prints[order], variant[order], turn[order]
    codes, first, of = np.unique(code, return_index=True, return_inverse=True)
    least = prints[first]
    found = [np.stack([prints, least[of]], 1)]

    def look_up(some: np.ndarray, change: int) -> None:
        other = codes[some] ^ change
        at = np.minimum(np.searchsorted(codes, other), len(codes) - 1)
        hit = codes[at] == other
        found.append(np.stack([least[some][hit], least[at][hit]], 1))

    everyone = np.arange(len(codes))
    for bit in range(BLOCK):
        look_up(everyone, 1 << bit)
    bits = prints.view(np.uint64)
    turned = (bits >> turn) | (bits << ((np.uint64(BITS) - turn) % np.uint64(BITS)))
    plain = np.zeros(len(codes), bool)  # blocks of fingerprints that met unflipped
    unflipped = (turned >> np.uint64(BLOCK)) == (variant.view(np.uint64) >> np.uint64(BLOCK))
    plain[of[unflipped]] = True
    least = least.copy()
    least[of[unflipped][::-1]] = prints[unflipped][::-1]  # the smallest unflipped one stands for them
    held = codes >> BLOCK
    crowded = np.bincount(held[plain], minlength=held[-1] + 1)[held] > 1
    codes, least = codes[plain & crowded], least[plain & crowded]
    everyone = np.arange(len(codes))
    for change in _TRIPLES if len(codes) else ():
        look_up(everyone, int(change))
    links = np.sort(np.concatenate(found), axis=1)
    return np.unique(links[links[:, 0] != links[:, 1]], axis=0)


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within
    ``distance`` (0 to 3) bits of each other, directly or through others."""
    if not 0 <= distance <= 3:
        raise ValueError("the variants cover distances up to 3 bits")

    def link(batches):
        variant, held = np.empty(0, np.int64), np.empty(0, np.int64)
        waiting, size = [], 0
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

        def emit(links):
            return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], schema=schema)

        for batch in batches:
            waiting.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
            size += batch.num_rows
            if size < CHUNK:
                continue
            variant = np.concatenate([variant, *(w[0] for w in waiting)])
            held = np.concatenate([held, *(w[1] for w in waiting)])
            cut = np.searchsorted(variant, variant[-1])  # the last group may go on
            yield emit(meeting_links(variant[:cut], held[:cut]))
            variant, held, waiting, size = variant[cut:], held[cut:], [], 0
        variant = np.concatenate([variant, *(w[0] for w in waiting)])
        held = np.concatenate([held, *(w[1] for w in waiting)])
        yield emit(meeting_links(variant, held))

    met = (variants(prints.select("fingerprint").distinct())
           .repartition("variant").sortWithinPartitions("variant"))
    return (met.mapInArrow(link, "a bigint, b bigint").distinct()
            .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group near-duplicate documents: ``(id_col, fingerprint, component_id)``,
    one row per input row, the fingerprint as a signed long.

    Documents with equal fingerprints, or with fingerprints at most
    ``distance`` bits apart, share a component, named by its smallest id.
    Texts without words (null, empty, blank) have fingerprint 0. Ids may
    repeat; a row with a null id has a component like any other.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "simhash") + "/fingerprints"
    fingerprints(docs, words, id_col, text_col).write.parquet(path)
    prints = spark.read.parquet(path)
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("_least"))
    linked = connected_components(near_links(distinct, distance)).withColumnRenamed("node", "fingerprint")
    group = F.coalesce("component", "fingerprint")
    classes = distinct.join(linked, "fingerprint", "left").select("fingerprint", "_least", group.alias("_group"))
    named = classes.groupBy("_group").agg(F.min("_least").alias("component_id"))
    return (prints.join(classes.join(named, "_group").select("fingerprint", "component_id"), "fingerprint")
            .select(id_col, "fingerprint", "component_id"))
