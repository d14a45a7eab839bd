"""Packing of tokenised documents into training sequences.

Documents are tokenised and cut into pieces of at most one sequence. Pieces are
packed by best-fit in rounds. First the pieces are mixed, so that every task
meets all lengths however the input is ordered, and every task packs its own,
longest first, each into the fullest sequence that still has room. Sequences
that are nearly full are done. The others become items themselves and go up a
tree: each next round packs the underfull sequences of several tasks into each
other, until one task has met the last of them. No task ever holds more than a
bounded number of pieces or sequences.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain
from struct import pack

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quiltline.llm.batches import text_slices, to_batch
from quiltline.session import new_run_dir

LENGTH, END = 4096, 1
CACHE_ENTRIES, CACHE_CHARS, TOGETHER, SLICE = 400_000, 48, 4096, 2 << 20
LOCAL, LOCAL_BYTES, FAN_IN, CARRIED, FULL = 1 << 17, 64 << 20, 16, 1 << 12, 8


#: White space for Python's ``split`` but not for the tokenizer.
SEPARATORS = re.compile(r"[\x1c-\x1f]")
WORDS = re.compile(r"(?:[^\s]|[\x1c-\x1f])+")
#: Western letters and a mark at their end need no normalising before the merges.
MARKS = ".,:;!?"
PLAIN = re.compile(rf"([a-zß-öø-ÿ]{{1,{CACHE_CHARS}}})([{MARKS}]?)")
#: The byte-level alphabet shows a byte as the character of its number; those
#: without a visible one follow from 256 on, so 127 to 160 start at 289.
SHOWN = {c: "".join(chr(b + 162 if b < 161 else 323 if b == 173 else b) for b in chr(c).encode())
         for c in range(ord("ß"), ord("ÿ") + 1)}
BEYOND_LATIN = re.compile(r"[^\x00-\u024f]")


class WordTokenizer:
    """A tokenizer that never joins text across white space, with the ids of
    frequent words remembered."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are text
        self.ids = [pack("<I", i) for i in range(self.tokenizer.get_vocab_size())]
        self.tokens = self.tokenizer.model.tokenize
        self.marks = {mark: self.merge(mark) for mark in MARKS}
        self.cache: dict[str, bytes] = {}

    def merge(self, word: str) -> bytes:
        return b"".join([self.ids[token.id] for token in self.tokens(word)])

    def words(self, text: str) -> list[str]:
        # the tokenizer ignores case; letters beyond Latin are left to it
        text = text if BEYOND_LATIN.search(text) else text.lower()
        return WORDS.findall(text) if SEPARATORS.search(text) else text.split()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers. Words
        that are new in any of the texts are encoded together."""
        split = [self.words(text) for text in texts]
        known = self.cache
        if len(known) > CACHE_ENTRIES:
            known.clear()
        new, others = list(set(chain.from_iterable(split)).difference(known)), []
        for word in new:
            plain = PLAIN.fullmatch(word)
            if not plain:
                others.append(word)
                continue
            letters, mark = plain.groups()
            ids = known.get(letters)
            if ids is None:
                ids = known[letters] = self.merge(letters.translate(SHOWN))
            known[word] = ids + self.marks[mark] if mark else ids
        for at in range(0, len(others), TOGETHER):
            some = others[at:at + TOGETHER]
            for word, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                known[word] = np.array(found.ids, "<u4").tobytes()
        packed = [b"".join(map(known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > CACHE_CHARS:
                del known[word]
        return packed


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = LENGTH, end: int = END,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise whole texts, add the ``end`` id and cut what is longer than a
    sequence: ``(id_col, piece, start, length, token_ids)``, ids packed as
    little-endian unsigned 32-bit integers. Null texts count as empty and give
    a piece with the end id alone. Ids may repeat or be null."""
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))

    def cut(batches):
        tokenizer, last = load_tokenizer(tokenizer_file), np.array([end], "<u4").tobytes()
        for part in text_slices(batches, limit=SLICE):
            owner, piece, start, size, ids = [], [], [], [], []
            for i, packed in enumerate(tokenizer.encode([t or "" for t in part.column(1).to_pylist()])):
                packed += last
                for k, at in enumerate(range(0, len(packed), 4 * length)):
                    held = packed[at:at + 4 * length]
                    owner.append(i)
                    piece.append(k)
                    start.append(at // 4)
                    size.append(len(held) // 4)
                    ids.append(held)
            schema = pa.schema([(id_col, part.schema[0].type), ("piece", pa.int32()), ("start", pa.int64()),
                                ("length", pa.int64()), ("token_ids", pa.binary())])
            yield to_batch(schema, part.column(0).take(pa.array(owner)), piece, start, size, ids)

    return rows.mapInArrow(cut, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, piece int, start bigint, "
                                "length bigint, token_ids binary")


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items, largest first, each into the fullest bin with room for it:
    bin and offset per item, and the filled length per bin. Bins are kept by
    free room, and the bits of one number say which rooms occur."""
    bins, offsets, filled = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
    by_room: dict[int, list[int]] = {}
    rooms = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, own = capacity, len(filled)
            filled.append(0)
        bins[i], offsets[i] = own, filled[own]
        filled[own] += size
        room -= size
        if room:
            if not by_room.setdefault(room, []):
                rooms |= 1 << room
            by_room[room].append(own)
    return bins, offsets, np.array(filled, np.int64)


def _carried(filled: np.ndarray, capacity: int) -> np.ndarray:
    """Which sequences go on to the next round: those with room left, the
    emptiest first, up to ``CARRIED``. After best-fit hardly two of them can
    join each other, so more would only add work."""
    chosen = np.zeros(len(filled), bool)
    order = np.argsort(filled, kind="stable")[:CARRIED]
    chosen[order] = filled[order] < capacity - FULL
    return chosen


def pack_pieces(pieces: DataFrame, capacity: int = LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to
    ``capacity``. The pieces of a sequence follow each other without gaps from
    0 on. Other columns stay; ``pieces`` is computed once."""
    spark = pieces.sparkSession
    run = new_run_dir(spark, "packing")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    place = pieces.columns.index("length")

    def pack_local(batches):
        task, chunk, waiting, held, size = TaskContext.get().partitionId(), 0, [], 0, 0

        def packed():
            table = pa.Table.from_batches(waiting)
            bins, offsets, filled = best_fit(table.column(place).to_numpy(), capacity)
            first = (task << 36) | (chunk << 18)
            for name, values in (("_sequence", first + bins), ("_offset", offsets), ("_filled", filled[bins]),
                                 ("_carried", _carried(filled, capacity)[bins])):
                table = table.append_column(name, pa.array(values))
            return table.to_batches(max_chunksize=10_000)

        for batch in batches:
            waiting.append(batch)
            held, size = held + batch.num_rows, size + batch.nbytes
            if held >= LOCAL or size >= LOCAL_BYTES:
                yield from packed()
                chunk, waiting, held, size = chunk + 1, [], 0, 0
        if held:
            yield from packed()

    plain = [F.col(f"`{c}`") for c in pieces.columns]
    mix = F.xxhash64(*plain)
    (pieces.repartition(mix).sortWithinPartitions(mix)
     .mapInArrow(pack_local, f"{columns}, _sequence bigint, _offset bigint, _filled bigint, _carried boolean")
     .write.parquet(f"{run}/local"))
    local = spark.read.parquet(f"{run}/local")

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["filled", "sequence"], ascending=[False, True], ignore_index=True)
        bins, shifts, filled = best_fit(part["filled"].to_numpy(), capacity)
        first = np.zeros(len(filled), np.int64)  # a merged sequence keeps the name of its first item
        first[bins[shifts == 0]] = part["sequence"].to_numpy()[shifts == 0]
        return pd.DataFrame({"sequence": part["sequence"], "into": first[bins], "shift": shifts,
                             "filled": filled[bins], "carried": _carried(filled, capacity)[bins]})

    underfull = (local.filter("_carried and _offset = 0")
                 .select(F.col("_sequence").alias("sequence"), F.col("_filled").alias("filled")))
    moved, level = None, 0
    while True:
        groups = -(-underfull.count() // (FAN_IN * CARRIED))
        (underfull.groupBy(F.pmod(F.xxhash64("sequence", F.lit(level)), F.lit(max(groups, 1))))
         .applyInPandas(merge, "sequence bigint, into bigint, shift bigint, filled bigint, carried boolean")
         .write.parquet(f"{run}/round-{level}"))
        step = spark.read.parquet(f"{run}/round-{level}")
        own = step.select("sequence", "into", "shift")
        if moved is None:
            moved = own
        else:
            later = own.select(F.col("sequence").alias("into"), F.col("into").alias("_into"), F.col("shift").alias("_shift"))
            moved = moved.join(later, "into", "left").select(
                "sequence", F.coalesce("_into", "into").alias("into"),
                (F.col("shift") + F.coalesce("_shift", F.lit(0))).alias("shift"))
        if groups <= 1:
            break
        underfull = step.filter("carried and shift = 0").select("sequence", "filled")
        level += 1

    done = local.filter("not _carried").select(*plain, F.col("_sequence").alias("sequence_id"),
                                               F.col("_offset").alias("offset"))
    placed = (local.filter("_carried").join(moved, F.col("_sequence") == F.col("sequence"))
              .select(*plain, F.col("into").alias("sequence_id"), (F.col("_offset") + F.col("shift")).alias("offset")))
    return done.unionAll(placed)
