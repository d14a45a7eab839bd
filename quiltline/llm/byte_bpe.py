"""Byte-level BPE encoding and decoding.

Merges run off a rank queue: one bucket per merge rank holds the positions in
a linked list of byte spans whose next merge has that rank, and a hierarchy of
64-bit bitmaps over the ranks finds the lowest filled bucket by find-first-set.
A merge leaves old entries of its neighbours behind; they are recognised as
stale when they come up and skipped. A pre-token of n bytes so costs about
n log n steps, also when it runs to megabytes without a break.

One list holds all new pre-tokens of a slice of text, without links between
them, and a bucket is merged as a whole in numpy, so the cost of a step is
shared by many words.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiltline.llm.batches import text_slices, to_batch

#: Split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode White_Space, which the split pattern's \s stands for.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Stretches that no match of the split pattern crosses: cached as a whole.
_STRETCH = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
CACHE_ENTRIES, CACHE_CHARS, SLICE = 200_000, 48, 4 << 20


class RankQueue:
    """Arrays of positions by merge rank; ``pop`` gives the lowest rank held
    and its positions, or ``None``."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.levels: list[list[int]] = []
        while ranks > 1 or not self.levels:
            ranks = (ranks + 63) >> 6
            self.levels.append([0] * ranks)

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Put positions into the buckets of their ranks."""
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        begins = [0, *cuts.tolist()]
        for rank, begin, end in zip(ranks[begins].tolist(), begins, [*begins[1:], len(ranks)]):
            bucket = self.buckets.get(rank)
            if bucket is not None:
                bucket.append(positions[begin:end])
                continue
            self.buckets[rank] = [positions[begin:end]]
            for level in self.levels:
                word, bit = rank >> 6, 1 << (rank & 63)
                filled = level[word]
                level[word] = filled | bit
                if filled:
                    break
                rank = word

    def pop(self) -> tuple[int, np.ndarray] | None:
        rank = 0
        for level in reversed(self.levels):
            bits = level[rank]
            if not bits:
                return None
            rank = (rank << 6) + (bits & -bits).bit_length() - 1
        index = rank
        for level in self.levels:
            word = index >> 6
            level[word] &= ~(1 << (index & 63))
            if level[word]:
                break
            index = word
        found = self.buckets.pop(rank)
        return rank, found[0] if len(found) == 1 else np.concatenate(found)


class ByteBpe:
    """Encoder and decoder for one table of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        size = max(ranks.values(), default=-1) + 1
        self.pieces = [b""] * size
        for piece, rank in ranks.items():
            self.pieces[rank] = piece
        self.find = regex.compile(pattern).findall
        self.stretches = _STRETCH.findall if pattern == SPLIT_PATTERN else self.find
        self.cache: dict[str, bytes] = {}
        self.queue: RankQueue | None = None

    def prepare(self) -> None:
        """Build what merging needs; decoding does without."""
        ranks, size = self.ranks, len(self.pieces)
        self.single = np.zeros(256, np.int64)
        merges = {}
        #: Ranks whose merge never opens a lower one beside it: all their
        #: positions can be merged at once.
        self.calm = np.ones(size, bool)
        for piece, rank in ranks.items():
            if len(piece) == 1:
                self.single[piece[0]] = rank
            for cut in range(1, len(piece)):
                left, right = ranks.get(piece[:cut]), ranks.get(piece[cut:])
                if left is not None and right is not None:
                    merges[left << 32 | right] = rank
                    for part in (left, right):
                        if part > rank:
                            self.calm[part] = False
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[p] for p in self.pairs.tolist()], np.int64)
        self.queue = RankQueue(size)

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of joining two tokens, -1 if there is no such piece."""
        if not len(self.pairs):
            return np.full(len(left), -1)
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at], -1)

    def merge(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of non-empty pre-tokens, one after the other, and where
        each one's ids end."""
        if self.queue is None:
            self.prepare()
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        size, ends = int(sizes.sum()), np.cumsum(sizes)
        owner = np.repeat(np.arange(len(parts)), sizes)
        token = np.r_[self.single[np.frombuffer(b"".join(parts), np.uint8)], 0]
        after, before = np.arange(1, size + 2), np.arange(-1, size)  # ``size`` stands for no neighbour
        after[ends - 1] = before[ends - sizes] = after[size] = size
        alive = np.ones(size, bool)
        rank_at = np.full(size + 1, -1)

        def enter(places):
            places = places[after[places] < size]
            ranks = rank_at[places] = self.pair_rank(token[places], token[after[places]])
            some = ranks >= 0
            if some.any():
                self.queue.push(ranks[some], places[some])

        enter(np.arange(size))
        while entry := self.queue.pop():
            rank, places = entry
            places = places[rank_at[places] == rank]  # the others are stale
            if len(places) > 1:
                places = np.unique(places)
                if self.calm[rank]:
                    touching = np.r_[False, after[places[:-1]] == places[1:]]
                    if touching.any():  # in a run of overlapping pairs every other one is merged
                        index = np.arange(len(places))
                        run = np.maximum.accumulate(np.where(touching, 0, index))
                        places = places[(index - run) % 2 == 0]
                else:
                    first = np.r_[True, np.diff(owner[places]) != 0]
                    if not first.all():
                        later = places[~first]
                        self.queue.push(np.full(len(later), rank), later)
                        places = places[first]
            gone = after[places]
            following = after[gone]
            token[places], after[places], before[following] = rank, following, places
            alive[gone] = False
            rank_at[gone] = rank_at[places] = -1
            left = before[places]
            enter(np.concatenate([left[left < size], places]))
        return token[:size][alive], np.cumsum(np.bincount(owner[alive], minlength=len(parts)))

    def learn(self, stretches: list[str]) -> None:
        """Encode stretches that aren't in the cache yet into it."""
        found = [[t.encode("utf-8") for t in self.find(s)] for s in stretches]
        known = self.ranks
        parts = list({t for tokens in found for t in tokens if t not in known})
        ids, ends = self.merge(parts) if parts else (np.empty(0), np.empty(0))
        packed = ids.astype("<u4").tobytes()
        ends = (4 * ends).astype(np.int64).tolist()
        own = {part: packed[a:b] for part, a, b in zip(parts, [0, *ends], ends)}
        for stretch, tokens in zip(stretches, found):
            self.cache[stretch] = b"".join([own.get(t) or pack("<I", known[t]) for t in tokens])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.stretches(text) for text in texts]
        if len(self.cache) > CACHE_ENTRIES:
            self.cache.clear()
        new = {s for stretches in split for s in stretches}.difference(self.cache)
        if new:
            self.learn(list(new))
        packed = [b"".join(map(self.cache.__getitem__, stretches)) for stretches in split]
        for stretch in new:
            if len(stretch) > CACHE_CHARS:
                del self.cache[stretch]
        return packed

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def parse_ranks(table: bytes) -> dict[bytes, int]:
    """Ranks from a table of lines ``<base64 piece> <rank>``."""
    return {base64.b64decode(piece): int(rank)
            for piece, rank in map(bytes.split, table.splitlines())}


@lru_cache(maxsize=2)
def load_bpe(ranks_file: str) -> ByteBpe:
    """The encoder of a rank file, kept between the tasks of a worker."""
    with open(ranks_file, "rb") as file:
        return ByteBpe(parse_ranks(file.read()))


def encode_texts(docs: DataFrame, ranks_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode every text: ``(id_col, n_tokens, token_ids)``, one row per input
    row, ``token_ids`` packed as little-endian unsigned 32-bit integers.

    A null text counts as empty and has no tokens. Ids may repeat or be null.
    ``ranks_file`` must be readable under the same path on every executor.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    id_type = rows.schema[0].dataType.simpleString()

    def encode(batches):
        encoder = load_bpe(ranks_file)
        for part in text_slices(batches, limit=SLICE):
            packed = encoder.encode([t or "" for t in part.column(1).to_pylist()])
            schema = pa.schema([("id", part.schema[0].type), ("n", pa.int64()), ("ids", pa.binary())])
            yield to_batch(schema, part.column(0), [len(p) // 4 for p in packed], packed).rename_columns(
                [id_col, "n_tokens", "token_ids"])

    return rows.mapInArrow(encode, f"`{id_col}` {id_type}, n_tokens bigint, token_ids binary")


def decode_tokens(tokens: DataFrame, ranks_file: str, ids_col: str = "token_ids",
                  out_col: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids give null.
    Bytes, not text: a run of tokens may start or end inside a character."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    place = tokens.columns.index(ids_col)

    def decode(batches):
        decoder = load_bpe(ranks_file)
        for part in text_slices(batches, place, SLICE):
            data = [None if p is None else decoder.decode(p) for p in part.column(place).to_pylist()]
            yield part.append_column(out_col, pa.array(data, type=pa.binary()))

    return tokens.mapInArrow(decode, f"{schema}, `{out_col}` binary")
