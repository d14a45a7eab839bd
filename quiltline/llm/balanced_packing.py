"""Packing of tokenised documents into sequences that cost about the same.

A training step takes as long as its costliest sequence. Every piece of a
document costs its tokens and, because its tokens attend to each other, a share
of their square. Pieces are placed in descending length, each into the sequence
with the lowest cost so far that has room for it.

There are exactly as many places as tokens, so no sequence needs padding: what
is left over after the full sequences goes into shorter ones whose lengths are
powers of two. Long documents are cut into equal pieces of at most half a
sequence, because one that fills a sequence would make it far costlier than all
others, and a piece for which no sequence has room is cut to fill the emptiest.

Each task packs the documents it has tokenised, some millions of tokens at a
time, so texts and tokens are never shuffled.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiltline.llm.batches import text_slices, to_batch
from quiltline.llm.packing import END, SLICE, load_tokenizer

#: Tokens of a sequence and of the longest piece.
LENGTH, LONGEST = 2048, 1024
#: Tokens packed together, and the length at which attention costs as much as all else.
TOGETHER, EVEN, ROWS = 1 << 23, 128, 2000


def places(tokens: int, length: int) -> list[int]:
    """Lengths of sequences that hold ``tokens`` without padding: full ones, then
    powers of two."""
    full, left = divmod(tokens, length)
    return [length] * full + [1 << bit for bit in reversed(range(left.bit_length())) if left >> bit & 1]


def balance(sizes: np.ndarray, length: int = LENGTH, longest: int = LONGEST) -> list[tuple[int, int, int, int, int]]:
    """Place documents of some sizes: ``(document, start, size, sequence, offset)``
    for every piece. The pieces fill all ``places`` exactly."""
    room = places(int(sizes.sum()), length)
    offset, cost, placed = [0] * len(room), [0] * len(room), []
    waiting: dict[int, list[tuple[int, int, int]]] = {}
    for document, size in enumerate(sizes.tolist()):
        pieces = -(-size // longest)
        ends = [size * k // pieces for k in range(pieces + 1)]
        for start, end in zip(ends, ends[1:]):
            waiting.setdefault(end - start, []).append((document, start))
    cheapest = [(0, s) for s in range(len(room))]  # a heap; sequences without room for the present size are set aside
    aside: dict[int, list[int]] = {}
    for size in range(max(waiting, default=0), 0, -1):
        for s in aside.pop(size, ()):
            heappush(cheapest, (cost[s], s))
        pieces = waiting.pop(size, [])
        while pieces:
            while cheapest and room[cheapest[0][1]] < size:
                s = heappop(cheapest)[1]
                if room[s]:
                    aside.setdefault(room[s], []).append(s)
            document, start = pieces.pop()
            if cheapest:
                s, held = heappop(cheapest)[1], size
            else:
                held = max(aside)
                s = aside[held].pop()
                if not aside[held]:
                    del aside[held]
                waiting.setdefault(size - held, []).append((document, start + held))
            placed.append((document, start, held, s, offset[s]))
            offset[s] += held
            room[s] -= held
            cost[s] += held * (EVEN + held)
            if room[s]:
                heappush(cheapest, (cost[s], s))
    return placed


def pack_texts(docs: DataFrame, tokenizer_file: str, length: int = LENGTH, longest: int = LONGEST, end: int = END,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise whole texts, add the ``end`` id and pack them: one row per piece
    with ``id_col``, ``start`` and ``length`` in its document, ``token_ids``
    (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.

    Null texts count as empty and give the end id alone. Ids may repeat or be
    null; each row is a document of its own. Other columns are not used. Sequence
    ids depend on how the rows are split into tasks, so ``docs`` should be a
    stored table."""
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))

    def pack(batches):
        tokenizer, last = load_tokenizer(tokenizer_file), np.array([end], "<u4").tobytes()
        task, chunk, owners, texts, held = TaskContext.get().partitionId(), 0, [], [], 0

        def packed():
            first = (task << 36) | (chunk << 18)
            ids = pa.concat_arrays(owners)
            schema = pa.schema([(id_col, ids.type), ("start", pa.int64()), ("length", pa.int64()), ("token_ids", pa.binary()),
                                ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
            pieces = balance(np.array([len(t) // 4 for t in texts]), length, longest)
            for at in range(0, len(pieces), ROWS):
                document, start, size, sequence, offset = zip(*pieces[at:at + ROWS])
                yield to_batch(schema, ids.take(pa.array(document)), start, size,
                               [texts[d][4 * s:4 * (s + n)] for d, s, n in zip(document, start, size)],
                               [len(texts[d]) // 4 for d in document], [first + s for s in sequence], offset)

        for batch in batches:
            for part in text_slices([batch], limit=SLICE):
                owners.append(part.column(0))
                found = [ids + last for ids in tokenizer.encode([t or "" for t in part.column(1).to_pylist()])]
                texts += found
                held += sum(map(len, found)) // 4
                if held >= TOGETHER:
                    yield from packed()
                    chunk, owners, texts, held = chunk + 1, [], [], 0
        if held:
            yield from packed()

    return rows.mapInArrow(pack, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, start bigint, length bigint, "
                                 "token_ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
