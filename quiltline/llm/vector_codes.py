"""Short codes for vectors: each vector is cut into equal parts, and each part
is replaced by the number of the nearest entry in a codebook of its own.

The codebooks are learned by k-means in whole numbers, so results are exact and
do not depend on how rows are spread. Most distances are never computed: every
part keeps its nearest entries in order, each with a lower bound on the distance
to it and to all later ones, and one outer bound for the entries not listed.
Bounds shrink by as much as entries move. A part whose own entry is nearer than
all bounds stays; otherwise only as many entries are compared as the bounds
leave open. The number of listed entries follows what the last round needed.

Parts and bounds are stored between rounds in the shared folder; each round
reads the table of the one before and sends a sum per codebook entry to the
driver.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiltline.session import new_run_dir

SCALE, PARTS, ENTRIES, ROUNDS = 4096, 8, 16, 6
ROWS, FAR, SETTLED = 2048, 2**31 - 1, 0.99


def whole(values: np.ndarray, width: int) -> np.ndarray:
    """Components as multiples of 1/SCALE, rounded down."""
    scaled = np.floor(values.astype(np.float64) * SCALE)
    if scaled.size and np.abs(scaled).max() > isqrt(2**63 // width) // 2:
        raise ValueError("vector components are too large for exact 64-bit distances")
    return scaled.astype(np.int64)


def root_below(squares: np.ndarray) -> np.ndarray:
    roots = np.sqrt(squares).astype(np.int64)
    return roots - (roots * roots > squares)


def squared(x: np.ndarray, books: np.ndarray, part: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of each part to some entries of its codebook."""
    apart = x[:, None] - books[part[:, None], entries]
    return np.einsum("ijk,ijk->ij", apart, apart)


def compare_all(x, books, part, listed):
    """The nearest entries in order (ties to the lower number), the bounds of
    all but the first, and the squared distance to the first."""
    count = books.shape[1]
    apart = squared(x, books, part, np.broadcast_to(np.arange(count), (len(x), count)))
    order = np.argsort(apart, axis=1, kind="stable")
    apart = np.take_along_axis(apart, order, 1)
    lower = np.full((len(x), listed + 1), FAR, np.int64)
    known = root_below(apart[:, 1:listed + 2])
    lower[:, :known.shape[1]] = known
    return order[:, :listed + 1], lower, apart[:, 0]


def reassign(x, books, part, near, lower, moves):
    """One round for parts with the lists and bounds of the last: new lists,
    bounds and squared distances, and how many bounds each part failed."""
    listed = near.shape[1] - 1
    near, lower = near.copy(), lower.copy()
    lower[:, :listed] -= moves[part[:, None], near[:, 1:]]
    lower[:, listed] -= moves.max(axis=1)[part]
    lower = np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1].copy()
    error = squared(x, books, part, near[:, :1])[:, 0]
    failed = (np.maximum(lower, 0) ** 2 <= error[:, None]).sum(axis=1)
    for depth in range(1, listed + 1):
        rows = np.flatnonzero(failed == depth)
        if len(rows):
            open_ = np.sort(near[rows, :depth + 1], axis=1)
            apart = squared(x[rows], books, part[rows], open_)
            order = np.argsort(apart, axis=1, kind="stable")
            apart = np.take_along_axis(apart, order, 1)
            near[rows, :depth + 1] = np.take_along_axis(open_, order, 1)
            lower[rows, :depth], error[rows] = root_below(apart[:, 1:]), apart[:, 0]
    rows = np.flatnonzero(failed > listed)
    if len(rows):
        near[rows], lower[rows], error[rows] = compare_all(x[rows], books, part[rows], listed)
    return near, lower, error, failed


def encode_vectors(vectors: DataFrame, keep: list[str], id_col: str = "vec_id", vector_col: str = "embedding",
                   parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks on all vectors and encode them: the columns ``keep`` (none
    of them named ``code`` or ``error``), ``code`` with two hex digits per part,
    and ``error``, the squared distance to the coded vector; with them the
    codebooks as an array ``[part, entry, component]``.

    Codebooks start with the vectors of the smallest ids, null ids last; with
    fewer vectors than ``entries`` there are fewer entries. Vectors that are
    null, empty or hold null or non-finite components are left out. All others
    must have one length, a multiple of ``parts``. Equal vectors get equal
    codes; without vectors the result is empty."""
    spark, run = vectors.sparkSession, new_run_dir(vectors.sparkSession, "vector-codes")
    usable = vectors.filter(F.forall(vector_col, lambda x: F.abs(x) < float("inf")) & (F.size(vector_col) > 0))
    first = [row[0] for row in usable.orderBy(F.col(id_col).asc_nulls_last(), vector_col)
             .select(vector_col).limit(entries).collect()]
    length = len(first[0]) if first else parts
    if any(len(vector) != length for vector in first):
        raise ValueError("vectors differ in length")
    if length % parts:
        raise ValueError(f"{length} components can't be cut into {parts} equal parts")
    width, entries = length // parts, len(first)
    books = whole(np.array(first, np.float64), width).reshape(entries, parts, width).swapaxes(0, 1).copy()
    listed, moves, held = min(max(entries // 4, 1), max(entries - 1, 0)), None, None

    row = F.struct(*keep).alias("row")
    table = usable.select(row, F.col(vector_col).alias("x"))
    columns = "x array<int>, near array<smallint>, lower array<int>, error bigint, totals array<bigint>"
    types = [pa.list_(pa.int32()), pa.list_(pa.int16()), pa.list_(pa.int32()), pa.int64(), pa.list_(pa.int64())]

    def one_round(books, moves, listed, held):
        def lists(values, kind):
            size = values.shape[1]
            return pa.ListArray.from_arrays(
                pa.array(np.arange(len(values) + 1, dtype=np.int32) * size), pa.array(values.ravel(), kind))

        def matrix(column):
            return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

        def assign(batches):
            sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
            depths, schema = np.zeros(entries + 2, np.int64), None
            for batch in batches:
                schema = schema or pa.schema([batch.schema[0], *map(pa.field, ("x", "near", "lower", "error", "totals"), types)])
                for at in range(0, batch.num_rows, ROWS):
                    some = batch.slice(at, ROWS)
                    if moves is None:
                        if pc.any(pc.not_equal(pc.list_value_length(some.column(1)), length)).as_py():
                            raise ValueError("vectors differ in length")
                        x = whole(matrix(some.column(1)), width)
                    else:
                        x = matrix(some.column(1)).astype(np.int64)
                    items, part = x.reshape(-1, width), np.tile(np.arange(parts), len(x))
                    if moves is None:
                        near, lower, error = compare_all(items, books, part, listed)
                    else:
                        near = matrix(some.column(2)).reshape(len(items), held + 1)[:, :listed + 1].astype(np.int64)
                        lower = matrix(some.column(3)).reshape(len(items), held + 1).astype(np.int64)
                        lower[:, listed] = lower[:, listed:].min(axis=1)
                        near, lower, error, failed = reassign(items, books, part, near, lower[:, :listed + 1], moves)
                        depths[:listed + 2] += np.bincount(failed, minlength=listed + 2)
                    own = part * entries + near[:, 0]
                    order = np.argsort(own, kind="stable")
                    found, starts = np.unique(own[order], return_index=True)
                    sums[found] += np.add.reduceat(items[order], starts, axis=0)
                    counts += np.bincount(own, minlength=len(counts))
                    yield pa.RecordBatch.from_arrays(
                        [some.column(0), lists(x, pa.int32()), lists(near.reshape(len(x), -1), pa.int16()),
                         lists(np.clip(lower, -1, FAR).reshape(len(x), -1), pa.int32()),
                         pa.array(error.reshape(-1, parts).sum(axis=1)), pa.nulls(len(x), types[4])], schema=schema)
            if schema:  # the last row of a task holds its sums
                totals = np.concatenate([sums.ravel(), counts, depths])
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(1, schema[0].type), *(pa.nulls(1, t) for t in types[:4]), lists(totals[None], pa.int64())],
                    schema=schema)

        return assign

    for step in range(rounds + 1):
        path = f"{run}/{step % 2}"  # the table before the last one makes room
        kind = table.schema["row"].dataType.simpleString()
        (table.mapInArrow(one_round(books, moves, listed, held), f"row {kind}, {columns}")
         .write.mode("overwrite").parquet(path))
        stored = spark.read.parquet(path)
        table, held = stored.filter("totals is null").select("row", "x", "near", "lower", "error"), listed
        if step == rounds or not entries:
            break
        totals = np.zeros(parts * entries * (width + 1) + entries + 2, np.int64)
        for place, total in (stored.filter("totals is not null").select(F.posexplode("totals"))
                             .groupBy("pos").agg(F.sum("col")).collect()):
            totals[place] = total
        sums = totals[:books.size].reshape(books.shape)
        counts = totals[books.size:books.size + parts * entries].reshape(parts, entries, 1)
        moved = np.where(counts > 0, sums // np.maximum(counts, 1), books)
        apart = ((moved - books) ** 2).sum(axis=2)
        moves, books = root_below(apart) + (root_below(apart) ** 2 < apart), moved  # rounded up
        depths = totals[-entries - 2:][:listed + 1]
        if depths.sum():
            needed = int(np.searchsorted(np.cumsum(depths), SETTLED * depths.sum()))
            listed = min(listed, max(needed, entries // 8, 1))
    code = F.concat(*(F.lpad(F.lower(F.hex(F.col("near")[p * (held + 1)])), 2, "0") for p in range(parts)))
    return table.select("row.*", code.alias("code"), "error"), books
