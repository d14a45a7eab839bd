"""Helpers shared by the text operators: bounded Arrow slices and id hashing."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 8 << 20


def text_slices(batches, column: int = 1, limit: int = SLICE_BYTES):
    """Cut record batches so that the strings of one column in a slice take
    about ``limit`` bytes at most (a single longer text is a slice of its own)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if len(sizes) > start:
            yield batch.slice(start)


def to_batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A record batch from plain lists or arrays in the schema's order."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, type=f.type)
         for c, f in zip(columns, schema)], schema=schema)


def held_out(id_col: str) -> Column:
    """Rows kept away from training: a third, chosen by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def drawn(id_col: str, sample: int, of: int) -> Column:
    """Choose about ``sample`` of ``of`` rows by a hash of the id. The choice is
    made where the rows are, so no more than the sample moves."""
    return F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < F.lit(int((1 << 30) * min(1.0, sample / max(of, 1))))


def filter_texts(df: DataFrame, text_col: str, passes) -> DataFrame:
    """The rows of ``df``, with all their columns as they are, whose texts pass.
    ``passes`` takes a list of texts (or nulls) and returns a list of booleans."""
    place = df.columns.index(text_col)

    def keep(batches):
        for part in text_slices(batches, place):
            yield part.filter(pa.array(passes(part.column(place).to_pylist()), pa.bool_()))

    return df.mapInArrow(keep, df.schema)
