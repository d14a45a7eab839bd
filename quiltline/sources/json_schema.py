"""Schema inference for JSON text columns.

Spark merges the shapes of all documents in one distributed aggregate
(``schema_of_variant_agg`` over ``parse_json``); only the merged type text,
whose size is bounded by the number of distinct fields, reaches the driver.
The merged type is read as a tree and mapped to the types a declared stream schema uses: whole
numbers to bigint, numbers with a fraction to double, conflicting kinds and
always-null fields to string.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A field name before its colon (quoted if it is not a plain word), or a type name.
NAME = re.compile(r"`((?:[^`]|``)*)`: |([^:`]*): ")
KIND = re.compile(r"[A-Z_]+(\(\d+, ?(\d+)\))?")
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
WHOLE_NUMBERS = {"TINYINT", "SMALLINT", "INT", "BIGINT"}


def _read_type(merged: str, at: int = 0) -> tuple[T.DataType, int]:
    """The type that starts at a place of the merged type text, and where it ends."""
    if merged.startswith("OBJECT<", at):
        at, fields = at + 7, []
        while merged[at] != ">":
            name = NAME.match(merged, at)
            dtype, at = _read_type(merged, name.end())
            fields.append(T.StructField(name[2] if name[1] is None else name[1].replace("``", "`"), dtype))
            at += 2 * merged.startswith(", ", at)
        return T.StructType(fields), at + 1
    if merged.startswith("ARRAY<", at):
        element, at = _read_type(merged, at + 6)
        return T.ArrayType(element), at + 1
    kind = KIND.match(merged, at)
    if kind[0] in WHOLE_NUMBERS:
        return T.LongType(), kind.end()
    if kind[0] == "BOOLEAN":
        return T.BooleanType(), kind.end()
    fraction = kind[1] or kind[0] in ("FLOAT", "DOUBLE")
    return T.DoubleType() if fraction else T.StringType(), kind.end()


def _ddl(dtype: T.DataType) -> str:
    if isinstance(dtype, T.StructType):
        return f"struct<{', '.join(_ddl_field(f) for f in dtype.fields)}>"
    if isinstance(dtype, T.ArrayType):
        return f"array<{_ddl(dtype.elementType)}>"
    return dtype.simpleString()


def _ddl_field(field: T.StructField) -> str:
    name = field.name.replace("`", "``")
    return f"`{name}` {_ddl(field.dataType)}"


def _leaves(dtype: T.DataType, path: str):
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            yield from _leaves(f.dataType, f"{path}.{f.name}" if path else f.name)
    elif isinstance(dtype, T.ArrayType):
        yield from _leaves(dtype.elementType, f"{path}[]")
    else:
        yield path, dtype.simpleString()


def infer_json_leaves(df: DataFrame, column: str) -> tuple[DataFrame, str]:
    """Leaf field paths (structs joined by dots, array elements as ``[]``)
    with their inferred types, and the inferred schema as DDL text."""
    spark = df.sparkSession
    before = spark.conf.get(REPEATED_KEYS, "false")
    spark.conf.set(REPEATED_KEYS, "true")  # the last value counts, as for from_json
    try:
        merged = df.select(F.schema_of_variant_agg(F.try_parse_json(column))).first()[0]
    finally:
        spark.conf.set(REPEATED_KEYS, before)
    empty = spark.createDataFrame([], "field_path string, type string")
    if not merged or not merged.startswith("OBJECT<"):
        return empty, ""
    schema = _read_type(merged)[0]
    rows = list(_leaves(schema, ""))
    ddl = ", ".join(map(_ddl_field, schema.fields))
    return spark.createDataFrame(rows, "field_path string, type string"), ddl
