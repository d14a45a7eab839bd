"""Readers for files queried in place: Parquet, JSON, CSV (typed, inferred
or strict), text, whole binary files, XML and JDBC tables.

Declared schemas are preferred everywhere: inference costs an extra pass
over the data and can change with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quiltline.functions.columns import python_normalize_name


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def scan_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON lines; with a schema the fields bind by name, without one the
    schema is inferred (one extra pass)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             sep: str = ",", header: bool = True) -> DataFrame:
    """Delimited text bound by position; all strings unless a schema is given."""
    reader = spark.read.option("sep", sep).option("header", str(header).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_strict(spark: SparkSession, path: str, schema: T.StructType | str,
                    sep: str = ",", header: bool = True) -> DataFrame:
    """Delimited text where any malformed line (a field count other than the
    schema's) aborts the whole read. Text fields stay as they are, also empty."""
    rows = (spark.read.schema(schema)
            .option("sep", sep).option("header", str(header).lower())
            .option("mode", "FAILFAST").option("quote", '"').option("escape", '"')
            .option("recursiveFileLookup", "true")
            .csv(path))
    return rows.select(*(F.coalesce(c, F.lit("")).alias(c) if kind == "string" else c for c, kind in rows.dtypes))


def scan_csv_inferred(spark: SparkSession, path: str, sep: str = ",",
                      header: bool = True) -> DataFrame:
    """Delimited text with column types inferred from the data (an extra pass)."""
    return (spark.read.option("sep", sep).option("header", str(header).lower())
            .option("inferSchema", "true").csv(path))


def scan_fixed_width(spark: SparkSession, path: str,
                     layout: list[tuple[str, int, int]]) -> DataFrame:
    """Fixed-width text: each field is the 1-based (start, width) slice of a
    line, trimmed, with empty slices as null; one projection for all fields."""
    fields = [F.nullif(F.trim(F.substring("value", start, width)), F.lit("")).alias(name)
              for name, start, width in layout]
    return spark.read.text(path).select(*fields)


def write_csv(df: DataFrame, path: str, sep: str = ",", header: bool = True,
              mode: str = "overwrite") -> None:
    """Delimited text; appends should pass the table's own separator."""
    df.write.mode(mode).option("sep", sep).option("header", str(header).lower()).csv(path)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line."""
    return spark.read.text(path)


def scan_binary_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """One row per file under ``path``: path, modification time, length and
    the whole content as bytes."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select("path", F.col("modificationTime").alias("modified"),
                                    "length", "content")


def scan_xml(spark: SparkSession, path: str, row_tag: str,
             schema: T.StructType | str | None = None) -> DataFrame:
    """XML documents; attributes get a leading underscore, nested elements
    become structs."""
    reader = spark.read.format("xml").option("rowTag", row_tag)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def scan_jdbc_partitioned(spark: SparkSession, url: str, table: str, column: str,
                          lower: int, upper: int, partitions: int,
                          properties: dict | None = None) -> DataFrame:
    """Parallel range read of a database table. The bounds split the
    ``column`` range into ``partitions`` reads (they do not filter); filters
    applied to the result are pushed to the database."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def header_schema(header: str, sep: str, fields: tuple[str, ...]) -> T.StructType:
    """All-string schema in a file's header order, the header names matched
    to ``fields`` ignoring case and underscores."""
    known = {python_normalize_name(f): f for f in fields}
    names = []
    for raw in header.rstrip("\r\n").split(sep):
        name = known.get(python_normalize_name(raw.strip('"')))
        if name is None:
            raise ValueError(f"header field {raw!r} matches no known field")
        names.append(name)
    return T.StructType([T.StructField(n, T.StringType()) for n in names])
