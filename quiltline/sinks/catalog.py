"""Catalog tables and views: managed and external tables, create-as-select,
appends and schema-checked overwrites, views over files or queries, and
refreshing a table whose files another writer changed.

Tables are Parquet tables in the session catalog. A managed table's files
live under its database location and go with a drop; an external table
points at a location the caller owns, and a drop leaves its files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")


def write_managed_table(df: DataFrame, database: str, name: str,
                        partition_by: tuple[str, ...] = ()) -> str:
    """Replace a managed table (data and schema) with ``df``."""
    table = f"{database}.{name}"
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    return table


def write_external_table(df: DataFrame, table: str, location: str,
                         comment: str | None = None) -> str:
    """Write ``df`` to ``location`` and register it as an external table;
    dropping the table later keeps the files."""
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(table)
    if comment:
        escaped = comment.replace("'", "\\'")
        df.sparkSession.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('comment' = '{escaped}')")
    return table


def register_external_table(spark: SparkSession, table: str, location: str,
                            source: str = "parquet", schema=None, **options) -> DataFrame:
    """Register files already at ``location`` as a table without moving them."""
    return spark.catalog.createTable(table, path=location, source=source, schema=schema,
                                     **options)


def create_table_as(spark: SparkSession, table: str, query: str) -> DataFrame:
    """Create a Parquet table from a query (columns selected and renamed in
    the query)."""
    spark.sql(f"CREATE TABLE {table} USING parquet AS {query}")
    return spark.table(table)


def create_external_table(spark: SparkSession, table: str, location: str, schema: T.StructType) -> None:
    """Create an empty Parquet table at ``location`` unless it exists. Dropping
    the table later keeps the files."""
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=location, source="parquet", schema=schema)


def _check_columns(df: DataFrame, table: str) -> None:
    """Refuse rows whose columns differ from the table's in name, type or order,
    before anything is written."""
    stored = spark_columns(df.sparkSession.table(table))
    if spark_columns(df) != stored:
        raise ValueError(f"columns {spark_columns(df)} do not match table {table} {stored}")


def spark_columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def insert_append(df: DataFrame, table: str) -> None:
    """Append rows to an existing table; running it twice adds the rows twice."""
    _check_columns(df, table)
    df.write.insertInto(table, overwrite=False)


def insert_overwrite(df: DataFrame, table: str) -> None:
    """Replace the rows of an existing table, keeping its schema."""
    _check_columns(df, table)
    df.write.insertInto(table, overwrite=True)


def name_query(df: DataFrame, name: str, temporary: bool = True) -> None:
    """Name a query as a view: session-scoped (temporary) or global to the
    application."""
    if temporary:
        df.createOrReplaceTempView(name)
    else:
        df.createOrReplaceGlobalTempView(name)


def refresh(spark: SparkSession, table_or_path: str) -> None:
    """Drop cached file listings so files appended by another writer show."""
    if "/" in table_or_path:
        spark.catalog.refreshByPath(table_or_path)
    else:
        spark.catalog.refreshTable(table_or_path)


def publish(spark: SparkSession, name: str, path: str, columns: list[str] | None = None,
            fmt: str = "parquet") -> None:
    """Point the catalog name ``name`` at the table folder ``path``.

    Readers query the name; a rewrite (compaction, clustering) writes a
    complete new folder and then republishes, which swaps the name in one
    catalog update, so a reader sees either the old files or the new ones,
    never a partial write."""
    select = ", ".join(f"`{c}`" for c in columns) if columns else "*"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {select} FROM {fmt}.`{path}`")
