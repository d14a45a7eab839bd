"""Cleaning and conforming operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiltline.functions.columns import clean_text, python_normalize_name


def normalize_nulls(df: DataFrame, tokens: tuple[str, ...] = ("", "null"),
                    columns: list[str] | None = None) -> DataFrame:
    """Trim string columns and turn empty or null-token values into null, in
    one projection over the string columns only."""
    targets = set(columns or [f.name for f in df.schema.fields
                              if f.dataType.simpleString() == "string"])
    return df.select(*[clean_text(c, tokens).alias(c) if c in targets else F.col(c)
                       for c in df.columns])


def conform_names(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename columns to ``names``, matching ignoring case and underscores.
    Two columns that match one name are rejected as ambiguous."""
    wanted = {python_normalize_name(n): n for n in names}
    renames: dict[str, str] = {}
    for c in df.columns:
        target = wanted.get(python_normalize_name(c))
        if target is None:
            continue
        if target in renames.values():
            raise ValueError(f"columns matching {target!r} are ambiguous")
        renames[c] = target
    return df.withColumnsRenamed(renames)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct; null equals null, so all-null rows collapse to one."""
    return df.distinct()


def consolidate_by_key(df: DataFrame, keys: list[str], required: list[str],
                       measures: list[str]) -> DataFrame:
    """Drop rows with a null required column, then one row per key with each
    measure's maximum non-null value (values may come from different rows)."""
    kept = df
    for c in required:
        kept = kept.filter(F.col(c).isNotNull())
    return kept.groupBy(*keys).agg(*[F.max(m).alias(m) for m in measures]) \
        .select(*[c for c in df.columns if c in keys or c in measures])


def fill_and_replace(df: DataFrame, fill: dict, replace: dict, replace_subset: list[str]) -> DataFrame:
    """Drop all-null rows, fill nulls, then replace whole values, in one pass."""
    return (df.na.drop(how="all")
            .na.fill(fill)
            .na.replace(replace, subset=replace_subset))


def add_lineage(df: DataFrame, ingested_at) -> DataFrame:
    """Stamp each row with the file it was read from and the run's time.
    ``df`` must come straight from a file scan (its hidden file metadata)."""
    return df.select("*", F.col("_metadata.file_path").alias("ingest_file_name"),
                     F.lit(ingested_at).cast("timestamp").alias("ingested_at"))


def repair_and_flag(df: DataFrame, column: str, junk: str, cast_to: str, flag: str) -> DataFrame:
    """Flag values holding ``junk`` (null stays null), strip it and cast the
    rest; the flag is computed before the repair."""
    value = F.col(column)
    return (df.withColumn(flag, F.instr(value, junk) > 0)
            .withColumn(column, F.regexp_replace(value, junk, "").try_cast(cast_to)))
