"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and decides by one operator
of ``quiltline.llm``; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiltline.llm import jobs, language, simhash, toxicity
from quiltline.llm.batches import held_out
from quiltline.session import new_run_dir, read_input


def keep_clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    model = toxicity.fit_on_sample(docs.filter(~held_out("doc_id")), read_input(spark, data_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without words or in no language the network knows."""
    network = language.fit_on_sample(docs.filter(~held_out("doc_id")))
    return language.keep_identified(docs, network)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates: the one with the smallest
    id, rows without an id last. Rows are told apart by a number of their own,
    written with them so that it stays the same, as ids may repeat or be null."""
    path = new_run_dir(spark, "numbered")
    (docs.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id",
                                      F.monotonically_increasing_id().alias("row")))
     .write.parquet(f"{path}/documents"))
    rows = spark.read.parquet(f"{path}/documents")
    first = simhash.near_duplicates(rows, id_col="_key").filter("_key.row = component_id.row").select("_key.row")
    return rows.join(first, F.col("_key.row") == first["row"], "left_semi").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return jobs.packed_pieces(docs)


STAGES = [("toxicity", keep_clean), ("language", keep_known_languages),
          ("near_duplicates", keep_one_of_each), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each result is written to the
    shared folder and read again, so a lost executor costs part of one stage."""
    path = new_run_dir(spark, "corpus")
    docs = read_input(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
