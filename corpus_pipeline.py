"""Turn raw documents into training shards, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents that go on; ``run``
writes what a stage returns as Parquet, in the folder that executors share, and reads it
back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontaminate, kd_shards, minhash_dedup, mixing, quality
from quarry.llm.columns import bring_back, set_aside
from quarry.sources.tables import read_table
from quarry.workspace import fresh_dir

#: Word runs that near-duplicates share, of 100 that either text has.
SHARED_OF_100 = 80


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.train(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality.quality_score(model, spark, F.col("text")) >= quality.GOOD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and one of rows that are there twice.

    Rows without an id are told apart by their text, and give way to copies that have one.
    """
    by_text = F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    used = ("doc_id", "text")
    named = docs.select(*set_aside(docs, used), F.coalesce(F.col("doc_id").cast("long"), by_text).alias("_row"))
    groups = minhash_dedup.with_components(named.select(F.col("_row").alias("doc_id"), "text"), SHARED_OF_100)
    first = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("_row")).count().checkpoint()
    kept = named.join(first, "_row", "left_semi")
    if not first.where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["_row", "text"])
    return kept.select(bring_back(docs, used))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    found = decontaminate.leaked_items(F.col("text"), read_table(spark, data_dir, "benchmark"))
    return docs.where(F.size(found) == 0)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources asks for them."""
    return mixing.mix(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard and their place in it."""
    return kd_shards.with_shard(docs, shards=16)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        out = fresh_dir(spark, "corpus", name)
        stage(spark, docs, data_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
