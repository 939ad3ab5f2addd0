"""Named corpus jobs: each takes a session and a folder of tables and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontaminate, embedding_dedup, kd_shards, language_id, license_scan, minhash_dedup, mixing, quality, repeats, word_pieces
from quarry.llm.sampling import remainder
from quarry.sources.tables import read_table


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; labels of one quarter of the ids stay unseen for evaluation."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = remainder(F.col("doc_id"), 4) == 2
    model = quality.train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", quality.quality_score(model, spark, F.col("text")).alias("score"))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.GOOD).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; one fifth of the ids stay unseen for evaluation."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = remainder(F.col("doc_id"), 5) == 0
    model = language_id.train(docs.where(~held_out))
    found = language_id.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_scan.scan(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mixture of sources takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    counted = mixing.with_copies(docs)
    return counted.select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), (F.col("_copies") * F.col("_size")).cast("long").alias("taken"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of equal bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    measured = kd_shards.with_shard(docs, shards=16)
    return measured.select(
        "doc_id", kd_shards.byte_size(F.col("text")).alias("size"), F.crc32("text").alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and which document of it stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    grouped = minhash_dedup.with_components(docs)
    return grouped.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every vector, and which vector of a component stays."""
    linked = embedding_dedup.with_components(read_table(spark, data_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages that stand earlier are removed."""
    cut = repeats.without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item that a document holds, with its edit distance there."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.leaked_items(F.col("text"), read_table(spark, data_dir, "benchmark"))
    return docs.select("doc_id", F.explode(found).alias("leak")).select("doc_id", "leak.item_id", "leak.distance")


def token_ids(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token ids of every document, decoded again. ``vocabulary`` is a file, by default in ``TOKENIZER_DIR``."""
    words = word_pieces.load(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    digest = word_pieces.digests(spark, words)
    return read_table(spark, data_dir, "documents").select("doc_id", digest("text").alias("d")).select("doc_id", "d.*")
