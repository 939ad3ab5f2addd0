"""Process a stream of delivered file versions, each one as a delivery of its own.

An arrival is a row of (``file_id``, ``path``, ``modified_at``, ``content``), so new content
under a used path and names of any form arrive like all others. Each version has its own
run and its own output folders, and the arrivals of every batch are listed beside them.
What counts for a path is its latest version, whatever the order of arrival: an older one
that comes late changes nothing, and a latest one that fails leaves the path without rows.

A replayed batch replaces its own list and outputs, so it adds nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans import admissions as runner
from quarry.plans import files as plan
from quarry.sources import files as src

ARRIVAL = "file_id long, path string, modified_at timestamp, batch long"


def _arrivals(outputs: runner.DeliveryOutputs) -> str:
    return f"{outputs.root}/arrivals"


def process(spark: SparkSession, arrived: DataFrame, outputs: runner.DeliveryOutputs, batch_id: int) -> None:
    """Run the delivery job on every version that arrived in one batch."""
    plan.ingest_versions(spark, arrived, outputs, batch_id)
    (
        arrived.select("file_id", "path", "modified_at", F.lit(batch_id).cast("long").alias("batch"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
        .parquet(_arrivals(outputs))
    )


def start(
    versions: DataFrame,
    outputs: runner.DeliveryOutputs,
    checkpoint_dir: str,
    available_now: bool = True,
    folder: str = src.DEFAULT_FOLDER,
    ext: str = src.DEFAULT_EXTENSION,
) -> StreamingQuery:
    """Process the versions of files directly in ``folder`` with extension ``ext``."""
    here = src.folder_of(F.col("path")) == F.lit(folder.rstrip("/"))
    taken = versions.where(here & (src.extension(src.base_name(F.col("path"))) == F.lit(ext)))

    def each_batch(batch: DataFrame, epoch: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            process(batch.sparkSession, batch, outputs, epoch)
        finally:
            batch.unpersist()

    writer = taken.select("file_id", "path", "modified_at", "content").writeStream.foreachBatch(each_batch)
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def published(spark: SparkSession, outputs: runner.DeliveryOutputs, schema: str) -> DataFrame:
    """Clean rows of each path's latest version; ``schema`` is that of the published rows."""
    arrived = spark.read.schema(ARRIVAL).parquet(_arrivals(outputs))
    latest = arrived.groupBy("path").agg(F.max(F.struct("modified_at", "file_id")).alias("last"))
    latest = latest.select("path", "last.*").select("path", src.version_name().alias("source_file"))
    rows = spark.read.schema(schema).parquet(outputs.published)
    return rows.join(latest, "source_file").withColumn("source_file", F.col("path")).drop("path")
