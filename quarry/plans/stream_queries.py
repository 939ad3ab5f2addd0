"""Named streaming queries over a folder of tables: each is ``fn(spark, data_dir, ...)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.admissions import REQUIRED_COLUMNS
from quarry.operators.deliveries import DERIVED_OUTPUT
from quarry.plans.admissions import DeliveryOutputs
from quarry.streaming import arrivals, versions
from quarry.workspace import fresh_dir

PUBLISHED = (
    "source_file string, line_no bigint, patient_id string, name string, "
    "age double, gender string, admission_date string, discharge_date string, "
    "diagnosis string, ward string, doctor_id string, cost_eur double, insurance string, "
    "readmission boolean, length_of_stay_days bigint, age_group string, cost_per_day double"
)


def _sightings(spark: SparkSession, data_dir: str, sink_dir: str | None, checkpoint_dir: str | None) -> DataFrame:
    """All sightings of watched files kept so far, after taking what the stream has."""
    sink = sink_dir or fresh_dir(spark, "arrivals", "sightings")
    ckpt = checkpoint_dir or fresh_dir(spark, "arrivals", "checkpoint")
    arrivals.start(arrivals.table_stream(spark, data_dir, "arrival_events"), sink, ckpt).awaitTermination()
    return spark.read.schema(arrivals.SIGHTING).parquet(sink)


def arrival_repeat_suppression(
    spark: SparkSession,
    data_dir: str,
    sink_dir: str | None = None,
    checkpoint_dir: str | None = None,
    window_seconds: float = arrivals.WINDOW_SECONDS,
) -> DataFrame:
    """Stream the watcher's ``arrival_events``; return the sightings that trigger a run.

    Drains what is available and stops; run again with the same checkpoint and
    sink to continue where it left off.
    """
    return arrivals.triggers(_sightings(spark, data_dir, sink_dir, checkpoint_dir), window_seconds)


def settled_file_triggers(
    spark: SparkSession, data_dir: str, sink_dir: str | None = None, checkpoint_dir: str | None = None
) -> DataFrame:
    """Stream ``arrival_events``; return one run per file version that has stopped changing.

    Waiting files and past triggers follow from the sightings that the sink keeps, so a
    restart with the same checkpoint and sink continues where the last run left off.
    """
    seen = _sightings(spark, data_dir, sink_dir, checkpoint_dir)
    return arrivals.spaced(arrivals.settled(seen)).select("event_id", "path", "sha256", F.col("seen_at").alias("triggered_at"))


def admissions_stream_ingest(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Stream ``admission_files``, one run per file version; return each path's latest clean rows.

    Drains what is available and stops; run again with the same checkpoint and
    output folder to continue where it left off.
    """
    outputs = DeliveryOutputs(output_root or fresh_dir(spark, "stream", "out"))
    ckpt = checkpoint_dir or fresh_dir(spark, "stream", "checkpoint")
    versions.start(arrivals.table_stream(spark, data_dir, "admission_files"), outputs, ckpt).awaitTermination()
    rows = versions.published(spark, outputs, PUBLISHED)
    return rows.select("source_file", "line_no", *REQUIRED_COLUMNS, *DERIVED_OUTPUT)
