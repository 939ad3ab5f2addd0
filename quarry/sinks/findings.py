"""Store findings and verdicts of files that fail validation, before the run stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.trip_rules import FINDINGS_SCHEMA
from quarry.sinks.parquet import read_partitioned, write_partitioned

VERDICT_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("error_findings", T.LongType()),
        T.StructField("error_affected_rows", T.LongType()),
        T.StructField("warning_findings", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)


def store_failures(found: DataFrame, verdict: DataFrame, root: str, failing_only: bool = True) -> None:
    """Write every finding (warnings included) and the verdict of each failing file,
    or of every file when ``failing_only`` is false.

    Each file's partition is replaced, so a rerun stores its latest result once.
    """
    chosen = verdict.where(~F.col("passed")) if failing_only else verdict
    rows = found.join(chosen.select("source_file"), "source_file", "left_semi")
    write_partitioned(rows.select(*[f.name for f in FINDINGS_SCHEMA.fields]), f"{root}/findings")
    stamped = chosen.withColumn("recorded_at", F.current_timestamp())
    write_partitioned(stamped.select(*[f.name for f in VERDICT_SCHEMA.fields]), f"{root}/verdicts")


def read_findings(spark: SparkSession, root: str, files: list[str] | None = None) -> DataFrame:
    df = read_partitioned(spark, f"{root}/findings", FINDINGS_SCHEMA)
    return df if files is None else df.where(F.col("source_file").isin(files))


def read_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return read_partitioned(spark, f"{root}/verdicts", VERDICT_SCHEMA)
