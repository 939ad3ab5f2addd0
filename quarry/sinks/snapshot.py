"""Publish outputs to a storage location: any file system Spark can write to.

Trip output goes under ``<root>/<prefix>/<UTC run time>/``; delivery outputs go
under ``<root>/<prefix>/`` and take the place of earlier ones. Writes go
through Spark's committers, so an upload error fails the job instead of being
swallowed.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sinks import deliveries as out
from quarry.sinks.layout import DeliveryOutputs
from quarry.sinks.parquet import read_partitioned, write_partitioned


def run_stamp() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def publish_trips(spark: SparkSession, source: str, schema, root: str, prefix: str) -> str:
    target = f"{root.rstrip('/')}/{prefix.strip('/')}/{run_stamp()}/trips"
    write_partitioned(read_partitioned(spark, source, schema), target)
    return target


def publish_deliveries(spark: SparkSession, outputs: DeliveryOutputs, target: DeliveryOutputs, columns: dict[str, list[str]]) -> None:
    """Copy the outputs in force of every delivery, value for value, and the ledger records that name them.

    ``columns`` names the columns of ``clean`` and ``invalid``. The copy can be read like the
    original: what an earlier copy held of a delivery is out of force, also if nothing replaces it.
    """
    ledger = out.read_ledger(spark, outputs.ledger)
    last = out.live(spark, outputs.ledger).checkpoint(eager=True)
    for name in ("clean", "invalid"):
        # Cells are escaped already, so they are not escaped again.
        rows = out.read_csv_exact(spark, getattr(outputs, name), columns[name], last)
        _copy(rows, last).options(**out.CSV_WRITE_OPTIONS).csv(getattr(target, name))
    _copy(out.read_summary_text(spark, outputs.summary, last), last).text(target.summary)
    records = ledger.withColumnRenamed("batch_id", out.RUN_COLUMN).where(F.col("status") != "picked")
    in_force = records.join(last.select("path", out.RUN_COLUMN, "version"), ["path", out.RUN_COLUMN], "left_semi")
    stamped = in_force.withColumnRenamed(out.RUN_COLUMN, "batch_id").withColumn("event_at", F.current_timestamp())
    out.append_ledger(stamped, target.ledger)


def _copy(rows: DataFrame, live: DataFrame):
    """Writer of the same folders; each task writes those that it has read."""
    runs = F.broadcast(live.select(out.DELIVERY_COLUMN, out.RUN_COLUMN))
    return (
        rows.join(runs, out.DELIVERY_COLUMN).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy(out.RUN_COLUMN, out.DELIVERY_COLUMN)
    )
