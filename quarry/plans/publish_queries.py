"""Publishing query: trip output and delivery outputs copied to a storage location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import admission_queries as admq
from quarry.plans import admissions as runner
from quarry.plans import trips as tripjob
from quarry.sinks import deliveries as out
from quarry.sinks import snapshot
from quarry.sinks.parquet import read_partitioned
from quarry.sources.tables import read_table
from quarry.workspace import fresh_dir


def publish_snapshot(
    spark: SparkSession, data_dir: str, root: str | None = None, prefix: str = "quarry"
) -> DataFrame:
    """Run both jobs, publish their outputs under ``root``/``prefix`` and count what landed."""
    target_root = root or fresh_dir(spark, "published")
    trips = read_table(spark, data_dir, "taxi_trips")
    result = tripjob.publish_passing(
        trips, fresh_dir(spark, "trips", "curated"), fresh_dir(spark, "trips", "findings")
    )
    schema = tripjob.enriched_schema(trips)
    if result.passed:
        trip_target = snapshot.publish_trips(spark, result.output, schema, target_root, prefix)
        trip_counts = (
            read_partitioned(spark, trip_target, schema)
            .groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit("trips").alias("dataset"), "source_file", "row_count")
        )
    else:
        trip_counts = spark.createDataFrame([], "dataset string, source_file string, row_count bigint")

    frames = admq.delivery_frames(spark, data_dir)
    outputs = runner.DeliveryOutputs(fresh_dir(spark, "admissions", "rows"))
    runner.run(spark, frames, outputs)
    target = runner.DeliveryOutputs(f"{target_root.rstrip('/')}/{prefix.strip('/')}")
    columns = {"clean": frames.processed.columns, "invalid": frames.quarantine.columns}
    snapshot.publish_deliveries(spark, outputs, target, columns)
    names = frames.validation.select(
        "source_file", out.delivery_name(F.col("source_file")).alias(out.DELIVERY_COLUMN)
    )
    live = out.live(spark, target.ledger)
    parts = []
    for name in ("clean", "invalid"):
        counts = out.read_csv(spark, getattr(target, name), columns[name], live).groupBy(out.DELIVERY_COLUMN).agg(
            F.count(F.lit(1)).alias("row_count")
        )
        parts.append(
            names.join(counts, out.DELIVERY_COLUMN).select(
                F.lit(f"admissions_{name}").alias("dataset"), "source_file", "row_count"
            )
        )
    return trip_counts.unionByName(parts[0]).unionByName(parts[1])
