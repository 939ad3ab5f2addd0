"""Trips that cannot be right for their route, judged by what its other trips are like.

A route is a pickup zone and a dropoff zone, in that direction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.trip_enrich import duration_minutes, parsed_inputs

ROUTE = ["PULocationID", "DOLocationID"]
#: A value is odd if it is more than this many times the typical one, or less than that part of it.
TIMES_TYPICAL = 10.0


def measured(trips: DataFrame) -> DataFrame:
    """Distance and duration of each trip as rows, copies of a trip once; only finite values above 0."""
    inputs = parsed_inputs(trips)
    values = {
        "trip_distance": inputs["trip_distance"].cast("double"),
        "trip_duration_minutes": duration_minutes(inputs["tpep_pickup_datetime"], inputs["tpep_dropoff_datetime"]),
    }
    once = trips.select("trip_id", "source_file", *ROUTE, *[v.alias(n) for n, v in values.items()]).dropDuplicates(["trip_id"])
    rows = F.inline(F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).alias("value")) for n in values]))
    return once.select("trip_id", "source_file", *ROUTE, rows).where(
        (F.col("value") > 0) & (F.col("value") < float("inf"))
    )


def outliers(trips: DataFrame, times: float = TIMES_TYPICAL) -> DataFrame:
    """Values far from the exact median of their route, with that median.

    Equal values are counted before they are shuffled, and the median is taken over the
    counts. So a busy route costs one row for each different value, not for each trip, and
    meters record hundredths of a mile and whole seconds.
    """
    rows = measured(trips)
    group = [*ROUTE, "measure"]
    counted = rows.groupBy(*group, "value").agg(F.count("*").alias("n"))
    typical = counted.groupBy(*group).agg(F.percentile("value", 0.5, F.col("n")).alias("typical_value"))
    odd = (F.col("value") > F.col("typical_value") * times) | (F.col("value") < F.col("typical_value") / times)
    return rows.join(typical, group).where(odd).select("trip_id", "source_file", "measure", "value", "typical_value")
