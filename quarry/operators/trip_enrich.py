"""Per-row trip enrichment: durations, speed, date parts, revenue per mile and labels.

All of it is one projection, so it runs inside whole-stage code generation with no
shuffle, and a filter placed after it still reaches the Parquet scan. A NULL input
gives a NULL derived value; no row is ever removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.buckets import bucketize
from quarry.functions.parse import micros_between, to_double, to_timestamp

DROPPED_COLUMNS = ["VendorID", "store_and_fwd_flag", "RatecodeID"]

DERIVED_COLUMNS = [
    "trip_duration_minutes",
    "average_speed_mph",
    "pickup_year",
    "pickup_month",
    "revenue_per_mile",
    "trip_distance_category",
    "fare_category",
    "trip_time_of_day",
]

# Single-precision output columns; the year and month are narrowed to small integers.
FLOAT_COLUMNS = [
    "trip_distance",
    "fare_amount",
    "total_amount",
    "passenger_count",
    "trip_duration_minutes",
    "average_speed_mph",
    "revenue_per_mile",
]

DISTANCE_EDGES = [float("-inf"), 2, 10, float("inf")]
DISTANCE_LABELS = ["Short", "Medium", "Long"]
FARE_EDGES = [float("-inf"), 20, 50, float("inf")]
FARE_LABELS = ["Low", "Medium", "High"]
# Pickup hours (right-closed): 0-5, 6-11, 12-17, 18-23.
HOUR_EDGES = [-1, 5, 11, 17, 24]
HOUR_LABELS = ["Night", "Morning", "Afternoon", "Evening"]


def duration_minutes(pickup: Column, dropoff: Column) -> Column:
    """Dropoff minus pickup in fractional minutes; zero and negative values kept."""
    return micros_between(pickup, dropoff).cast("double") / F.lit(60_000_000.0)


def average_speed(distance: Column, minutes: Column) -> Column:
    """Miles per hour when the duration is positive; otherwise NULL."""
    return F.when(minutes > 0, distance / (minutes / F.lit(60.0)))


def revenue_per_mile(total: Column, distance: Column) -> Column:
    """Total amount per mile when the distance is positive; otherwise NULL."""
    return F.when(distance > 0, total / distance)


def distance_category(distance: Column) -> Column:
    return bucketize(distance, DISTANCE_EDGES, DISTANCE_LABELS, closed="left")


def fare_category(fare: Column) -> Column:
    return bucketize(fare, FARE_EDGES, FARE_LABELS, closed="left")


def time_of_day(pickup: Column) -> Column:
    return bucketize(F.hour(pickup), HOUR_EDGES, HOUR_LABELS, closed="right")


def _typed(df: DataFrame) -> dict:
    return {f.name: f.dataType for f in df.schema.fields}


def parsed_inputs(df: DataFrame) -> dict[str, Column]:
    """Pickup and dropoff as timestamps and the amounts as doubles, whatever their stored type.

    A missing column is all NULL, so a file that lacks one still has a result schema.
    """
    types = _typed(df)
    out = {}
    for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
        out[c] = to_timestamp(F.col(c), types[c]) if c in types else F.lit(None).cast("timestamp_ntz")
    for c in ("trip_distance", "fare_amount", "total_amount", "passenger_count"):
        out[c] = to_double(F.col(c), types[c]) if c in types else F.lit(None).cast("double")
    return out


def derived_columns(df: DataFrame) -> dict[str, Column]:
    """The eight derived columns at full (double) precision."""
    p = parsed_inputs(df)
    pickup, dropoff = p["tpep_pickup_datetime"], p["tpep_dropoff_datetime"]
    distance, fare, total = p["trip_distance"], p["fare_amount"], p["total_amount"]
    minutes = duration_minutes(pickup, dropoff)
    return {
        "trip_duration_minutes": minutes,
        "average_speed_mph": average_speed(distance, minutes),
        "pickup_year": F.year(pickup),
        "pickup_month": F.month(pickup),
        "revenue_per_mile": revenue_per_mile(total, distance),
        "trip_distance_category": distance_category(distance),
        "fare_category": fare_category(fare),
        "trip_time_of_day": time_of_day(pickup),
    }


def drop_unused(df: DataFrame) -> DataFrame:
    """Remove the vendor, store-and-forward and rate-code columns where present."""
    return df.drop(*[c for c in DROPPED_COLUMNS if c in df.columns])


def narrow(df: DataFrame) -> DataFrame:
    """Single-precision amounts and derived measures; year as smallint, month as tinyint."""
    out = []
    for c in df.columns:
        if c in FLOAT_COLUMNS:
            out.append(F.col(c).cast("float").alias(c))
        elif c == "pickup_year":
            out.append(F.col(c).cast("smallint").alias(c))
        elif c == "pickup_month":
            out.append(F.col(c).cast("tinyint").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def enrich(df: DataFrame) -> DataFrame:
    """Full trip transform: parse, drop unused columns, derive, then narrow the types.

    Output keeps the remaining input columns in order and appends the derived ones.
    """
    p = parsed_inputs(df)
    derived = derived_columns(df)
    kept = [c for c in df.columns if c not in DROPPED_COLUMNS]
    base = [p[c].alias(c) if c in p else F.col(c) for c in kept]
    wide = df.select(*base, *[derived[name].alias(name) for name in DERIVED_COLUMNS])
    return narrow(wide)
