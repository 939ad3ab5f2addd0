"""Trips over several monthly files: late arrivals, and a profile of every numeric column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.trip_enrich import parsed_inputs

#: Standard deviation of the estimated number of distinct values, a quarter of the 5 % allowed at most.
DISTINCT_ERROR = 0.0125
#: Ranks of quantiles are off by at most one in this many rows.
RANK_ACCURACY = 10_000


def file_month(file: Column) -> Column:
    """Months since year 0 of a name that ends in _YYYY-MM.parquet, else NULL."""
    year, month = (F.regexp_extract(file, r"_(\d{4})-(0[1-9]|1[0-2])\.parquet$", i).try_cast("int") for i in (1, 2))
    return year * 12 + month


def restatement(trips: DataFrame) -> DataFrame:
    """What each file adds to each pickup month, and the month's totals up to that file.

    Files come out in the order of their names. Copies with the same ``trip_id`` count once.
    """
    inputs = parsed_inputs(trips)
    pickup = inputs["tpep_pickup_datetime"]
    once = trips.select(
        "trip_id", "source_file", F.year(pickup).cast("smallint").alias("pickup_year"),
        F.month(pickup).cast("tinyint").alias("pickup_month"), inputs["total_amount"].alias("total"),
    ).dropDuplicates(["trip_id"])
    month = ["pickup_year", "pickup_month"]
    added = once.groupBy(*month, "source_file").agg(
        F.count("*").alias("trips"), F.coalesce(F.sum("total"), F.lit(0.0)).alias("revenue")
    )
    # One row per month and file is left, so the window stays small.
    to_date = Window.partitionBy(*month).orderBy("source_file").rowsBetween(Window.unboundedPreceding, 0)
    late = file_month(F.col("source_file")) - (F.col("pickup_year").cast("int") * 12 + F.col("pickup_month"))
    return added.select(
        *month, "source_file", "trips", "revenue", F.sum("trips").over(to_date).alias("trips_to_date"),
        F.sum("revenue").over(to_date).alias("revenue_to_date"), late.alias("months_late"),
    )


def column_profile(trips: DataFrame, leave_out: tuple[str, ...] = ("trip_id",)) -> DataFrame:
    """Counts, bounds and quantiles of every numeric column, per file, in one scan.

    Distinct values and quantiles come from sketches that are merged between tasks, so no
    column is sorted or gathered. NaN counts as missing.
    """
    columns = [f.name for f in trips.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in leave_out]
    figures = []
    for c in columns:
        value = F.nullif(F.col(c).cast("double"), F.lit(float("nan")))
        ranks = F.percentile_approx(value, [0.5, 0.99], RANK_ACCURACY)
        figures.append(
            F.struct(
                F.lit(c).alias("column_name"), F.count("*").alias("total_rows"), (F.count("*") - F.count(value)).alias("null_rows"),
                F.approx_count_distinct(value, DISTINCT_ERROR).alias("distinct_values"), F.min(value).alias("min_value"),
                F.max(value).alias("max_value"), ranks[0].alias("median_value"), ranks[1].alias("p99_value"),
            )
        )
    return trips.groupBy("source_file").agg(F.array(*figures).alias("figures")).select("source_file", F.inline("figures"))
