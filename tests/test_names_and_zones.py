"""Durations ignore the session's time zone; files of similar names keep apart; missing columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import admissions, trip_enrich
from quarry.plans import trip_queries
from quarry.sinks import deliveries, parquet
from quarry.sources import files


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_no_daylight_saving_shift(new_york):
    """On 2025-03-09 New York has no hour from 2 to 3."""
    pair = "select timestamp_ntz'2025-03-09 01:50:00' a, timestamp_ntz'2025-03-09 02:10:00' b, timestamp_ntz'2025-03-08 02:00:00' c"
    row = new_york.sql(pair).select(
        trip_enrich.duration_minutes(F.col("a"), F.col("b")), trip_enrich.duration_minutes(F.col("b"), F.col("a")),
        admissions.length_of_stay(F.col("c"), F.col("b")),
    ).first()
    assert tuple(row) == (20.0, -20.0, 1)


def test_age_counts_fractions_of_a_second(spark):
    seen = spark.sql("select timestamp'2025-01-01 00:00:00.5' modified_at")
    ready = [seen.select(files.old_enough(f"2025-01-01 00:00:{s}")).first()[0] for s in ("15", "15.5", "16")]
    assert ready == [False, True, True]


def test_similar_delivery_names_keep_apart(spark):
    names = ["x/a b.csv", "x/a_b.csv", "x/a+b.csv", "x/é.csv", "x/ü.csv"]
    df = spark.createDataFrame([(n,) for n in names], "n string").select(deliveries.delivery_name(F.col("n")))
    assert df.distinct().count() == len(names)


def test_files_of_one_month_keep_apart(spark, scratch):
    schema = None
    for name in ("yellow_tripdata_2025-01.parquet", "green_tripdata_2025-01.parquet"):
        df = spark.createDataFrame([(1, name)], "n int, source_file string")
        schema = df.schema
        parquet.write_partitioned(df, scratch + "/out")
    assert parquet.read_partitioned(spark, scratch + "/out", schema).count() == 2


@pytest.mark.parametrize("missing", ["tpep_pickup_datetime", "total_amount"])
def test_missing_column_gives_no_rows(spark, sf0001, scratch, missing):
    spark.read.parquet(f"{sf0001}/taxi_trips.parquet").drop(missing).write.parquet(f"{scratch}/taxi_trips.parquet")
    assert trip_queries.trip_month_run(spark, scratch, month="2025-01").count() == 0
    checks = [trip_queries.check_total_vs_fare]
    if missing == "tpep_pickup_datetime":
        checks = [trip_queries.check_time_order, trip_queries.check_timestamp_parse, trip_queries.check_source_year]
    assert [check(spark, scratch).count() for check in checks] == [0] * len(checks)
