"""Profiles against exact counts, and the fare model on trips that it has not seen."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import trip_fares, trip_months
from quarry.plans import trip_queries
from tests.compare import duck


def test_profile_is_close_to_exact_counts(spark, sf001):
    con = duck(sf001)
    profile = trip_queries.trip_column_profile(spark, sf001).collect()
    names = {r.column_name for r in profile}
    assert len(names) == 17 and "trip_id" not in names
    for r in profile:
        value = f"CAST({r.column_name} AS DOUBLE)"
        n, present, distinct, low, high = con.execute(
            f"SELECT count(*), count({value}), count(DISTINCT {value}), min({value}), max({value}) FROM taxi_trips WHERE source_file = ?",
            [r.source_file],
        ).fetchone()
        assert (r.total_rows, r.null_rows, r.min_value, r.max_value) == (n, n - present, low, high)
        assert abs(r.distinct_values - distinct) <= max(1, 0.05 * distinct)
        for found, share, slack in ((r.median_value, 0.5, 0.01), (r.p99_value, 0.99, 0.001)):
            below, up_to = con.execute(
                f"SELECT count(*) FILTER ({value} < ?), count(*) FILTER ({value} <= ?) FROM taxi_trips WHERE source_file = ?",
                [found, found, r.source_file],
            ).fetchone()
            off = max(1, slack * present)
            assert below < up_to and below + 1 - off <= share * present <= up_to + off


def test_profile_of_missing_values(spark):
    rows = [("a", 1, None, float("nan")), ("a", 2, None, 2.0), ("b", 3, None, None)]
    trips = spark.createDataFrame(rows, "source_file string, trip_id long, zone long, fare double")
    got = {(r[0], r[1]): tuple(r)[2:] for r in trip_months.column_profile(trips).collect()}
    assert got == {
        ("a", "zone"): (2, 2, 0, None, None, None, None), ("a", "fare"): (2, 1, 1, 2.0, 2.0, 2.0, 2.0),
        ("b", "zone"): (1, 1, 0, None, None, None, None), ("b", "fare"): (1, 1, 0, None, None, None, None),
    }


def test_months_late(spark):
    names = ["yellow_tripdata_2025-01.parquet", "yellow_tripdata_2025-13.parquet", "trips.parquet"]
    months = spark.createDataFrame([(n,) for n in names], "f string").select(trip_months.file_month(F.col("f")))
    assert [r[0] for r in months.collect()] == [2025 * 12 + 1, None, None]


@pytest.fixture(scope="module")
def judged(spark, sf001, tmp_path_factory):
    root = os.path.join(tmp_path_factory.mktemp("fares"), "model")
    return trip_queries.trip_fare_model(spark, sf001, root).cache(), root


def test_fares_are_expected_well(spark, judged):
    rows, root = judged
    errors = spark.read.parquet(f"{root}/errors").first()
    assert errors.trips == rows.count() == rows.select("trip_id").distinct().count()
    assert errors.model_error <= errors.median_error / 4
    assert rows.where("expected_fare is null or isnan(expected_fare)").isEmpty()


def test_stored_fare_model_judges_unknown_zones(spark, judged):
    """Made-up trips; the fare itself must not matter."""
    model = trip_fares.FareModel.load(spark, judged[1])
    rows = [(i, fare, 3.0, 12.0, zone, zone) for i, (fare, zone) in enumerate([(9.0, None), (900.0, None), (9.0, 999_999)])]
    trips = spark.createDataFrame(
        rows, "trip_id long, fare_amount float, trip_distance float, trip_duration_minutes float, PULocationID long, DOLocationID long"
    ).withColumn("tpep_pickup_datetime", F.lit("2025-12-01 08:00:00").cast("timestamp_ntz"))
    found = {r.expected_fare for r in trip_fares.expected(trips, model).collect()}
    assert len(found) == 1 and 5 < found.pop() < 50


def test_examples_are_dealt_into_parts_of_bounded_size(spark, monkeypatch):
    """However few partitions the trips come in; made-up trips."""
    monkeypatch.setattr(trip_fares, "EXAMPLES_PER_TASK", 100)
    trips = spark.range(2000).selectExpr("id AS trip_id").coalesce(1)
    sizes = [r["count"] for r in trip_fares.in_parts(trips, 2000).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 and max(sizes) <= 200
