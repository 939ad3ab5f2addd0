"""Odd trips of a route, on trips made up for the test."""

from __future__ import annotations

import datetime as dt

from quarry.operators import trip_routes


def test_values_far_from_the_median_of_their_route(spark):
    start = dt.datetime(2025, 1, 1, 8)

    def trip(i, miles, minutes, to=2):
        return i, "a.parquet", 1, to, miles, start, start + dt.timedelta(minutes=minutes)

    rows = [
        trip(1, 2.0, 10), trip(2, 4.0, 10), trip(3, 2.0, 10), trip(4, 4.0, 101),
        trip(5, 30.1, 0), trip(5, 30.1, 0),  # a copy counts once, a duration of 0 not at all
        trip(6, 0.2, 10), trip(7, float("nan"), 10), trip(8, float("inf"), -5), trip(9, None, 10),
        trip(10, 900.0, 900, to=3),  # the only trip of its route
    ]
    trips = spark.createDataFrame(
        rows, "trip_id long, source_file string, PULocationID long, DOLocationID long, trip_distance double, "
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"
    )
    got = sorted(tuple(r) for r in trip_routes.outliers(trips).collect())
    assert got == [
        (4, "a.parquet", "trip_duration_minutes", 101.0, 10.0), (5, "a.parquet", "trip_distance", 30.1, 3.0),
        (6, "a.parquet", "trip_distance", 0.2, 3.0),
    ]
