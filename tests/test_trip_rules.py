"""Trip rules on small tables built here, including mis-typed and incomplete files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.operators import trip_rules as tr

T0 = dt.datetime(2025, 1, 5, 10, 0)
FILE = "yellow_tripdata_2025-01.parquet"


def _text_trips(spark, rows):
    """Trips whose payment type and times are text, as a badly typed file delivers them."""
    ddl = (
        "trip_id bigint, source_file string, tpep_pickup_datetime string, tpep_dropoff_datetime string, "
        "trip_distance double, PULocationID bigint, DOLocationID bigint, payment_type string, "
        "fare_amount double, total_amount double, tip_amount double, passenger_count bigint"
    )
    return spark.createDataFrame(rows, ddl)


def _row(k, pickup="2025-01-05 10:00:00", dropoff="2025-01-05 10:20:00", dist=1.0, pu=10, do=20,
         pay="1", fare=10.0, total=12.0, tip=1.0, pax=1):
    return (k, FILE, pickup, dropoff, dist, pu, do, pay, fare, total, tip, pax)


def test_text_columns_counted_and_typed(spark):
    rows = [
        _row(1),
        _row(2, pickup="garbage", dropoff="2025-02-30"),  # both cells bad: counts 2
        _row(3, pay="cash"),
        _row(4, dist=None, pu=0, do=266),
        _row(5, fare=50.0, total=40.0),
        _row(6, fare=-5.0, total=-6.0),
        _row(7, pax=10, pay="9"),
        _row(8, dropoff="2025-01-05 09:00:00"),
        _row(9, dropoff="2025-01-05 10:00:00"),
        _row(10, pickup="2024-12-31 23:00:00", dropoff="2025-01-01 00:10:00"),
    ]
    df = _text_trips(spark, rows)
    s = tr.TripSchema.of(df)
    assert s.wrong_types() == [("tpep_pickup_datetime", "timestamp"), ("tpep_dropoff_datetime", "timestamp"),
                               ("payment_type", "numeric")]
    wide = tr.rule_counts(df).collect()[0]
    assert wide.ts_unparseable == 2
    assert wide.unparseable__payment_type == 1
    assert wide["null__trip_distance"] == 1
    assert wide["below__PULocationID"] == 1 and wide["above__DOLocationID"] == 1
    assert wide.total_below_fare == 1
    assert wide["below__fare_amount"] == 1 and wide["below__total_amount"] == 1
    assert wide["above__passenger_count"] == 1
    assert wide["outside__payment_type"] == 1
    assert wide.reversed == 1 and wide.equal == 1
    assert wide.wrong_year == 1 and wide.expected_year == 2025
    found = tr.findings(tr.rule_counts(df), s)
    verdict = tr.gate(tr.rule_counts(df), found).collect()[0]
    assert verdict.passed is False
    checks = {(r.check, r.column_name, r.condition) for r in found.collect()}
    assert ("data_type_check", "payment_type", "wrong_type") in checks
    assert ("semantic_check", "tpep_pickup_datetime,tpep_dropoff_datetime", "unparseable") in checks
    assert ("range_check", "payment_type", "unparseable") in checks


def test_optional_amount_unparseable_counts_twice(spark):
    # One unparseable tip: one null warning and one non-numeric warning.
    df = spark.createDataFrame(
        [(1, FILE, T0, T0, 1.0, 1, 1, 1, 5.0, 6.0, "x"), (2, FILE, T0, T0, 1.0, 1, 1, 1, 5.0, 6.0, "2")],
        "trip_id bigint, source_file string, tpep_pickup_datetime timestamp_ntz, "
        "tpep_dropoff_datetime timestamp_ntz, trip_distance double, PULocationID bigint, "
        "DOLocationID bigint, payment_type bigint, fare_amount double, total_amount double, tip_amount string",
    )
    s = tr.TripSchema.of(df)
    out = tr.optional_amounts(tr.rule_counts(df), s).collect()
    assert [(r.column_name, r.null_rows, r.unparseable_rows, r.negative_rows) for r in out] == [
        ("tip_amount", 1, 1, 0)
    ]


def test_missing_mandatory_column_stops_rules(spark):
    df = spark.createDataFrame([(1, FILE, 1.0)], "trip_id bigint, source_file string, trip_distance double")
    s = tr.TripSchema.of(df)
    wide = tr.rule_counts(df)
    assert wide.columns == ["source_file", "rows"]
    found = tr.findings(wide, s).collect()
    assert len(found) == 1 and found[0].check == "mandatory_columns_exist" and found[0].affected_rows is None
    assert tr.gate(wide, tr.findings(wide, s)).collect()[0].passed is False


def test_source_year_skipped_for_unparseable_name(spark):
    df = spark.createDataFrame(
        [(1, "trips_latest.parquet", T0, T0, 1.0, 1, 1, 1, 5.0, 6.0)],
        "trip_id bigint, source_file string, tpep_pickup_datetime timestamp_ntz, "
        "tpep_dropoff_datetime timestamp_ntz, trip_distance double, PULocationID bigint, "
        "DOLocationID bigint, payment_type bigint, fare_amount double, total_amount double",
    )
    r = tr.rule_counts(df).collect()[0]
    assert r.expected_year is None and r.wrong_year is None


def test_rule_counts_single_scan(spark, sf0001):
    from quarry.sources.tables import read_table

    plan = tr.rule_counts(read_table(spark, sf0001, "taxi_trips"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
