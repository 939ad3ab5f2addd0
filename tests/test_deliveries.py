"""The delivery job on admission rows built here; audit faults injected one at a time."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators import deliveries as job

KEEP = ["row_id", "source_file", "line_no"]
ORDER = ["line_no", "row_id"]
COLS = ["row_id", "source_file", "line_no", "patient_id", "name", "age", "gender", "admission_date",
        "discharge_date", "diagnosis", "ward", "doctor_id", "cost_eur", "insurance", "readmission"]


def _line(row_id, source, line_no, pid="P0001", adm="2024-01-01", dis="2024-01-03", ward="A",
          cost="300", age="40", gender="F", readmission="false", name="Test Person"):
    # Made-up patient rows for the test.
    return (row_id, source, line_no, pid, name, age, gender, adm, dis, "Flu", ward, "DR001", cost,
            "Plan", readmission)


def _frames(spark, rows, parts=None):
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c in ('row_id', 'line_no') else 'string'}" for c in COLS))
    if parts:
        df = df.repartition(parts)
    return job.build(df, KEEP, ORDER)


def test_invalid_row_never_wins_and_files_are_separate(spark):
    rows = [
        _line(1, "a.csv", 1, age="-3"),  # invalid, earlier in the file
        _line(2, "a.csv", 2, ward="first valid"),
        _line(3, "a.csv", 3, ward="later copy"),
        _line(4, "b.csv", 1, ward="other file"),
    ]
    f = _frames(spark, rows)
    kept = {r.row_id: r.ward for r in f.processed.collect()}
    assert kept == {2: "first valid", 4: "other file"}
    counts = {r.source_file: (r.duplicates_removed, r.processed_rows) for r in f.dedup.collect()}
    assert counts == {"a.csv": (1, 1), "b.csv": (0, 1)}


def test_survivors_do_not_depend_on_partitioning(spark):
    rows = [_line(i, f"f{i % 3}.csv", i, pid=f"P{i % 7:04d}", adm="2024-01-01", dis="2024-01-02")
            for i in range(1, 300)]
    base = sorted(r.row_id for r in _frames(spark, rows).processed.collect())
    for parts in (1, 7, 31):
        assert sorted(r.row_id for r in _frames(spark, rows, parts).processed.collect()) == base
    again = job.survivors(_frames(spark, rows).flagged.where("valid").select(*KEEP, *COLS[3:]), ORDER)
    assert sorted(r.row_id for r in job.survivors(again, ORDER).collect()) == base


def test_no_valid_rows_fails_the_audit(spark):
    f = _frames(spark, [_line(1, "bad.csv", 1, gender="X"), _line(2, "ok.csv", 1)])
    audit = {r.source_file: r for r in f.audit.collect()}
    assert audit["bad.csv"].checked_rows == 0 and audit["bad.csv"].passed is False
    assert audit["ok.csv"].passed is True
    summary = {r.source_file: r for r in f.summary.collect()}
    assert summary["bad.csv"].output_rows == 0 and summary["bad.csv"].invalid_rows_written == 1
    assert len(f.summary.columns) == 20


def test_stay_bounds_and_times_of_day(spark):
    rows = [
        _line(1, "long.csv", 1, adm="2024-01-01", dis="2024-12-31"),  # 365 days: passes
        _line(2, "longer.csv", 1, adm="2024-01-01", dis="2025-01-01"),  # 366 days: fails
        _line(3, "night.csv", 1, adm="2024-01-01 23:00:00", dis="2024-01-02 01:00:00"),
    ]
    audit = {r.source_file: r for r in _frames(spark, rows).audit.collect()}
    assert audit["long.csv"].stay_out_of_bounds == 0 and audit["long.csv"].passed
    assert audit["longer.csv"].stay_out_of_bounds == 1 and not audit["longer.csv"].passed
    assert audit["night.csv"].stay_mismatch == 1 and not audit["night.csv"].passed


def test_same_day_key_at_two_times_counts_as_remaining_duplicate(spark):
    rows = [
        _line(1, "t.csv", 1, adm="2024-01-01 08:00:00", dis="2024-01-03 08:00:00"),
        _line(2, "t.csv", 2, adm="2024-01-01 09:00:00", dis="2024-01-03 09:00:00"),
    ]
    a = _frames(spark, rows).audit.collect()[0]
    assert a.checked_rows == 2 and a.remaining_duplicates == 1 and not a.passed


def test_each_injected_fault_raises_its_counter(spark):
    f = _frames(spark, [_line(i, "x.csv", i, pid=f"P{i:04d}") for i in range(1, 6)])
    clean = f.processed
    assert job.audit(f.validation, f.dedup, clean).collect()[0].passed
    faults = {
        "null_critical": clean.withColumn("age_group", F.when(F.col("row_id") == 1, None).otherwise(F.col("age_group"))),
        "stay_mismatch": clean.withColumn("length_of_stay_days", F.col("length_of_stay_days") + F.when(F.col("row_id") == 2, 1).otherwise(0)),
        "cost_per_day_mismatch": clean.withColumn("cost_per_day", F.col("cost_per_day") + F.when(F.col("row_id") == 3, 0.5).otherwise(0.0)),
        "invalid_age_group": clean.withColumn("age_group", F.when(F.col("row_id") == 4, "elder").otherwise(F.col("age_group"))),
        "invalid_readmission_type": clean.withColumn("readmission", F.when(F.col("row_id") == 5, None).otherwise(F.col("readmission"))),
        "negative_cost": clean.withColumn("cost_eur", F.when(F.col("row_id") == 1, -1.0).otherwise(F.col("cost_eur"))),
        "negative_cost_per_day": clean.withColumn("cost_per_day", F.when(F.col("row_id") == 1, -1.0).otherwise(F.col("cost_per_day"))),
        "stay_out_of_bounds": clean.withColumn("length_of_stay_days", F.when(F.col("row_id") == 1, 400).otherwise(F.col("length_of_stay_days"))),
        "remaining_duplicates": clean.withColumn("patient_id", F.lit("P0001")),
    }
    for counter, bad in faults.items():
        a = job.audit(f.validation, f.dedup, bad).collect()[0]
        assert a[counter] >= 1, counter
        assert a.passed is False, counter
