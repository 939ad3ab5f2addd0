"""Readmissions and ward census on stays made up for the test."""

from __future__ import annotations

from datetime import date

from quarry.operators import stays

SCHEMA = "patient_id string, admission_date string, discharge_date string, ward string, readmission boolean"


def test_latest_delivery_gives_the_current_record(spark):
    rows = [("P1", "2024-01-01", "2024-01-02", "A", False, "b.csv", 1), ("P1", "2024-01-01", "2024-01-02", "B", True, "a.csv", 2)]
    got = stays.current_stays(spark.createDataFrame(rows, SCHEMA + ", source_file string, row_id long")).collect()
    assert [(r.ward, r.readmission) for r in got] == [("A", False)]


def test_readmissions(spark):
    rows = [
        ("P1", "2024-01-01", "2024-01-05", "A", False),
        ("P1", "2024-01-03", "2024-03-01", "A", False),  # the first stay still runs
        ("P1", "2024-02-04", "2024-02-04", "A", True),  # 30 days later, within the long stay
        ("P1", "2024-02-04", "2024-02-09", "A", None),  # the one-day stay ended that day
        ("P1", "2024-04-01", "2024-04-02", "A", False),  # 31 days later
        ("P2", "2024-01-06", "2024-01-06", "A", False),
    ]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in stays.readmissions(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        rows[0][:3]: (None, None, False, False),
        rows[1][:3]: (None, None, False, False),
        rows[2][:3]: ("2024-01-05", 30, True, True),
        rows[3][:3]: ("2024-02-04", 0, True, None),
        rows[4][:3]: ("2024-03-01", 31, False, False),
        rows[5][:3]: (None, None, False, False),
    }


def test_touching_stays_are_one_episode(spark):
    rows = [
        ("P1", "2024-01-01", "2024-01-20", "A", 10.0),
        ("P1", "2024-01-02", "2024-01-03", "B", 5.0),  # ends inside the long stay
        ("P1", "2024-01-02", "2024-01-02", "B", 1.0),
        ("P1", "2024-01-20", "2024-01-25", "C", 4.0),  # a transfer
        ("P1", "2024-01-26", "2024-01-26", "A", 2.0),  # the next day begins another episode
        ("P2", "2024-01-05", "2024-01-06", "A", None),
    ]
    register = spark.createDataFrame(rows, "patient_id string, admission_date string, discharge_date string, ward string, cost_eur double")
    assert sorted(tuple(r) for r in stays.care_episodes(register).collect()) == [
        ("P1", "2024-01-01", "2024-01-25", 4, 3, 20.0, None), ("P1", "2024-01-26", "2024-01-26", 1, 1, 2.0, 1),
        ("P2", "2024-01-05", "2024-01-06", 1, 1, None, None),
    ]
    assert stays.care_episodes(register.limit(0)).count() == 0


def test_overlapping_stays_count_a_patient_once(spark):
    rows = [("P1", "2024-01-01", "2024-01-02", "A", False), ("P1", "2024-01-02", "2024-01-03", "A", False),
            ("P2", "2024-01-02", "2024-01-02", "A", False)]
    got = sorted(tuple(r) for r in stays.ward_census(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [("A", date(2024, 1, 1), 1, 1, 0), ("A", date(2024, 1, 2), 2, 2, 2), ("A", date(2024, 1, 3), 1, 0, 1)]
