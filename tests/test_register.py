"""The register of stays does not depend on how deliveries come. All rows are made up."""

from __future__ import annotations

import os

import pytest

from quarry.sinks import register

COLUMNS = (
    "patient_id string, admission_date string, discharge_date string, source_file string, row_id long, diagnosis string, "
    "ward string, doctor_id string, cost_eur double, readmission boolean"
)


def stay(patient: int, source: str, row: int, ward: str = "A", readmission: bool = False):
    return (f"P{patient:04d}", "2025-01-01", "2025-01-03", source, row, "Flu", ward, None, 10.0, readmission)


DELIVERIES = {
    "a.csv": [stay(1, "a.csv", 1), stay(2, "a.csv", 2), stay(3, "a.csv", 3)],
    "b.csv": [stay(1, "b.csv", 4, ward="B"), stay(2, "b.csv", 5, readmission=True)],
    "c.csv": [stay(1, "c.csv", 6), stay(4, "c.csv", 7)],
}


def merge(spark, root, name, rows):
    register.merge(spark, root, spark.createDataFrame([(name,)], "source_file string"), spark.createDataFrame(rows, COLUMNS))


def current(spark, root):
    rows = register.current(register.stored(spark, root)).collect()
    return {r.patient_id: (r.source_file, r.row_id, r.ward, r.deliveries, r.corrected) for r in rows}


@pytest.mark.parametrize("order", ["abc", "cba", "bacab"])
def test_any_order_and_repetition_give_the_same_register(spark, scratch, order):
    root = os.path.join(scratch, "register")
    register.create(spark, root)
    assert current(spark, root) == {}
    for letter in order:
        merge(spark, root, f"{letter}.csv", DELIVERIES[f"{letter}.csv"])
    assert current(spark, root) == {
        "P0001": ("c.csv", 6, "A", 3, True), "P0002": ("b.csv", 5, "A", 2, False),
        "P0003": ("a.csv", 3, "A", 1, False), "P0004": ("c.csv", 7, "A", 1, False),
    }


def test_a_delivery_can_be_withdrawn(spark, scratch):
    root = os.path.join(scratch, "register")
    register.create(spark, root)
    for name, rows in DELIVERIES.items():
        merge(spark, root, name, rows)
    merge(spark, root, "c.csv", [])
    assert current(spark, root) == {
        "P0001": ("b.csv", 4, "B", 2, True), "P0002": ("b.csv", 5, "A", 2, False), "P0003": ("a.csv", 3, "A", 1, False),
    }
