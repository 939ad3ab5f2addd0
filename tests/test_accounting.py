"""Every record of every landed file is accounted for. The files are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.operators.admissions import REQUIRED_COLUMNS
from quarry.plans import files as plan
from quarry.plans.admissions import DeliveryOutputs
from quarry.sinks import deliveries as out

HEADER = ",".join(REQUIRED_COLUMNS)


def line(patient: int, gender: str = "F", until: str = "2024-01-03", more: str = "") -> str:
    return f"P{patient:04d},Ann,40,{gender},2024-01-01,{until},Flu,A,DR001,10.0,Public,false{more}"


def test_fates_of_records(spark, scratch):
    texts = {
        "good.csv": [HEADER, line(1), line(1), line(2), line(3, "?"), line(4, more=",x"), "", line(5)],
        "invalid.csv": [HEADER, line(1, "?"), line(2, more=",x")],
        "long.csv": [HEADER, line(1), line(2, until="2026-01-01")],
        "other.txt": [HEADER, line(1), line(2)],
        "sub/x.csv": [HEADER, line(1)],
        "header.csv": [HEADER],
        "names.csv": ["a,b", "1,2", "3,4,5"],
        "empty.csv": [],
    }
    at = dt.datetime(2025, 1, 1)
    rows = [(i, f"/landing/admissions/incoming/{n}", at, "\n".join(t)) for i, (n, t) in enumerate(texts.items())]
    rows.append((99, rows[0][1], at, rows[1][3]))  # another version of a path
    files = spark.createDataFrame(rows, "file_id long, path string, modified_at timestamp, content string")
    outputs = DeliveryOutputs(f"{scratch}/out")
    got = {r.file_id: tuple(r)[2:] for r in plan.accounting(spark, files, outputs).collect()}
    assert got == {
        0: ("succeeded", None, 6, 0, 1, 1, 1, 0, 3),
        1: ("failed", "checked_rows", 2, 0, 1, 1, 0, 0, 0),
        2: ("failed", "stay_out_of_bounds", 2, 0, 0, 0, 0, 2, 0),
        3: ("failed", "extension", 2, 2, 0, 0, 0, 0, 0),
        4: ("failed", "not_in_folder", 1, 1, 0, 0, 0, 0, 0),
        5: ("failed", "no_rows", 0, 0, 0, 0, 0, 0, 0),
        6: ("failed", "missing_columns", 2, 2, 0, 0, 0, 0, 0),
        7: ("failed", "empty", 0, 0, 0, 0, 0, 0, 0),
        99: ("failed", "checked_rows", 2, 0, 1, 1, 0, 0, 0),
    }
    failed = out.read_ledger(spark, outputs.ledger).where("status = 'failed'")
    assert {r.version: r.reason for r in failed.collect()} == {i: v[1] for i, v in got.items() if v[0] == "failed"}
    quarantined = out.read_csv(spark, outputs.invalid, ["file_id", "source_file", "line_no", *REQUIRED_COLUMNS])
    assert {r.file_id: r["count"] for r in quarantined.groupBy("file_id").count().collect()} == {"0": 2, "1": 2, "99": 2}
