"""CSV content parsed in Spark equals Python's csv module on the same files."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import NULL_TOKENS
from quarry.operators.admissions import REQUIRED_COLUMNS
from quarry.plans import file_queries as fq
from quarry.plans import files as plan
from quarry.sources import files as src


def _norm(name: str) -> str:
    return re.sub(r"^_+|_+$", "", re.sub(r"[^a-z0-9]+", "_", name.strip().lower()))


def brute_force(content: str):
    """(reject reason or None, [(line_no, {col: cell}, ok)]) by the csv module."""
    if len(content.encode("utf-8")) == 0:
        return "empty", []
    records = [r for r in csv.reader(io.StringIO(content, newline="")) if r != []]
    if len(records) < 2:
        return "no_rows", []
    names = [_norm(n) for n in records[0]]
    if len(names) > 200:
        return "too_many_columns", []
    if len(set(names)) < len(names):
        return "header_collision", []
    if any(c not in names for c in REQUIRED_COLUMNS):
        return "missing_columns", []
    out = []
    for i, rec in enumerate(records[1:], start=1):
        cells = {}
        for c in REQUIRED_COLUMNS:
            p = names.index(c)
            v = rec[p] if p < len(rec) else None
            cells[c] = None if v in NULL_TOKENS else v
        out.append((i, cells, len(rec) <= len(names)))
    return None, out


def _files_df(spark, contents):
    rows = [(i, f"/landing/admissions/incoming/f{i}.csv", dt.datetime(2025, 1, 1), c)
            for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_id bigint, path string, modified_at timestamp, content string")


def _spark_read(files):
    parsed = src.parse_files(files, REQUIRED_COLUMNS).select("file_id", "reject").collect()
    rows = plan.read_rows(files).collect()
    return {r.file_id: r.reject for r in parsed}, rows


def _compare(spark, files_df):
    rejects, rows = _spark_read(files_df)
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_id, []).append(r)
    for f in files_df.collect():
        reason, expected = brute_force(f.content)
        assert rejects[f.file_id] == reason, (f.file_id, rejects[f.file_id], reason)
        got = sorted(by_file.get(f.file_id, []), key=lambda r: r.line_no)
        assert len(got) == len(expected), (f.file_id, len(got), len(expected))
        for g, (line_no, cells, ok) in zip(got, expected):
            assert g.line_no == line_no and g.record_ok == ok
            if ok:
                assert {c: g[c] for c in REQUIRED_COLUMNS} == cells, (f.file_id, line_no)


HEADER = ",".join(REQUIRED_COLUMNS)
ROW = 'P0001,Ann,40,F,2024-01-01,2024-01-02,Flu,A,DR001,100,Plan,true'


def test_crafted_files(spark):
    # Made-up delivery files exercising the CSV rules.
    contents = [
        HEADER + "\n" + ROW + "\n",
        HEADER + "\r\n" + ROW + "\r\n\r\n" + ROW + "\r\n",
        "Notes," + HEADER.replace("patient_id", "Patient ID").replace("cost_eur", "Cost (EUR)") + "\n,"
        + ROW + "\n",
        ",".join(reversed(REQUIRED_COLUMNS)) + "\n" + ",".join(reversed(ROW.split(","))) + "\n",
        HEADER + "\n",
        "",
        "\n\n",
        HEADER + "," + ",".join(f"x{i}" for i in range(195)) + "\n" + ROW + "\n",
        HEADER + ",Age\n" + ROW + ",1\n",
        HEADER.replace(",readmission", "") + "\n" + ROW + "\n",
        HEADER + '\n"P0002","Smith, ""Jo""\nJr",41,M,2024-01-01,2024-01-02,Flu,A,DR001,100,Plan,false\n',
        HEADER + "\nP0003,Short\n" + ROW + ",extra,cells\n" + " " + ROW + " \n",
        HEADER + "\n" + ROW.replace("Ann", "NA").replace("Plan", "None") + "\n,,,,,,,,,,,\n",
        HEADER + '\nP0004,"Ann\nP0005,Bo",40,F,2024-01-01,2024-01-02,Flu, said "hi",DR001,1,Plan,true\n',
        HEADER + '\nP0006,"Ann"ette,40,F,2024-01-01,2024-01-02,Flu,A,DR001,1,Plan,true\r\n',
    ]
    _compare(spark, _files_df(spark, contents))


def test_landed_files_match_csv_module(spark, sf001):
    files = fq._files(spark, sf001)
    listed = src.with_content(src.eligible(files), files).select("file_id", "path", "modified_at", "content")
    _compare(spark, listed)


def test_header_names_and_collisions(spark):
    files = _files_df(spark, ['"Cost (EUR)", Age ,cost-eur\n1,2,3\n', ""])
    got = sorted((r.position, r.raw_name, r.column_name, r.collides) for r in src.header_names(files).collect())
    assert got == [(1, "Cost (EUR)", "cost_eur", True), (2, " Age ", "age", False), (3, "cost-eur", "cost_eur", True)]


def test_manifest_extension_rules(spark):
    rows = [(1, "/x/a.CSV", dt.datetime(2025, 1, 1), "é"), (2, "/x/.adm_1.csv.tmp", dt.datetime(2025, 1, 1), ""),
            (3, "/x/.bashrc", dt.datetime(2025, 1, 1), "a"), (4, "/x/noext", dt.datetime(2025, 1, 1), "a")]
    df = spark.createDataFrame(rows, "file_id bigint, path string, modified_at timestamp, content string")
    m = {r.file_id: r for r in src.manifest(df).collect()}
    assert m[1].extension == ".csv" and m[1].size_bytes == 2
    assert m[2].extension == ".tmp" and m[2].size_bytes == 0
    assert m[3].extension == "" and m[4].extension == ""
    import hashlib

    assert m[1].sha256 == hashlib.sha256("é".encode()).hexdigest()


@pytest.mark.parametrize("n", [1, 5, 40])
def test_pick_order_matches_row_number(spark, n):
    rows = [(i, f"/landing/admissions/incoming/f{i % 13}_{i}.csv", dt.datetime(2025, 1, 1 + i % 20, i % 24), "x")
            for i in range(n)]
    df = spark.createDataFrame(rows, "file_id bigint, path string, modified_at timestamp, content string")
    got = [(r.file_id, r.pick_order) for r in src.eligible(df).orderBy("pick_order").collect()]
    want = sorted(rows, key=lambda r: (r[2], r[1], r[0]))
    assert got == [(r[0], i + 1) for i, r in enumerate(want)]


def test_landed_headers_match_csv_module(spark, sf001):
    files = fq._files(spark, sf001)
    got = sorted(tuple(r) for r in src.header_names(files).collect())
    want = []
    for f in files.collect():
        if not f.content:
            continue
        records = [r for r in csv.reader(io.StringIO(f.content, newline="")) if r != []]
        if not records:
            continue
        names = [_norm(n) for n in records[0]]
        for i, raw in enumerate(records[0]):
            want.append((f.file_id, i + 1, raw, names[i], names.count(names[i]) > 1))
    assert got == sorted(want)
