"""Writers: CSV round trips, month replacement, guards against empty or same-path copies."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from quarry.sinks import deliveries as out
from quarry.sinks.parquet import read_partitioned


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    # Made-up cell values chosen to stress CSV quoting.
    values = ['say "hi"', "a,b", "line\nbreak", "  padded  ", "", None, "=SUM(A1)", " @x", "plain", "-500"]
    rows = [(i, "d.csv", v, -500.0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k bigint, source_file string, text string, amount double")
    path = os.path.join(scratch, "csv")
    out.write_csv(df, path)
    back = {r.k: r for r in out.read_csv_exact(spark, path, df.columns).collect()}
    for i, v in enumerate(values):
        expected = v
        if v is not None and v.lstrip()[:1] in ("=", "+", "-", "@"):
            expected = "'" + v
        assert back[str(i)].text == expected, (i, back[str(i)].text, expected)
        assert back[str(i)].amount == "-500.0"


def test_mounted_disks_get_the_files_that_spark_would_write(spark, scratch, monkeypatch):
    """Same folders, same bytes, and no checksum file beside each: making those took most of the time."""
    # Made-up names and cell values chosen to stress folder names and CSV quoting.
    names = ["a b.csv", "a+b.csv", "100%*.csv", "x=1:[y].csv", "folder/", "\u00e9'\".csv"]
    values = ['say "hi"', "a,b", "line\nbreak", "  padded  ", "", None, "=SUM(A1)", "back\\slash", "\r", "\u00fc"]
    rows = [(i, names[i % 6], v, 1e-7 * i, i % 2 == 0) for i, v in enumerate(values * 3)]
    df = spark.createDataFrame(rows, "k bigint, source_file string, text string, amount double, flag boolean")
    counts = df.groupBy("source_file").agg(F.count("*").alias("n"))

    def written(root: str) -> dict:
        out.write_csv(df, f"{root}/csv", 3, 2)
        out.write_summary(counts, f"{root}/json", ["n"], 3, 2)
        files = [os.path.join(at, f) for at, _, found in os.walk(root) for f in found if "=" in os.path.basename(at)]
        return {f[len(root):]: open(f, "rb").read().split(b"\n") for f in files if "delivery=" in f}

    own = written(f"{scratch}/own")
    assert len(own) == 12 and all("/part-" in f for f in own)
    monkeypatch.setattr(out, "mounted", lambda *_: None)
    by_spark = {f: lines for f, lines in written(f"{scratch}/spark").items() if not f.endswith(".crc")}
    same = [{os.path.dirname(f): sorted(lines) for f, lines in found.items()} for found in (own, by_spark)]
    assert same[0] == same[1]


def test_folders_of_deliveries_are_read_without_resolving_partitions(spark, scratch, monkeypatch):
    """Spark compares partitions in a time that grows with the square of their number."""
    # Made-up names chosen to stress folder names.
    names = ["a b.csv", "a+b.csv", "100%*.csv", "x=1:[y].csv", "\u00e9'\".csv", "%2B.csv"]
    df = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "source_file string, n bigint")
    live = df.select(out.delivery_name(F.col("source_file")).alias("delivery"), F.lit(7).alias("run"))
    expected = {(r.delivery, i) for i, r in enumerate(live.collect())}
    for root in (f"{scratch}/own", f"{scratch}/spark"):
        out.write_summary(df.withColumn("n", F.col("n") + 100), root, ["n"], 6)
        out.write_summary(df, root, ["n"], 7)
        rows = out.read_summary(spark, root, ["n"], live)
        assert {(r.delivery, r.n) for r in rows.collect()} == expected
        assert out.read_summary(spark, root, ["n"]).count() == 2 * len(names)
        files = rows._jdf.queryExecution().optimizedPlan().collectLeaves().head().relation()
        assert files.partitionSchema().length() == 0
        monkeypatch.setattr(out, "mounted", lambda *_: None)


def test_summary_has_nineteen_integer_counters(spark, scratch):
    from quarry.operators.deliveries import SUMMARY_COUNTERS

    row = ["x.csv"] + list(range(len(SUMMARY_COUNTERS)))
    df = spark.createDataFrame([row], ", ".join(["source_file string"] + [f"{c} bigint" for c in SUMMARY_COUNTERS]))
    path = os.path.join(scratch, "summary")
    out.write_summary(df, path, SUMMARY_COUNTERS)
    text = out.read_summary_text(spark, path).collect()[0].value
    parsed = json.loads(text)
    assert list(parsed) == SUMMARY_COUNTERS and all(isinstance(v, int) for v in parsed.values())


def test_ledger_latest_state_and_pending(spark):
    from quarry.sources import ledger as led

    t = dt.datetime(2025, 1, 1)
    rows = [
        (1, 1, "/in/a.csv", "a.csv", 10, t, "s1", "picked", t, None, None, None, None),
        (2, 1, "/in/a.csv", "a.csv", 10, t, "s1", "succeeded", t + dt.timedelta(minutes=1), None, "/c", None, None),
        (2, 1, "/in/a.csv", "a.csv", 10, t, "s1", "succeeded", t + dt.timedelta(minutes=1), None, "/c", None, None),
        (3, 2, "/in/b.csv", "b.csv", 5, t, "s2", "picked", t, None, None, None, None),
    ]
    ledger = spark.createDataFrame(rows, out.LEDGER_SCHEMA)
    state = {r.path: (r.status, r.records) for r in led.latest_state(ledger).collect()}
    assert state == {"/in/a.csv": ("succeeded", 2), "/in/b.csv": ("picked", 1)}
    cands = spark.createDataFrame(
        [(1, "/in/a.csv", t, 10, "s1"), (2, "/in/b.csv", t, 5, "s2"), (3, "/in/a.csv", t + dt.timedelta(days=1), 11, "s3"),
         (4, "/in/c.csv", t, 10, "s1")],
        "file_id bigint, path string, modified_at timestamp, size_bytes bigint, sha256 string",
    )
    got = {r.file_id: r.reason for r in led.pending(cands, ledger).collect()}
    assert got == {2: "retry", 3: "changed", 4: "new"}
