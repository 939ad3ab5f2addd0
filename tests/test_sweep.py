"""The batch sweep: skip fingerprints that already succeeded, redo the rest."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import functions as F

from quarry.operators.admissions import REQUIRED_COLUMNS
from quarry.plans import admissions as runner
from quarry.plans import files as plan
from quarry.sinks import deliveries as out

HEADER = ",".join(REQUIRED_COLUMNS)


def _csv(first, n):
    # Made-up admission lines for the test.
    return HEADER + "\n" + "".join(
        f"P{i:04d},Pat {i},40,M,2024-02-01,2024-02-03,Flu,W,DR002,200,Plan,true\n" for i in range(first, first + n)
    )


def test_sweep_skips_succeeded_and_redoes_the_rest(spark, scratch):
    t = dt.datetime(2025, 5, 1, 10)
    inc = "/landing/admissions/incoming"
    files = [
        (1, f"{inc}/done.csv", t, _csv(0, 2)),
        (2, f"{inc}/stopped.csv", t, _csv(2, 3)),
        (3, f"{inc}/changed.csv", t + dt.timedelta(days=1), _csv(5, 1)),
        (4, f"{inc}/copy_of_done.csv", t, _csv(0, 2)),
        (5, f"{inc}/header_only.csv", t, HEADER + "\n"),
    ]
    fdf = spark.createDataFrame(files, "file_id bigint, path string, modified_at timestamp, content string")

    def rec(entry, path, content, status, when=t):
        data = content.encode()
        return (entry, 1, path, os.path.basename(path), len(data), when, hashlib.sha256(data).hexdigest(),
                status, when, None, None, None, None)

    ledger = spark.createDataFrame(
        [
            rec(1, f"{inc}/done.csv", _csv(0, 2), "picked"),
            rec(2, f"{inc}/done.csv", _csv(0, 2), "succeeded"),
            rec(3, f"{inc}/stopped.csv", _csv(2, 3), "picked"),
            rec(4, f"{inc}/changed.csv", _csv(9, 1), "succeeded"),
        ],
        out.LEDGER_SCHEMA,
    )
    outputs = runner.DeliveryOutputs(os.path.join(scratch, "sweep"))
    got = {r.path: r.status for r in plan.sweep(spark, fdf, ledger, outputs).collect()}
    assert got == {
        f"{inc}/stopped.csv": "succeeded",
        f"{inc}/changed.csv": "succeeded",
        f"{inc}/copy_of_done.csv": "succeeded",
        f"{inc}/header_only.csv": "failed",
    }
    written = out.read_ledger(spark, outputs.ledger)
    assert written.where(F.col("status") == "picked").count() == 4
    assert written.where(F.col("status").isin("succeeded", "failed")).count() == 4


def test_sweep_of_a_real_folder_archives_successes(spark, scratch):
    landing = os.path.join(scratch, "landing", "incoming")
    os.makedirs(landing)
    for name, text in (("good.csv", _csv(10, 2)), ("bad.csv", HEADER + "\n")):
        with open(os.path.join(landing, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    raw = spark.read.text(landing, wholetext=True)
    files = raw.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("file_id"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    )
    empty_ledger = spark.createDataFrame([], out.LEDGER_SCHEMA)
    outputs = runner.DeliveryOutputs(os.path.join(scratch, "out"))
    archive = os.path.join(scratch, "landing", "archive")
    res = plan.sweep(spark, files, empty_ledger, outputs, as_of="2100-01-01 00:00:00",
                     archive_dir=archive, folder="file:" + landing)
    got_status = {os.path.basename(r.path): r.status for r in res.collect()}
    assert got_status == {"good.csv": "succeeded", "bad.csv": "failed"}
    assert not os.path.exists(os.path.join(landing, "good.csv"))
    assert os.path.exists(os.path.join(landing, "bad.csv"))
    assert any(f == "good.csv" for _, _, fs in os.walk(archive) for f in fs)


def test_files_of_a_sweep_are_shared_by_all_tasks(spark, scratch, monkeypatch):
    at = dt.datetime(2025, 5, 1, 10)
    rows = [(i, f"/landing/admissions/incoming/{i}.csv", at, _csv(i, 1)) for i in range(40)]
    schema = "file_id bigint, path string, modified_at timestamp, content string"
    listing = os.path.join(scratch, "files")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(listing)
    shares = []
    parse = plan.src.parse_files

    def watched(files, required):
        shares.append(files.groupBy(F.spark_partition_id()).count().count())
        return parse(files, required)

    monkeypatch.setattr(plan.src, "parse_files", watched)
    outputs = runner.DeliveryOutputs(os.path.join(scratch, "out"))
    ledger = spark.createDataFrame([], out.LEDGER_SCHEMA)
    swept = plan.sweeps(spark, spark.read.parquet(listing), ledger, outputs, ["2025-06-01 00:00:00"], "/archive")
    assert swept.where(F.col("status") == "succeeded").count() == 40
    assert shares == [spark.sparkContext.defaultParallelism]
