"""The landing stream against the batch ingest, restarts, and repeat suppression."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from quarry.operators.admissions import REQUIRED_COLUMNS
from quarry.plans import admissions as runner
from quarry.plans import files as plan
from quarry.sinks import deliveries as out
from quarry.plans import stream_queries
from quarry.streaming import arrivals, ingest

HEADER = ",".join(REQUIRED_COLUMNS)


def _csv(rows):
    # Made-up admission lines for the test.
    lines = [HEADER] + [
        f"P{i:04d},Pat {i},{30 + i},F,2024-01-0{1 + i % 3},2024-01-0{4 + i % 3},Flu,W{i},DR001,{100 + i},Plan,false"
        for i in rows
    ]
    return "\n".join(lines) + "\n"


def _put(folder, name, text, when):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    os.utime(path, (when.timestamp(), when.timestamp()))
    return path


def _published(spark, outputs):
    schema = spark.read.parquet(outputs.published).schema
    return spark.read.schema(schema).parquet(outputs.published)


def test_stream_equals_batch_and_restarts_add_nothing(spark, scratch):
    landing = os.path.join(scratch, "incoming")
    os.makedirs(os.path.join(landing, "archive"))
    t0 = dt.datetime(2025, 1, 1, 12)
    _put(landing, "a.csv", _csv(range(0, 5)), t0)
    _put(landing, "b.CSV", _csv(range(5, 8)), t0 + dt.timedelta(minutes=1))
    _put(landing, "notes.txt", "not a delivery", t0)
    _put(os.path.join(landing, "archive"), "old.csv", _csv(range(20, 22)), t0)
    outputs = runner.DeliveryOutputs(os.path.join(scratch, "out"))
    ckpt = os.path.join(scratch, "ckpt")
    ingest.start(spark, landing, outputs, ckpt).awaitTermination()
    first = _published(spark, outputs).count()
    assert first == 8
    # A restart with nothing new adds nothing.
    ingest.start(spark, landing, outputs, ckpt).awaitTermination()
    assert _published(spark, outputs).count() == first
    # New bytes under a path already taken are ignored; a new path is processed.
    _put(landing, "a.csv", _csv(range(0, 9)), t0 + dt.timedelta(hours=1))
    _put(landing, "c.csv", _csv(range(30, 32)), t0 + dt.timedelta(hours=1))
    ingest.start(spark, landing, outputs, ckpt).awaitTermination()
    rows = _published(spark, outputs)
    assert rows.count() == first + 2
    assert rows.where(F.col("source_file").endswith("/a.csv")).count() == 5
    # The stream's rows equal the batch job's on the same files.
    files = spark.createDataFrame(
        [(1, "file:" + os.path.join(landing, "a.csv"), t0, _csv(range(0, 5))),
         (2, "file:" + os.path.join(landing, "b.CSV"), t0, _csv(range(5, 8))),
         (3, "file:" + os.path.join(landing, "c.csv"), t0, _csv(range(30, 32)))],
        "file_id bigint, path string, modified_at timestamp, content string",
    )
    from quarry.sources import files as src

    batch_out = runner.DeliveryOutputs(os.path.join(scratch, "batch"))
    listed = src.manifest(files).join(files.select("file_id", "content"), "file_id")
    published, _ = plan.ingest(spark, listed, batch_out)
    cols = ["source_file", "line_no", *REQUIRED_COLUMNS, "length_of_stay_days", "age_group", "cost_per_day"]
    assert sorted(map(tuple, published.select(cols).collect())) == sorted(map(tuple, rows.select(cols).collect()))
    ledger = out.read_ledger(spark, outputs.ledger)
    assert ledger.where(F.col("status") == "succeeded").count() == 3


def test_repeats_within_the_window_do_not_trigger(spark, scratch):
    """Late records, a restart and a table of several parts change nothing."""
    t0 = dt.datetime(2025, 3, 1, 8)
    a, b = "/landing/admissions/incoming/_a.csv", "/landing/admissions/incoming/b.csv"

    def seen(event_id, seconds, path=a, digest="x"):
        return event_id, t0 + dt.timedelta(seconds=seconds), path, t0, 5, digest

    def land(rows):
        data = spark.createDataFrame(rows, arrivals.SIGHTING).repartition(2)
        data.write.mode("append").parquet(f"{scratch}/arrival_events.parquet")

    def run():
        found = stream_queries.arrival_repeat_suppression(spark, scratch, f"{scratch}/sink", f"{scratch}/ckpt")
        return sorted(r.event_id for r in found.collect())

    land([seen(3, 20), seen(4, 40), seen(6, 70), seen(7, 21, b), seen(8, 22, a, "y"), seen(4, 40),
          seen(9, 0, "/landing/admissions/incoming/sub/c.csv"), seen(10, 0, "/landing/admissions/incoming/d.txt")])
    assert run() == [3, 6, 7, 8]
    land([seen(1, 0)])  # late: now 0, 40 and 70 trigger
    assert run() == [1, 4, 6, 7, 8]
    assert run() == [1, 4, 6, 7, 8]


def test_only_settled_files_trigger(spark, scratch):
    """A file that is still copied waits; late records and restarts change nothing."""
    t0 = dt.datetime(2025, 3, 1, 8)

    def seen(event_id, seconds, written=-60, name="a.csv"):
        at, changed = (t0 + dt.timedelta(seconds=s) for s in (seconds, written))
        return event_id, at, f"/landing/admissions/incoming/{name}", changed, 5, "x"

    def land(*rows):
        spark.createDataFrame(rows, arrivals.SIGHTING).write.mode("append").parquet(f"{scratch}/arrival_events.parquet")

    def run():
        found = stream_queries.settled_file_triggers(spark, scratch, f"{scratch}/sink", f"{scratch}/ckpt")
        return {r.event_id: (r.triggered_at - t0).total_seconds() for r in found.collect()}

    land(seen(1, 0), seen(2, 1), seen(3, 3), seen(3, 3), seen(4, 32.9), seen(5, 35),
         seen(10, 0, 0, "b.csv"), seen(11, 14, 9, "b.csv"))  # changed while waiting
    assert run() == {2: 3, 4: 34.9, 11: 24}
    land(seen(6, 34))  # late: 4 had not settled
    assert run() == {2: 3, 5: 37, 11: 24}
    assert run() == {2: 3, 5: 37, 11: 24}


def test_consumed_files_are_archived_after_commit(spark, scratch):
    landing = os.path.join(scratch, "landing", "incoming")
    os.makedirs(landing)
    archive = os.path.join(scratch, "landing", "archive")
    t0 = dt.datetime(2025, 1, 1, 12)
    _put(landing, "a.csv", _csv(range(0, 3)), t0)
    outputs = runner.DeliveryOutputs(os.path.join(scratch, "out"))
    ckpt = os.path.join(scratch, "ckpt")
    ingest.start(spark, landing, outputs, ckpt, archive_dir=archive).awaitTermination()
    _put(landing, "b.csv", _csv(range(3, 5)), t0 + dt.timedelta(minutes=1))
    ingest.start(spark, landing, outputs, ckpt, archive_dir=archive).awaitTermination()
    assert _published(spark, outputs).count() == 5
    archived = [f for _, _, fs in os.walk(archive) for f in fs if f.endswith(".csv")]
    assert "a.csv" in archived
    assert not os.path.exists(os.path.join(landing, "a.csv"))


def test_latest_version_of_each_path_counts(spark, scratch):
    """New content, late old versions, hidden names, a rejected version and restarts."""
    t0 = dt.datetime(2025, 1, 1, 12)

    def land(*rows):
        data = [(i, f"/landing/admissions/incoming/{name}", t0 + dt.timedelta(hours=h), text) for i, name, h, text in rows]
        files = spark.createDataFrame(data, "file_id long, path string, modified_at timestamp, content string")
        files.repartition(2).write.mode("append").parquet(f"{scratch}/admission_files.parquet")

    def run():
        rows = stream_queries.admissions_stream_ingest(spark, scratch, f"{scratch}/out", f"{scratch}/ckpt")
        return {r.source_file.split("incoming/")[1]: r["count"] for r in rows.groupBy("source_file").count().collect()}

    land((1, "a.csv", 0, _csv(range(2))), (2, "a.csv", 2, _csv(range(3))), (3, "_b.csv", 0, _csv(range(4))),
         (4, "c.csv", 0, _csv(range(5))), (5, "sub/d.csv", 0, _csv(range(5))), (6, "d.txt", 0, _csv(range(5))))
    assert run() == {"a.csv": 3, "_b.csv": 4, "c.csv": 5}
    land((7, "a.csv", 1, _csv(range(6))), (8, "_b.csv", 1, _csv(range(7))), (9, "c.csv", 1, HEADER))
    assert run() == {"a.csv": 3, "_b.csv": 7}
    assert run() == {"a.csv": 3, "_b.csv": 7}
    ledger = out.read_ledger(spark, f"{scratch}/out/ledger")
    done = ledger.where(F.col("status") == "succeeded").select("path", "modified_at").distinct()
    assert done.where(F.col("path").endswith("incoming/a.csv")).count() == 3
