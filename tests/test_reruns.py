"""Reruns take the place of earlier runs, also where they publish less. All files are made up."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import deliveries as job
from quarry.operators.admissions import REQUIRED_COLUMNS
from quarry.plans import admissions as runner
from quarry.plans import files as plan
from quarry.sinks import deliveries as out
from quarry.streaming import arrivals
from tests.test_deliveries import _frames, _line

IN = "/landing/admissions/incoming/"
FILES = "file_id long, path string, modified_at timestamp, content string"
GOOD = "P{:04d},Ann Test,40,F,2025-01-01,2025-01-03,Flu,A,DR001,300,Plan,false"
BAD = "P{:04d},Ann Test,400,F,2025-01-01,2025-01-03,Flu,A,DR001,300,Plan,false"


def text(*lines: str) -> str:
    return "\n".join([",".join(REQUIRED_COLUMNS), *[line.format(i) for i, line in enumerate(lines)]]) + "\n"


def day(n: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def outputs(scratch: str) -> runner.DeliveryOutputs:
    return runner.DeliveryOutputs(os.path.join(scratch, "out"))


@pytest.mark.parametrize("second", [[_line(1, "x.csv", 1, age="-3")], [_line(1, "x.csv", 1, ward="B")]])
def test_a_rerun_replaces_clean_and_invalid_rows(spark, scratch, second):
    """A delivery that passed and now fails keeps no clean row; one that is valid now, no invalid row."""
    to = outputs(scratch)
    first = [_line(1, "x.csv", 1), _line(2, "x.csv", 2, pid="P0002"), _line(3, "x.csv", 3, gender="?")]
    other = [_line(9, "other.csv", 1)]
    runner.run(spark, _frames(spark, first + other), to)
    frames = _frames(spark, second)
    runner.run(spark, frames, to)
    live = out.live(spark, to.ledger)
    clean = out.read_csv(spark, to.clean, frames.processed.columns, live)
    invalid = out.read_csv(spark, to.invalid, frames.quarantine.columns, live)
    passed = second[0][5] != "-3"
    assert {r.delivery: r["count"] for r in clean.groupBy("delivery").count().collect()} == {"other.csv": 1} | ({"x.csv": 1} if passed else {})
    assert [r.delivery for r in invalid.collect()] == ([] if passed else ["x.csv"])
    typed = out.read_parquet(spark, to.published, frames.processed.schema, live)
    assert sorted(r.source_file for r in typed.collect()) == ["other.csv"] + (["x.csv"] if passed else [])
    assert out.read_summary_text(spark, to.summary, live).count() == 2


def test_outputs_can_be_read_when_no_row_is_invalid(spark, scratch):
    to = outputs(scratch)
    frames = _frames(spark, [_line(1, "x.csv", 1)])
    runner.run(spark, frames, to)
    assert out.read_csv(spark, to.invalid, frames.quarantine.columns, out.live(spark, to.ledger)).count() == 0


def test_small_deliveries_are_written_by_many_tasks(spark, scratch, monkeypatch):
    """One folder per delivery, made by several tasks; typed rows share the folder of their run."""
    monkeypatch.setattr(out, "FOLDERS_PER_TASK", 2)
    to = outputs(scratch)
    runner.run(spark, _frames(spark, [_line(i, f"{i}.csv", 1) for i in range(12)]), to, batch_id=5)
    for path in (to.clean, to.summary):
        files = glob.glob(f"{path}/run=5/delivery=*/part-*")
        assert len(files) == 12
        assert len({os.path.basename(f).split("-")[1] for f in files}) > 1
    assert glob.glob(f"{to.published}/run=5/*.parquet") and not glob.glob(f"{to.published}/run=5/*/")


def test_the_last_version_of_a_file_counts(spark, scratch):
    rows = [
        (1, IN + "a b.csv", day(1), text(GOOD, GOOD, BAD)),
        (2, IN + "a_b.csv", day(1), text(GOOD)),
        (3, IN + "a b.csv", day(2), text(BAD, BAD)),  # nothing valid any more
        (4, IN + "c.csv", day(1), text(GOOD)),
        (5, IN + "c.csv", day(2), ""),  # empty now
        (6, IN + "d.csv", day(3), text(GOOD, GOOD, GOOD + ",too,many,cells")),
        (7, IN + "d.csv", day(3), text(BAD, GOOD)),  # equal times: the larger id is later
        (8, IN + "e.csv", day(1), "no,header\n1,2\n"),
        (9, "/landing/admissions/late/f.csv", day(1), text(GOOD)),
    ]
    files = spark.createDataFrame(rows, FILES)
    want = [
        (IN + "a b.csv", 3, 2, "failed", 0, 2), (IN + "a_b.csv", 2, 1, "succeeded", 1, 0), (IN + "c.csv", 5, 2, "failed", 0, 0),
        (IN + "d.csv", 7, 2, "succeeded", 1, 1), (IN + "e.csv", 8, 1, "failed", 0, 0),
    ]
    for _ in range(2):  # the whole job again changes nothing
        assert sorted(map(tuple, plan.redeliveries(spark, files, outputs(scratch)).collect())) == want
    ledger = out.read_ledger(spark, outputs(scratch).ledger).where("status = 'failed'")
    reasons = {r.version: r.reason for r in ledger.collect()}
    assert reasons == {3: "checked_rows", 5: "empty", 8: "missing_columns"}


def test_sweeps_remember_what_they_processed(spark, scratch):
    rows = [
        (1, IN + "once.CSV", day(1), text(GOOD)),
        (2, IN + "fails.csv", day(1), text(BAD)),
        (3, IN + "known.csv", day(1), text(GOOD)),
        (4, IN + "changes.csv", day(1), text(GOOD)),
        (5, IN + "changes.csv", day(12), text(GOOD, GOOD)),
    ]
    files = spark.createDataFrame(rows, FILES)
    known = plan.src.manifest(files).where("file_id = 3").select(*plan.led.FINGERPRINT, F.lit("succeeded").alias("status"))
    earlier = known.withColumn("event_at", F.lit(day(15)))  # not written yet when the first sweep runs
    times = ["2025-01-11 00:00:00", "2025-01-21 00:00:00", "2025-01-31 00:00:00"]
    swept = plan.sweeps(spark, files, earlier, outputs(scratch), times, "/archive/")
    got = sorted((r.as_of.day, r.path[len(IN):], r.status, r.attempt, r.archive_path) for r in swept.collect())
    ok = "succeeded"
    assert got == [
        (11, "changes.csv", ok, 1, "/archive/changes_20250111T000000Z.csv"), (11, "fails.csv", "failed", 1, None),
        (11, "known.csv", ok, 1, "/archive/known_20250111T000000Z.csv"), (11, "once.CSV", ok, 1, "/archive/once_20250111T000000Z.CSV"),
        (21, "changes.csv", ok, 1, "/archive/changes_20250121T000000Z.csv"), (21, "fails.csv", "failed", 2, None),
        (31, "fails.csv", "failed", 3, None),
    ]
    recorded = out.read_ledger(spark, outputs(scratch).ledger).where("archive_path is not null")
    assert sorted(r.archive_path for r in recorded.collect()) == sorted(g[4] for g in got if g[4])


def test_files_changed_within_a_millisecond_both_trigger(spark):
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, at, IN + "a.csv", at + dt.timedelta(microseconds=800 * i), 5, "same") for i in range(2)]
    assert arrivals.triggers(spark.createDataFrame(rows, arrivals.SIGHTING)).count() == 2
