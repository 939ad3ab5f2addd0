"""The processing ledger: append-only records of runs over delivered files.

A fingerprint is (path, modified_at, size_bytes, sha256). Exact repeated records
(same ``entry_id``) count once. Every reader is an aggregation keyed by
fingerprint or path with map-side partial aggregation, so a file with many
records never gathers them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINGERPRINT = ["path", "modified_at", "size_bytes", "sha256"]


def latest_state(ledger: DataFrame) -> DataFrame:
    """Latest record per fingerprint (by event time, then entry id) and its record count."""
    latest = F.max_by(
        F.struct("status", "event_at", "batch_id", "clean_path"), F.struct("event_at", "entry_id")
    )
    agg = ledger.groupBy(*FINGERPRINT).agg(
        latest.alias("_l"),
        F.count_distinct("entry_id").alias("records"),
        F.count_distinct(F.when(F.col("status") == "picked", F.col("entry_id"))).alias("picks"),
    )
    return agg.select(
        *FINGERPRINT,
        "_l.status",
        "_l.event_at",
        "_l.batch_id",
        "_l.clean_path",
        F.col("records").cast("long").alias("records"),
        F.col("picks").cast("long").alias("picks"),
    )


def last_finished(ledger: DataFrame) -> DataFrame:
    """The last run of each path that succeeded or failed: its outputs are those in force.

    Run ids must grow. Of versions of a path that one run processed together, the latest counts.
    """
    done = ledger.where(F.col("status").isin("succeeded", "failed"))
    last = F.max_by(
        F.struct("delivery", "batch_id", "status", "reason", "version"), F.struct("batch_id", "modified_at", "version", "event_at")
    )
    return done.groupBy("path").agg(last.alias("_l")).select("path", "_l.*")


def stalled(ledger: DataFrame) -> DataFrame:
    """Fingerprints whose latest state is ``picked`` or ``failed``: a rerun must redo them."""
    s = latest_state(ledger)
    return s.where(F.col("status").isin("picked", "failed")).select(
        "path", "sha256", "status", "event_at", "picks"
    )


def pending(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Candidates whose fingerprint has no ``succeeded`` record, with the reason.

    ``retry``: the fingerprint has only picked or failed records; ``changed``: the
    path succeeded before with another fingerprint; ``new``: neither.
    """
    by_fp = ledger.groupBy(*FINGERPRINT).agg(
        F.max(F.col("status") == "succeeded").alias("_fp_done"),
    )
    by_path = ledger.where(F.col("status") == "succeeded").groupBy("path").agg(
        F.lit(True).alias("_path_done")
    )
    j = candidates.join(by_fp, FINGERPRINT, "left").join(by_path, "path", "left")
    todo = j.where(~F.coalesce(F.col("_fp_done"), F.lit(False)))
    reason = (
        F.when(F.col("_fp_done").isNotNull(), F.lit("retry"))
        .when(F.col("_path_done"), F.lit("changed"))
        .otherwise(F.lit("new"))
    )
    return todo.select(*candidates.columns, reason.alias("reason"))
