"""Admission delivery job: clean, split, deduplicate, enrich, audit and publish.

Per run, the flagged rows are persisted once and the processed rows are
checkpointed to the shared folder, so the quarantine, the counts, the audit, the
summary and the published rows all derive from one read of the input. Outputs have
one folder per run and delivery; those of a path's last finished run are in force:

* ``invalid/`` - the quarantine, written for every delivery, also one that fails;
* ``summary/`` - nineteen counters per delivery as JSON;
* ``clean/`` - processed rows of deliveries that pass the audit, as CSV, and
  ``published/`` - the same rows as typed Parquet for downstream jobs, one folder per run;
* ``ledger/`` - ``picked`` before any output, then ``succeeded`` or ``failed`` with the reason.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import deliveries as job
from quarry.sinks import deliveries as out
from quarry.sinks.layout import DeliveryOutputs
from quarry.workspace import work_root


def _run_concurrently(*writes) -> None:
    """Run independent write jobs from parallel driver threads; re-raise the first error."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for f in [pool.submit(w) for w in writes]:
            f.result()


def _folder(base: str, run: int) -> F.Column:
    return F.concat(
        F.lit(f"{base}/{out.RUN_COLUMN}={run}/{out.DELIVERY_COLUMN}="), out.delivery_name(F.col("source_file"))
    )


def execute(
    spark: SparkSession,
    frames: job.DeliveryFrames,
    outputs: DeliveryOutputs,
    fingerprints: DataFrame | None = None,
    batch_id: int | None = None,
    archive: F.Column | None = None,
) -> job.DeliveryFrames:
    """Execute the job over every delivery of ``frames`` and return its materialised frames.

    ``fingerprints`` (``source_file`` with ``size_bytes``, ``modified_at``,
    ``sha256``) fills the ledger records of file deliveries. ``archive`` tells where the
    file of a delivery that succeeds is archived.
    """
    batch = batch_id if batch_id is not None else time.time_ns() // 1000
    work_root(spark)
    frames.flagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        done = frames.materialized()
        verdicts = done.audit.select("source_file", "passed", job.failure_reason().alias("reason"))
        if fingerprints is not None:
            verdicts = verdicts.join(fingerprints, "source_file", "left")
        out.append_ledger(out.ledger_records(verdicts.drop("reason"), F.lit("picked"), batch), outputs.ledger)

        published = done.published
        count = done.validation.agg(F.count(F.lit(1)).alias("deliveries"), F.sum("total_rows").alias("rows")).first()
        tasks = out.write_tasks(count.deliveries, count.rows or 0)
        # The four outputs read only checkpointed or cached data and are independent,
        # so they run as concurrent Spark jobs; their commits overlap too.
        _run_concurrently(
            lambda: out.write_csv(done.quarantine, outputs.invalid, batch, tasks),
            lambda: out.write_summary(done.summary, outputs.summary, job.SUMMARY_COUNTERS, batch, tasks),
            lambda: out.write_csv(published, outputs.clean, batch, tasks),
            lambda: out.write_parquet(published, outputs.published, batch),
        )

        status = F.when(F.col("passed"), F.lit("succeeded")).otherwise(F.lit("failed"))
        paths = {
            "clean_path": F.when(F.col("passed"), _folder(outputs.clean, batch)),
            "quarantine_path": _folder(outputs.invalid, batch),
            "summary_path": _folder(outputs.summary, batch),
        }
        if archive is not None:
            paths["archive_path"] = F.when(F.col("passed"), archive)
        out.append_ledger(out.ledger_records(verdicts, status, batch, paths), outputs.ledger)
        return done
    finally:
        frames.flagged.unpersist()


def run(
    spark: SparkSession,
    frames: job.DeliveryFrames,
    outputs: DeliveryOutputs,
    fingerprints: DataFrame | None = None,
    batch_id: int | None = None,
) -> DataFrame:
    """Execute the job and return the rows that it publishes."""
    return execute(spark, frames, outputs, fingerprints, batch_id).published
