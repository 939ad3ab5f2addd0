"""File deliveries: read each landed CSV by its own header and run the delivery job.

The ingest takes the files eligible at ``as_of``, rejects unreadable ones with a
reason, parses the rest in Spark and hands their records to the same delivery job
as pre-split rows, with ``source_file`` = path. The sweep first drops files whose
fingerprint already succeeded in the ledger.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import admissions as adm
from quarry.operators import deliveries as job
from quarry.plans import admissions as runner
from quarry.sinks import deliveries as out
from quarry.sinks.archive import move_files
from quarry.sources import files as src
from quarry.sources import ledger as led

#: What one task of a sweep reads at most, if files are of like size.
BYTES_PER_TASK = 16_000_000
KEEP = ["file_id", "source_file", "line_no"]
ORDER = ["line_no"]
INGEST_COLUMNS = [
    "file_id",
    "source_file",
    "line_no",
    *adm.REQUIRED_COLUMNS,
    *job.DERIVED_OUTPUT,
]


def rejections(files: DataFrame, as_of: str = src.DEFAULT_AS_OF) -> DataFrame:
    """Current file versions that cannot be processed, with the first reason that applies."""
    m = src.current_versions(src.manifest(files), as_of)
    listing = src.eligibility_reason(m, as_of)
    readable = src.with_content(m.where(listing.isNull()), files)
    parsed = src.parse_files(readable, adm.REQUIRED_COLUMNS)
    late = parsed.where(F.col("reject").isNotNull()).select(
        "file_id", "path", F.col("reject").alias("reason")
    )
    early = m.where(listing.isNotNull()).select("file_id", "path", listing.alias("reason"))
    return early.unionByName(late)


def record_rejections(
    files: DataFrame, rejected: DataFrame, ledger_path: str, batch_id: int | None = None
) -> None:
    """Append a ``failed`` ledger record, with fingerprint and reason, for each rejected file version."""
    batch = batch_id if batch_id is not None else time.time_ns() // 1000
    fp = src.manifest(files).select("file_id", "size_bytes", "modified_at", "sha256")
    rows = rejected.withColumnRenamed("path", "source_file").join(fp, "file_id")
    out.append_ledger(out.ledger_records(rows, F.lit("failed"), batch), ledger_path)


def read_rows(eligible_files: DataFrame) -> DataFrame:
    """Records of readable files as text cells, with ``record_ok`` for over-long records."""
    parsed = src.parse_files(eligible_files, adm.REQUIRED_COLUMNS)
    named = parsed.withColumn("source_file", F.col("path"))
    return src.csv_rows(named, adm.REQUIRED_COLUMNS, ["file_id", "source_file"])


def fingerprints(eligible_files: DataFrame, delivery: str = "path") -> DataFrame:
    return eligible_files.select(
        F.col(delivery).alias("source_file"), "path", "file_id", "size_bytes", "modified_at", "sha256"
    )


def ingest(
    spark: SparkSession,
    eligible_files: DataFrame,
    outputs: runner.DeliveryOutputs,
    batch_id: int | None = None,
    delivery: str = "path",
    archive: F.Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Run the delivery job on eligible files; returns (published rows, per-file status).

    Rejected files are recorded as ``failed`` in the ledger and produce no rows.
    ``delivery`` is the column that names a file's run and its outputs; it must differ
    between versions of a path that are to be kept apart. ``archive`` is where a file goes
    if its run succeeds; the ledger records it.
    """
    batch = batch_id if batch_id is not None else time.time_ns() // 1000
    parsed = src.parse_files(eligible_files, adm.REQUIRED_COLUMNS)
    parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected = parsed.where(F.col("reject").isNotNull()).select(
            F.col(delivery).alias("source_file"), "path", "file_id", "size_bytes", "modified_at", "sha256",
            F.col("reject").alias("reason"),
        )
        # One after the other, so that the failure is the later record.
        for state in ("picked", "failed"):
            told = rejected if state == "failed" else rejected.drop("reason")
            out.append_ledger(out.ledger_records(told, F.lit(state), batch), outputs.ledger)
        named = parsed.withColumn("source_file", F.col(delivery))
        rows = src.csv_rows(named, adm.REQUIRED_COLUMNS, ["file_id", "source_file"])
        frames = job.build(rows, KEEP, ORDER, record_ok="record_ok")
        done = runner.execute(spark, frames, outputs, fingerprints(eligible_files, delivery), batch, archive)
        status = done.audit.select(
            "source_file",
            F.when(F.col("passed"), F.lit("succeeded")).otherwise(F.lit("failed")).alias("status"),
        ).unionByName(rejected.select("source_file", F.lit("failed").alias("status")))
        status = status.checkpoint(eager=True)
    finally:
        parsed.unpersist()
    return done.published.select(*INGEST_COLUMNS), status


def ingest_versions(
    spark: SparkSession, files: DataFrame, outputs: runner.DeliveryOutputs, batch_id: int | None = None
) -> None:
    """Process file versions whatever their age, each as a delivery with outputs of its own.

    The outputs in force of a path are those of its latest version, so this gives what
    processing one version after the other would, without waiting for each.
    """
    batch = batch_id if batch_id is not None else time.time_ns() // 1000
    listed = src.manifest(files)
    unfit = src.size_reason()
    rejected = listed.where(unfit.isNotNull()).select("file_id", "path", unfit.alias("reason"))
    record_rejections(files, rejected, outputs.ledger, batch)
    fit = src.with_content(listed.where(unfit.isNull()), files).withColumn("version", src.version_name())
    ingest(spark, fit, outputs, batch, delivery="version")


def accounting(
    spark: SparkSession, files: DataFrame, outputs: runner.DeliveryOutputs, batch_id: int | None = None
) -> DataFrame:
    """Process every file version and tell what became of each of its records.

    Each record counts once: its file is not read (``rejected``), it has more cells than the
    header (``over_long``), breaks a rule (``invalid``), repeats a stay (``duplicates``), is
    kept back with its file (``withheld``) or is ``published``. Outcomes, reasons and
    counters are read back from the ledger and the summaries that the run leaves.
    """
    batch = batch_id if batch_id is not None else time.time_ns() // 1000
    listed = src.manifest(files).withColumn("version", src.version_name()).checkpoint(eager=True)
    unfit = src.eligibility_reason(listed, src.DEFAULT_AS_OF)
    refused = listed.where(unfit.isNotNull()).withColumn("reason", unfit).withColumn("source_file", F.col("version"))
    out.append_ledger(out.ledger_records(refused, F.lit("failed"), batch), outputs.ledger)
    ingest(spark, src.with_content(listed.where(unfit.isNull()), files), outputs, batch, delivery="version")

    records = out.read_ledger(spark, outputs.ledger)
    ended = records.where((F.col("batch_id") == batch) & (F.col("status") != "picked")).select(
        F.col("version").alias("file_id"), "path", "status", "reason", "delivery", F.col("batch_id").alias("run")
    )
    counters = ["invalid_rows", "duplicates_removed", "processed_rows", "output_rows"]
    summary = out.read_summary(spark, outputs.summary, counters, ended).withColumn("read", F.lit(True))
    known = ended.join(src.record_counts(files), "file_id").join(summary, "delivery", "left").na.fill(0, counters)
    read = F.col("read").isNotNull()
    over_long = F.when(read, F.col("over_long")).otherwise(0)
    return known.select(
        "file_id", "path", "status", "reason", "records", F.when(read, 0).otherwise(F.col("records")).alias("rejected"),
        over_long.alias("over_long"), (F.col("invalid_rows") - over_long).alias("invalid"),
        F.col("duplicates_removed").alias("duplicates"), (F.col("processed_rows") - F.col("output_rows")).alias("withheld"),
        F.col("output_rows").alias("published"),
    )


def redeliveries(
    spark: SparkSession, files: DataFrame, outputs: runner.DeliveryOutputs, folder: str = src.DEFAULT_FOLDER
) -> DataFrame:
    """Process all versions of the files in ``folder``; what is left of each path, read back.

    Rows of ``path``, ``file_id`` of its last version, ``runs``, ``status`` and the rows
    found in its clean and quarantine outputs.
    """
    listed = src.manifest(files)
    taken = listed.where((src.folder_of(F.col("path")) == folder) & (F.col("extension") == src.DEFAULT_EXTENSION))
    ingest_versions(spark, src.with_content(taken.select("file_id", "path", "modified_at"), files), outputs)
    live = out.live(spark, outputs.ledger).checkpoint(eager=True)
    result = live.join(taken.groupBy("path").agg(F.count("*").alias("runs")), "path")
    columns = ["file_id", "source_file", "line_no", *adm.REQUIRED_COLUMNS]
    for name, path, extra in (("clean", outputs.clean, job.DERIVED_OUTPUT), ("quarantined", outputs.invalid, [])):
        rows = out.read_csv(spark, path, columns + extra, live)
        result = result.join(rows.groupBy("delivery").agg(F.count("*").alias(f"{name}_rows")), "delivery", "left")
    counts = [F.coalesce(f"{name}_rows", F.lit(0)).alias(f"{name}_rows") for name in ("clean", "quarantined")]
    return result.select("path", F.col("version").alias("file_id"), "runs", "status", *counts)


def archive_name(path: F.Column, as_of: str, archive: str) -> F.Column:
    """Where a file goes after a run: its name and the time of the run, so that no two runs clash."""
    stamp = F.date_format(F.to_utc_timestamp(src.utc_instant(as_of), F.current_timezone()), "yyyyMMdd'T'HHmmss'Z'")
    parts = r"^(.*/)?([^/]*?)(\.[^./]*)?$"
    return F.concat(
        F.lit(archive.rstrip("/") + "/"), F.regexp_extract(path, parts, 2), F.lit("_"), stamp, F.regexp_extract(path, parts, 3)
    )


def sweeps(
    spark: SparkSession,
    files: DataFrame,
    earlier: DataFrame,
    outputs: runner.DeliveryOutputs,
    times: list[str],
    archive: str,
    folder: str = src.DEFAULT_FOLDER,
) -> DataFrame:
    """Sweep the folder at each of ``times``, oldest first, each sweep minding what came before.

    A sweep skips fingerprints that succeeded in ``earlier`` records, as far as written by
    then, or in a sweep of this job, whose records it reads back from the ledger. Returns
    one row for each sweep and file: its status, how often this job has processed it so
    far, and its archived location, which the ledger records as well.
    """
    listed = src.manifest(files).checkpoint(eager=True)
    swept = []
    for as_of in times:
        known = earlier.where(F.col("event_at") <= src.utc_instant(as_of)).select(*led.FINGERPRINT, "status")
        if swept:
            known = known.union(out.read_ledger(spark, outputs.ledger).select(*led.FINGERPRINT, "status"))
        ready = src.eligible_versions(listed, as_of, folder=folder)
        todo = led.pending(ready, known).drop("reason").checkpoint(eager=True)
        size = todo.agg(F.sum("size_bytes")).first()[0]
        if size is None:
            continue
        goes_to = archive_name(F.col("path"), as_of, archive)
        # Files of one sweep lie side by side in the listing, so they are dealt to all tasks.
        tasks = max(spark.sparkContext.defaultParallelism, -(-size // BYTES_PER_TASK))
        texts = src.with_content(todo, files).repartition(tasks, "file_id")
        _, status = ingest(spark, texts, outputs, archive=goes_to)
        found = todo.join(status.withColumnRenamed("source_file", "path"), "path").select(
            src.utc_instant(as_of).alias("as_of"), *led.FINGERPRINT, "status",
            F.when(F.col("status") == "succeeded", goes_to).alias("archive_path"),
        )
        swept.append(found)
    if not swept:
        schema = "as_of timestamp, path string, modified_at timestamp, size_bytes long, sha256 string, status string, attempt long, archive_path string"
        return spark.createDataFrame([], schema)
    runs = reduce(DataFrame.unionByName, swept)
    so_far = Window.partitionBy(*led.FINGERPRINT).orderBy("as_of")
    return runs.withColumn("attempt", F.row_number().over(so_far).cast("long")).select(
        "as_of", *led.FINGERPRINT, "status", "attempt", "archive_path"
    )


def sweep(
    spark: SparkSession,
    files: DataFrame,
    ledger: DataFrame,
    outputs: runner.DeliveryOutputs,
    as_of: str = src.DEFAULT_AS_OF,
    archive_dir: str | None = None,
    folder: str = src.DEFAULT_FOLDER,
) -> DataFrame:
    """Process eligible files not yet succeeded with the same fingerprint; status per file.

    With ``archive_dir`` (for files listed from a real folder) each file whose run
    succeeded is moved below it after its outputs and ledger records are written.
    """
    candidates = src.eligible(files, as_of, folder=folder, ordered=False)
    todo = led.pending(candidates, ledger).drop("reason")
    _, status = ingest(spark, src.with_content(todo, files), outputs)
    result = todo.join(status.withColumnRenamed("source_file", "path"), "path").select(
        "path", "modified_at", "size_bytes", "sha256", "status"
    )
    if archive_dir:
        result = result.checkpoint(eager=True)
        done = [r.path for r in result.where(F.col("status") == "succeeded").select("path").collect()]
        move_files(spark, done, archive_dir)
    return result
