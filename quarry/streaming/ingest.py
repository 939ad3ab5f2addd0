"""Process delivered CSV files as they land, one delivery per file, restart-safe.

The landing folder is read with the text source in whole-file mode, so each new
file arrives as one row of (path, modification time, text) - the same shape the
batch ingest takes. Each micro-batch runs the batch delivery job on its files
inside ``foreachBatch``:

* the checkpoint remembers which paths were taken, so a restart repeats no file,
  and files already present are taken first, oldest first;
* only the outputs of a file's last run are in force, so a replayed batch
  (``foreachBatch`` is at-least-once) adds nothing;
* consumed files are moved to the archive folder (keeping their full path below
  it) only after the batch's outputs and ledger records are committed; the
  source ignores missing files, so a batch replayed after a crash between the
  move and the checkpoint commit skips them instead of failing - their outputs
  are already in place;
* the ledger gets ``picked`` first and ``succeeded`` or ``failed`` last.

Like every Spark file source it skips names starting with '_' or '.', and it
remembers paths, not contents: new bytes under a path already taken are ignored
(the batch sweep and ``quarry.streaming.versions`` handle that case).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans import admissions as runner
from quarry.plans import files as plan
from quarry.sinks import deliveries as out
from quarry.sinks.archive import move_files
from quarry.sources import files as src

# Only direct children of the landing folder whose extension is .csv in any case.
CSV_GLOB = "*.[cC][sS][vV]"
# Files older than this would be forgotten by the source; keep every path.
REMEMBER_FILES_FOR = "36500d"


def landing_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Arrivals in ``landing_dir`` as (path, modified_at, content), oldest first."""
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("ignoreMissingFiles", "true")
        .option("maxFileAge", REMEMBER_FILES_FOR)
        .option("latestFirst", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(f"{landing_dir.rstrip('/')}/{CSV_GLOB}")
    return raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    )


def process_arrivals(
    spark: SparkSession, arrivals: DataFrame, outputs: runner.DeliveryOutputs
) -> None:
    """Run the delivery job on one micro-batch of arrived files."""
    files = arrivals.select(
        F.xxhash64("path", "modified_at").alias("file_id"), "path", "modified_at", "content"
    )
    m = src.manifest(files)
    ok = m.where(F.col("size_bytes").between(1, src.MAX_FILE_BYTES)).join(
        files.select("file_id", "content"), "file_id"
    )
    plan.ingest(spark, ok, outputs)


def start(
    spark: SparkSession,
    landing_dir: str,
    outputs: runner.DeliveryOutputs,
    checkpoint_dir: str,
    archive_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it drains what is there and stops."""
    stream = landing_stream(spark, landing_dir, max_files_per_trigger)

    def each_batch(batch: DataFrame, epoch: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not batch.isEmpty():
                process_arrivals(batch.sparkSession, batch, outputs)
                if archive_dir:
                    consumed = (r.path for r in batch.select("path").toLocalIterator())
                    move_files(batch.sparkSession, consumed, archive_dir)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="5 seconds"
    )
    return writer.start()


def published(spark: SparkSession, outputs: runner.DeliveryOutputs, schema) -> DataFrame:
    """Clean rows the stream has published so far, typed."""
    return out.read_parquet(spark, outputs.published, schema, out.live(spark, outputs.ledger))
