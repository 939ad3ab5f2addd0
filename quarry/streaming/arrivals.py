"""Suppress repeated triggers of an unchanged file within a time window.

The folder watcher logs sightings, some late, some twice. A sighting triggers a run
unless the last trigger of the same fingerprint (path, modification time, size, digest)
was less than the window before it. A late sighting can change which later ones trigger,
so the stream keeps every sighting it has taken, exactly once, and triggers are judged
over all that are kept: the answer depends neither on arrival order nor on batches or
restarts, and no watermark drops anything.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.sources import files as src
from quarry.sources.ledger import FINGERPRINT

WINDOW_SECONDS = 30
#: How long a file must go unseen, and how old its bytes must be, before it counts as complete.
QUIET_SECONDS = 2
SETTLED_AGE_SECONDS = 15
SIGHTING = "event_id long, seen_at timestamp, path string, modified_at timestamp, size_bytes long, sha256 string"


def table_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A Parquet table, one file or a folder of parts, read as a stream of its rows."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    # As a pattern, the path may name a single file as well as a folder.
    pattern = f"{folder.rstrip('/')}/{table[:-1]}[{table[-1]}].parquet"
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(pattern)


def watched(sightings: DataFrame, folder: str = src.DEFAULT_FOLDER, ext: str = src.DEFAULT_EXTENSION) -> DataFrame:
    """Sightings of files directly in ``folder`` with extension ``ext``."""
    here = src.folder_of(F.col("path")) == F.lit(folder.rstrip("/"))
    columns = [c.split()[0] for c in SIGHTING.split(", ")]
    return sightings.where(here & (src.extension(F.substring_index("path", "/", -1)) == F.lit(ext))).select(*columns)


def start(sightings: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep the watched sightings of a stream as Parquet, each taken row exactly once."""
    writer = (
        watched(sightings).writeStream.format("parquet")
        .option("path", sink_dir).option("checkpointLocation", checkpoint_dir).outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def triggers(sightings: DataFrame, window_seconds: float = WINDOW_SECONDS) -> DataFrame:
    """The sightings that trigger a run: event_id, seen_at, path, sha256."""
    return spaced(sightings.dropDuplicates(["event_id"]), window_seconds)


def settled(sightings: DataFrame, quiet_seconds: int = QUIET_SECONDS, age_seconds: int = SETTLED_AGE_SECONDS) -> DataFrame:
    """Sightings after which a file stopped changing, each with the moment it settled as ``seen_at``.

    That moment is ``quiet_seconds`` after the sighting, though not before the file's bytes
    are ``age_seconds`` old. A file that is seen again before then, changed or not, has not
    settled: it may still be in the middle of a copy.
    """
    once = sightings.dropDuplicates(["event_id"])
    following = Window.partitionBy("path").orderBy("seen_at", "event_id")
    at = F.greatest(
        F.col("seen_at") + F.make_dt_interval(secs=F.lit(quiet_seconds)),
        F.col("modified_at") + F.make_dt_interval(secs=F.lit(age_seconds)),
    )
    judged = once.select("*", at.alias("at"), F.lead("seen_at").over(following).alias("next"))
    still = judged.where(F.col("next").isNull() | (F.col("next") >= F.col("at")))
    return still.withColumn("seen_at", F.col("at")).drop("at", "next")


def spaced(once: DataFrame, window_seconds: float = WINDOW_SECONDS) -> DataFrame:
    """Rows at least the window after the last one kept of their fingerprint; event ids are unique.

    Rows are scanned in order with the last trigger as only state, so a file that is
    touched all the time needs no memory.
    """
    window = int(window_seconds * 1_000_000)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, last = None, 0
        for batch in batches:
            fires = []
            for mark, at in zip(batch["mark"], batch["at"]):
                fires.append(mark != current or at - last >= window)
                if fires[-1]:
                    current, last = mark, at
            yield batch.loc[fires, ["event_id", "seen_at", "path", "sha256"]]

    marked = once.select(
        "event_id", "seen_at", "path", "sha256",
        # As a number, the time keeps its microseconds, which JSON text would drop.
        F.to_json(
            F.struct(*[F.unix_micros(c).alias(c) if c == "modified_at" else c for c in FINGERPRINT]),
            {"ignoreNullFields": "false"},
        ).alias("mark"),
        F.unix_micros("seen_at").alias("at"),
    )
    ordered = marked.repartition("mark").sortWithinPartitions("mark", "at", "event_id")
    return ordered.mapInPandas(scan, "event_id long, seen_at timestamp, path string, sha256 string")
