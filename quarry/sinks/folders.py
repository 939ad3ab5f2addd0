"""Many small text files, each in a folder of its own, on disks that all machines mount.

Hadoop starts a process for the mode of every folder, file and checksum file that it makes on
such a disk, and the driver then moves the folders one by one. With a folder for each of many
deliveries this takes far longer than the writing, so tasks make these files themselves.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession


def mounted(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system knows it, or None if it is on another file system."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(at).toUri().getPath() if fs.getUri().getScheme() == "file" else None


def _writer(folder: str, column: str, header: str, suffix: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}-lines{suffix}"
        rows = chain.from_iterable(zip(b.column(0).to_pylist(), b.column(1).to_pylist()) for b in batches)
        for value, lines in groupby(rows, key=lambda row: row[0]):
            # Named as Spark names the folders of a partitioned table.
            to = f"{folder}/{column}={quote(value, safe='+') if value else '__HIVE_DEFAULT_PARTITION__'}"
            os.makedirs(to, exist_ok=True)
            # Readers skip hidden files, so one that a lost task leaves half-written does no harm.
            part = f"{to}/.{name}.{task.taskAttemptId()}"
            with open(part, "w", encoding="utf-8", newline="") as f:
                f.write(header)
                f.writelines(f"{line}\n" for _, line in lines)
            os.replace(part, f"{to}/{name}")
        yield from ()

    return write


def write_lines(lines: DataFrame, folder: str, header: str, suffix: str) -> None:
    """Write rows of (folder value, line) below ``folder``; the first column names the folders.

    Rows of one value in one partition must follow each other. They become one file.
    """
    column = lines.columns[0]
    lines.mapInArrow(_writer(folder, column, header, suffix), lines.schema).collect()
