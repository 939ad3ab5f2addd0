"""Move consumed input files below an archive folder once their outputs are committed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession


def move_files(spark: SparkSession, paths: Iterable[str], archive_dir: str) -> None:
    """Move files below ``archive_dir``, keeping each one's full path, on any Hadoop file system.

    Only the names of files reach the driver; the moves are
    metadata operations of the file system.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = archive_dir.rstrip("/")
    for p in paths:
        src_path = jvm.org.apache.hadoop.fs.Path(p)
        fs = src_path.getFileSystem(conf)
        dst_path = jvm.org.apache.hadoop.fs.Path(base + src_path.toUri().getPath())
        if fs.exists(src_path):
            fs.mkdirs(dst_path.getParent())
            if not fs.rename(src_path, dst_path):
                raise OSError(f"could not archive {p} to {dst_path.toString()}")
