"""Parquet outputs partitioned by source file, replaced one partition at a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION_COLUMN = "source_month"
#: Below the month: the file's encoded name, so that files of one month never clash.
NAME_COLUMN = "source_name"


def source_partition(file_col: Column) -> Column:
    """Partition value of a source file: its YYYY-MM, else its name made path-safe."""
    name = F.substring_index(file_col, "/", -1)
    month = F.regexp_extract(name, r"([0-9]{4}-[0-9]{2})", 1)
    safe = F.regexp_replace(name, r"[^A-Za-z0-9_.-]", "_")
    return F.when(month != "", month).otherwise(safe)


def write_partitioned(df: DataFrame, path: str, file_col: str = "source_file") -> None:
    """Write Snappy Parquet, one partition per source file, replacing only those partitions.

    Dynamic partition overwrite stages the new files and swaps each partition in at
    commit, so a failed write leaves earlier output of every partition as it was.
    There is no shuffle on this data path: each task sorts its rows by partition
    and writes one file per partition it holds. Input splits of a month file hold
    that month only, so a huge month is written by as many tasks as it has splits
    and each task writes about one file.
    """
    (
        df.withColumn(PARTITION_COLUMN, source_partition(F.col(file_col)))
        .withColumn(NAME_COLUMN, F.url_encode(F.substring_index(F.col(file_col), "/", -1)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(PARTITION_COLUMN, NAME_COLUMN)
        .parquet(path)
    )


def read_partitioned(
    spark: SparkSession, path: str, schema: T.StructType, partitions: list[str] | None = None
) -> DataFrame:
    """Read back a partitioned output with a fixed schema, optionally only some partitions."""
    folders = [T.StructField(c, T.StringType()) for c in (PARTITION_COLUMN, NAME_COLUMN)]
    full = T.StructType(list(schema.fields) + folders)
    df = spark.read.schema(full).parquet(path)
    if partitions is not None:
        df = df.where(F.col(PARTITION_COLUMN).isin(partitions))
    return df.select(*[f.name for f in schema.fields])


def same_location(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        p = p.rstrip("/")
        return p[len("file:"):] if p.startswith("file:") else p

    return norm(a) == norm(b)


def republish(
    spark: SparkSession,
    source: str,
    target: str,
    schema: T.StructType,
    partitions: list[str] | None = None,
) -> DataFrame:
    """Copy a partitioned output (or some partitions) elsewhere; row count per file.

    Copying onto the same location copies nothing and reports the counts as they are.
    Empty data is refused before anything is written. Only the copied partitions
    of the target are replaced.
    """
    data = read_partitioned(spark, source, schema, partitions)
    if data.isEmpty():
        raise ValueError(f"refusing to publish zero rows from {source}")
    if not same_location(source, target):
        write_partitioned(data, target)
        data = read_partitioned(spark, target, schema, partitions)
    return data.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))
