"""A gap-free global row number without gathering rows into one partition.

``row_number()`` over a window with no partitioning moves every row into a single
task. Here the rows are range-partitioned on the sort key (split points come from
a sample), sorted within each partition, numbered locally, and shifted by the row
count of all earlier partitions. Only one count per partition travels through a
small aggregation; the data itself stays distributed.

The locally numbered rows are checkpointed before the counts are taken, so the
counts and the rows they shift come from one materialisation: partition ids can
never disagree between two evaluations. Pass only the columns needed (a key and
the sort columns) and join the rest back afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.workspace import work_root

_PID = "_ordinal_pid"
_LOCAL = "_ordinal_local"
_OFFSET = "_ordinal_offset"
_LOCAL_MASK = (1 << 33) - 1


def with_ordinal(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order``, which must be a total order."""
    spark = df.sparkSession
    work_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    numbered = ranged.select(
        "*",
        F.spark_partition_id().alias(_PID),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK)).alias(_LOCAL),
    ).checkpoint(eager=True)
    sizes = numbered.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        _PID,
        (F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)))
        .alias(_OFFSET),
    )
    # One row per partition: bounded by the partition count, never by the data.
    joined = numbered.join(F.broadcast(offsets), _PID)
    return joined.select(
        *df.columns,
        (F.coalesce(F.col(_OFFSET), F.lit(0)) + F.col(_LOCAL) + 1).cast("long").alias(name),
    )
