"""Gap-free numbers within groups of any size, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, group: str, part: Column, order: list[Column], name: str) -> DataFrame:
    """Add ``name`` = 0, 1, ... within each value of ``group``.

    ``part`` cuts a group into numbered parts, which follow one another; rows of a part
    follow ``order``. Only a part is ever sorted in one task; its start comes from the
    counts of the parts before it. ``part`` must take a bounded number of values, enough
    to spread the largest group. ``group`` must not be null.
    """
    parted = df.withColumn("_part", part)
    counts = parted.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_part").orderBy(*order)
    return (
        parted.join(starts, [group, "_part"])
        .withColumn(name, F.col("_start") + F.row_number().over(within) - 1)
        .select(*df.columns, name)
    )
