"""Bounded, repeatable training samples for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the id's text modulo ``parts``: the same split in any engine."""
    return F.crc32(doc_id.cast("string")) % parts


def per_class(df: DataFrame, label: str, key: Column, size: int) -> DataFrame:
    """About ``size`` rows of each label, chosen by a hash of ``key``.

    Every row of a class smaller than ``size`` stays. The share kept of a larger class
    is ``size`` over its count, so what the driver receives is bounded by the number of
    labels whatever the table holds. No sort or window sees a whole class.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect() if r[0] is not None}
    buckets = 1 << 30
    draw = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(buckets))
    keep = F.lit(False)
    for value, n in counts.items():
        share = buckets if n <= size else int(buckets * size / n)
        keep = keep | ((F.col(label) == F.lit(value)) & (draw < share))
    return df.where(keep)
