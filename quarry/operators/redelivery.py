"""Redelivery detection over file versions, without pairing versions with each other.

* ``same_content``: an earlier version of another path has the same digest. The
  earliest such version is found from the two earliest *paths* per digest: the
  digest's first path is the answer for every other path, and its second path is
  the answer for the first path. Two small aggregations give both, so a digest
  sent many times never produces pairs.
* ``new_content``: an earlier version of the same path has another digest; the
  latest such version is the one just before the current run of equal digests,
  found with ``lag`` over the path's versions in time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_V = ["modified_at", "file_id"]


def same_content(m: DataFrame) -> DataFrame:
    """Versions whose bytes arrived earlier under another path; earliest such version."""
    firsts = m.groupBy("sha256", "path").agg(F.min(F.struct(*_V)).alias("f"))
    top1 = firsts.groupBy("sha256").agg(
        F.min(F.struct(F.col("f.modified_at"), F.col("f.file_id"), F.col("path"))).alias("t1")
    )
    rest = firsts.join(top1, "sha256").where(F.col("path") != F.col("t1.path"))
    top2 = rest.groupBy("sha256").agg(
        F.min(F.struct(F.col("f.modified_at"), F.col("f.file_id"), F.col("path"))).alias("t2")
    )
    j = m.join(top1, "sha256").join(top2, "sha256", "left")
    cand = F.when(F.col("path") != F.col("t1.path"), F.col("t1")).otherwise(F.col("t2"))
    j = j.withColumn("_c", cand)
    earlier = F.col("_c").isNotNull() & (
        (F.col("_c.modified_at") < F.col("modified_at"))
        | ((F.col("_c.modified_at") == F.col("modified_at")) & (F.col("_c.file_id") < F.col("file_id")))
    )
    return j.where(earlier).select(
        "file_id", "path", F.lit("same_content").alias("kind"),
        F.col("_c.file_id").alias("earlier_file_id"),
    )


def new_content(m: DataFrame) -> DataFrame:
    """Versions of a path whose digest differs from an earlier version's; latest such version."""
    w = Window.partitionBy("path").orderBy(*_V)
    prev_sha = F.lag("sha256").over(w)
    prev_id = F.lag("file_id").over(w)
    marked = m.select(
        "file_id", "path", "modified_at", "sha256",
        F.when(prev_sha.isNotNull() & (prev_sha != F.col("sha256")), prev_id).alias("_start_prev"),
        F.when(prev_sha.isNull() | (prev_sha != F.col("sha256")), F.lit(1)).otherwise(F.lit(0)).alias("_start"),
    )
    run = F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    with_run = marked.select("*", run.alias("_run"))
    carried = F.first("_start_prev", ignorenulls=True).over(
        Window.partitionBy("path", "_run").orderBy(*_V)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = with_run.select("file_id", "path", carried.alias("earlier_file_id"))
    return out.where(F.col("earlier_file_id").isNotNull()).select(
        "file_id", "path", F.lit("new_content").alias("kind"), "earlier_file_id"
    )


def redeliveries(m: DataFrame) -> DataFrame:
    """Both kinds for a manifest (``file_id, path, modified_at, size_bytes, sha256``)."""
    nonempty = m.where(F.col("size_bytes") > 0)
    return same_content(nonempty).unionByName(new_content(nonempty))
