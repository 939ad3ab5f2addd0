"""A stored register of hospital stays that deliveries are merged into.

The register keeps what each delivery says of each stay, so the current record does not
depend on the order in which deliveries come, a delivery that is merged again replaces what
it said before, and one that no longer publishes rows is withdrawn.

Rows lie in ``BUCKETS`` buckets by patient. A merge writes new files for the buckets that it
touches and only then notes them in the log of merges, which tells readers the files that
count. A merge that fails leaves the register as it was. One merge runs at a time.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.stays import STAY

BUCKETS = 64
RECORD = ["row_id", "diagnosis", "ward", "doctor_id", "cost_eur", "readmission"]
#: What makes a later record of a stay a correction.
CORRECTED = ["diagnosis", "ward", "doctor_id", "cost_eur"]

_ROWS = (
    "patient_id string, admission_date string, discharge_date string, source_file string, row_id long, diagnosis string, "
    "ward string, doctor_id string, cost_eur double, readmission boolean, bucket int, merge long"
)
_LOG = "bucket int, merge long"


def create(spark: SparkSession, root: str) -> None:
    """An empty register at ``root``; one that is there already stays as it is."""
    spark.createDataFrame([], _LOG).write.mode("append").parquet(f"{root}/log")
    spark.createDataFrame([], _ROWS).write.mode("append").partitionBy("bucket", "merge").parquet(f"{root}/stays")


def stored(spark: SparkSession, root: str) -> DataFrame:
    """Every stay as each delivery has it."""
    live = spark.read.schema(_LOG).parquet(f"{root}/log").groupBy("bucket").agg(F.max("merge").alias("merge"))
    return spark.read.schema(_ROWS).parquet(f"{root}/stays").join(live, ["bucket", "merge"], "left_semi")


def merge(spark: SparkSession, root: str, deliveries: DataFrame, published: DataFrame) -> None:
    """Merge the rows that ``deliveries`` (``source_file``) publish now, which may be none.

    The register must have been made by ``create``.
    """
    number = time.time_ns()
    names = deliveries.select("source_file").distinct()
    bucket = F.pmod(F.xxhash64("patient_id"), F.lit(BUCKETS)).cast("int")
    new = published.select(*STAY, "source_file", *RECORD, bucket.alias("bucket"))
    before = stored(spark, root).drop("merge")
    touched = new.select("bucket").union(before.join(names, "source_file", "left_semi").select("bucket")).distinct()
    touched = touched.withColumn("merge", F.lit(number)).checkpoint(eager=True)
    others = before.join(names, "source_file", "left_anti").join(touched, "bucket", "left_semi")
    (
        others.select(new.columns).union(new).withColumn("merge", F.lit(number)).hint("rebalance", "bucket")
        .write.mode("append").partitionBy("bucket", "merge").parquet(f"{root}/stays")
    )
    touched.write.mode("append").parquet(f"{root}/log")


def current(rows: DataFrame) -> DataFrame:
    """One row per stay: the record of the delivery whose name sorts last, and how many have it."""
    last = F.max_by(F.struct("row_id", "source_file", *RECORD[1:]), "source_file")
    said = F.struct(*CORRECTED)
    return rows.groupBy(*STAY).agg(
        last.alias("last"), F.count("*").alias("deliveries"), (~F.min(said).eqNullSafe(F.max(said))).alias("corrected")
    ).select(*STAY, "last.*", "deliveries", "corrected")
