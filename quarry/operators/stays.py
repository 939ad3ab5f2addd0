"""Hospital stays over all deliveries: current records, readmissions, episodes of care and ward census.

A stay is one (patient_id, admission_date, discharge_date), dates as YYYY-MM-DD text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.admissions import date_text

STAY = ["patient_id", "admission_date", "discharge_date"]
READMISSION_DAYS = 30


def current_stays(published: DataFrame) -> DataFrame:
    """One row per stay, with ward and readmission flag of the delivery whose name sorts last."""
    record = F.max_by(F.struct("ward", "readmission"), F.struct("source_file", "row_id"))
    return published.groupBy(*STAY).agg(record.alias("record")).select(*STAY, "record.ward", "record.readmission")


def readmissions(stays: DataFrame, within_days: int = READMISSION_DAYS) -> DataFrame:
    """The last discharge before each stay, and whether the stay follows it closely.

    Admissions and discharges of a patient are walked in order of time. On one day,
    longer stays end first, then a stay of that day alone begins and ends, then longer
    stays begin, so no stay precedes itself.
    """
    one_day = F.col("admission_date") == F.col("discharge_date")
    begin = F.struct(F.col("admission_date").alias("day"), F.when(one_day, 1).otherwise(3).alias("turn"), F.lit(None).cast("string").alias("ended"))
    end = F.struct(F.col("discharge_date").alias("day"), F.when(one_day, 2).otherwise(0).alias("turn"), F.col("discharge_date").alias("ended"))
    events = stays.select("*", F.inline(F.array(begin, end)))
    so_far = Window.partitionBy("patient_id").orderBy("day", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = events.withColumn("previous_discharge", F.max("ended").over(so_far)).where(F.col("ended").isNull())
    days = F.date_diff(F.to_date("admission_date"), F.to_date("previous_discharge"))
    return seen.select(
        *STAY, "previous_discharge", days.alias("days_since_discharge"),
        F.coalesce(days <= within_days, F.lit(False)).alias("readmitted"), F.col("readmission").alias("reported"),
    )


def ward_census(stays: DataFrame) -> DataFrame:
    """Patients present in each ward on each day, first and last day of a stay included."""
    first, last = F.to_date("admission_date"), F.to_date("discharge_date")
    days = stays.select("ward", "patient_id", first.alias("first"), last.alias("last"), F.explode(F.sequence(first, last)).alias("day"))
    # One row per patient and day first, so that a large ward's patients are counted in parallel.
    present = days.groupBy("ward", "day", "patient_id").agg(
        F.count_if(F.col("day") == F.col("first")).alias("admissions"), F.count_if(F.col("day") == F.col("last")).alias("discharges")
    )
    return present.groupBy("ward", "day").agg(
        F.count(F.lit(1)).alias("patients"), F.sum("admissions").alias("admissions"), F.sum("discharges").alias("discharges")
    )


def care_episodes(register: DataFrame) -> DataFrame:
    """Stays of a patient that share a day, directly or through others, as one episode of care.

    A transfer between wards is admitted on the day of a discharge, so it stays inside its
    episode. A patient's stays are first combined per day of admission: what is put in order
    then has at most one row for each patient and day, however often stays repeat.
    """
    days = register.groupBy("patient_id", "admission_date").agg(
        F.max("discharge_date").alias("until"), F.count("*").alias("stays"),
        F.collect_set("ward").alias("wards"), F.sum("cost_eur").alias("cost_eur"),
    )
    in_order = Window.partitionBy("patient_id").orderBy("admission_date")
    before = F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.col("before").isNull() | (F.col("admission_date") > F.col("before"))
    placed = days.withColumn("before", before).withColumn("first", F.when(begins, F.col("admission_date")))
    placed = placed.withColumn("episode_start", F.max("first").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    since = F.date_diff(F.to_date("first"), F.to_date("before"))
    return placed.groupBy("patient_id", "episode_start").agg(
        F.max("until").alias("episode_end"), F.sum("stays").alias("stays"),
        F.size(F.array_distinct(F.flatten(F.collect_list("wards")))).cast("long").alias("wards"),
        F.sum("cost_eur").alias("cost_eur"), F.max(since).alias("days_since_previous"),
    )


def line_fate(flagged: DataFrame, order: list[str], audit: DataFrame, register: DataFrame) -> DataFrame:
    """The end of every delivered line: quarantined, duplicate, withheld, superseded or current.

    ``successor_row_id`` is the line that was kept for a duplicate, or that the register has
    for a superseded one. ``flagged`` holds all lines, ``register`` one row per stay.
    """
    lines = flagged.select("row_id", "source_file", "line_no", "valid", *STAY)
    nothing = F.lit(None).cast("long")
    invalid = lines.where(~F.col("valid")).select(
        "row_id", "source_file", "line_no", F.lit("quarantined").alias("fate"), nothing.alias("successor_row_id")
    )
    valid = lines.where("valid")
    key = ["source_file", *STAY]
    first = valid.groupBy(*key).agg(F.min_by("row_id", F.struct(*order)).alias("kept"))
    days = [date_text(F.col(c)).alias(c) if c != "patient_id" else c for c in STAY]
    traced = (
        valid.join(first, key)
        .select("row_id", "source_file", "line_no", "kept", *days)
        .join(audit.select("source_file", "passed"), "source_file")
        .join(register.select(*STAY, F.col("row_id").alias("now")), STAY, "left")
    )
    repeated, replaced = F.col("kept") != F.col("row_id"), F.col("passed") & (F.col("now") != F.col("row_id"))
    fate = F.when(repeated, "duplicate").when(~F.col("passed"), "withheld").when(replaced, "superseded").otherwise("current")
    successor = F.when(repeated, F.col("kept")).when(replaced, F.col("now"))
    return invalid.union(traced.select("row_id", "source_file", "line_no", fate, successor))
