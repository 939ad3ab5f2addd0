"""The admission delivery job as DataFrames: split, deduplicate, enrich and audit.

A delivery is every row sharing one ``source_file``. Each step keys on it, so a
delivery's result never depends on another delivery or on how rows are placed:

* deduplication is one aggregation keyed by (delivery, patient, admission,
  discharge) that keeps the row with the smallest line number via ``min_by``;
  partial aggregation combines repeats map-side, so a hot key never gathers its
  rows in one task;
* every count is a per-delivery aggregation with map-side partial aggregation;
* per-delivery results are joined on ``source_file``; they share its hash
  partitioning, and AQE broadcasts them when their measured size is small.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators import admissions as adm

DEDUP_KEY = ["source_file", "patient_id", "admission_date", "discharge_date"]
CRITICAL_COLUMNS = [
    "patient_id",
    "admission_date",
    "discharge_date",
    "cost_eur",
    "length_of_stay_days",
    "age_group",
    "cost_per_day",
]
DERIVED_OUTPUT = ["length_of_stay_days", "age_group", "cost_per_day"]
REQUIRED_OUTPUT = ["age_group", "cost_per_day", "length_of_stay_days", "readmission"]
MAX_STAY_DAYS = 365
COST_TOLERANCE = 0.01

AUDIT_COUNTERS = [
    "checked_rows",
    "null_critical",
    "row_count_expected",
    "row_count_actual",
    "stay_mismatch",
    "cost_per_day_mismatch",
    "invalid_age_group",
    "invalid_readmission_type",
    "stay_out_of_bounds",
    "negative_cost_per_day",
    "negative_cost",
    "remaining_duplicates",
]
SUMMARY_COUNTERS = (
    ["total_rows", "valid_rows", "invalid_rows", "duplicates_removed", "processed_rows"]
    + [f"backup_{c}" for c in AUDIT_COUNTERS]
    + ["output_rows", "invalid_rows_written"]
)


def _n(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def flag(landed: DataFrame, keep: list[str], record_ok: str | None = None) -> DataFrame:
    """Clean the raw cells, then add every rule flag and ``valid``.

    ``record_ok`` names a boolean column of ``landed`` that must also hold for a
    row to be valid (a CSV record with more cells than its header fails it).
    """
    passthrough = keep + ([record_ok] if record_ok else [])
    cleaned = adm.clean(landed, passthrough)
    rules = adm.rule_columns()
    extra = F.col(record_ok) if record_ok else None
    out = cleaned.select(
        *cleaned.columns,
        *[v.alias(k) for k, v in rules.items()],
        adm.validity(extra).alias("valid"),
    )
    return out


def survivors(valid_rows: DataFrame, order: list[str]) -> DataFrame:
    """First row in file order (smallest ``order`` tuple) of each deduplication key."""
    rest = [c for c in valid_rows.columns if c not in DEDUP_KEY]
    first = F.min_by(F.struct(*rest), F.struct(*order)).alias("_first")
    kept = valid_rows.groupBy(*DEDUP_KEY).agg(first)
    return kept.select(*DEDUP_KEY, "_first.*").select(*valid_rows.columns)


def enrich(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Processed rows: boolean readmission, date text and the three derived columns."""
    stay = adm.length_of_stay(F.col("admission_date"), F.col("discharge_date"))
    out = rows.select(
        *keep,
        *[c for c in adm.REQUIRED_COLUMNS],
        stay.alias("length_of_stay_days"),
    )
    return out.select(
        *keep,
        "patient_id",
        "name",
        "age",
        "gender",
        adm.date_text(F.col("admission_date")).alias("admission_date"),
        adm.date_text(F.col("discharge_date")).alias("discharge_date"),
        "diagnosis",
        "ward",
        "doctor_id",
        "cost_eur",
        "insurance",
        adm.readmission_flag(F.col("readmission")).alias("readmission"),
        "length_of_stay_days",
        adm.age_group(F.col("age")).alias("age_group"),
        adm.cost_per_day(F.col("cost_eur"), F.col("length_of_stay_days")).alias("cost_per_day"),
    )


def validation_counts(flagged: DataFrame) -> DataFrame:
    return flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_rows"),
        _n(F.col("valid")).alias("valid_rows"),
        _n(~F.col("valid")).alias("invalid_rows"),
    )


def kept_counts(processed: DataFrame) -> DataFrame:
    return processed.groupBy("source_file").agg(F.count(F.lit(1)).alias("_kept"))


def dedup_counts(validation: DataFrame, kept: DataFrame) -> DataFrame:
    kept_n = F.coalesce(F.col("_kept"), F.lit(0).cast("long"))
    return validation.join(kept, "source_file", "left").select(
        "source_file",
        (F.col("valid_rows") - kept_n).alias("duplicates_removed"),
        kept_n.alias("processed_rows"),
    )


def audit_counts(processed: DataFrame) -> DataFrame:
    """Per-delivery audit counters over processed rows (deliveries with rows only)."""
    stay = F.col("length_of_stay_days")
    adm_d = F.col("admission_date").try_cast("date")
    dis_d = F.col("discharge_date").try_cast("date")
    recomputed_stay = F.datediff(dis_d, adm_d).cast("long")
    cost, cpd = F.col("cost_eur"), F.col("cost_per_day")
    expected_cpd = F.when(
        stay.isNotNull(), adm.round_cents(cost / F.greatest(stay, F.lit(1)).cast("double"))
    )
    any_null = F.lit(False)
    for c in CRITICAL_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    faults = {
        "null_critical": any_null,
        "stay_mismatch": ~stay.eqNullSafe(recomputed_stay) | recomputed_stay.isNull(),
        "cost_per_day_mismatch": F.coalesce(F.abs(cpd - expected_cpd) > F.lit(COST_TOLERANCE), F.lit(True)),
        "invalid_age_group": ~F.coalesce(F.col("age_group").isin(adm.AGE_LABELS), F.lit(False)),
        "invalid_readmission_type": F.col("readmission").isNull(),
        "stay_out_of_bounds": (stay < 0) | (stay > MAX_STAY_DAYS),
        "negative_cost_per_day": cpd < 0,
        "negative_cost": cost < 0,
    }
    # Counted per stay first, so that one pass over the rows also finds repeated stays.
    stays = processed.groupBy("source_file", "patient_id", "admission_date", "discharge_date").agg(
        F.count(F.lit(1)).alias("_n"), *[_n(cond).alias(name) for name, cond in faults.items()]
    )
    return stays.groupBy("source_file").agg(
        F.sum("_n").alias("checked_rows"),
        *[F.sum(name).alias(name) for name in faults],
        F.sum(F.col("_n") - 1).alias("remaining_duplicates"),
    )


def audit(
    validation: DataFrame, dedup: DataFrame, processed: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Every audit counter per delivery, deliveries without rows included, and ``passed``.

    ``counts`` are the ``audit_counts`` of ``processed``, if they are known already.
    """
    zero = F.lit(0).cast("long")
    columns_ok = F.lit(all(c in processed.columns for c in REQUIRED_OUTPUT))
    counts = audit_counts(processed) if counts is None else counts
    joined = validation.join(dedup, "source_file").join(counts, "source_file", "left")

    def z(name: str) -> Column:
        return F.coalesce(F.col(name), zero)

    out = joined.select(
        "source_file",
        z("checked_rows").alias("checked_rows"),
        columns_ok.alias("columns_ok"),
        z("null_critical").alias("null_critical"),
        (F.col("valid_rows") - F.col("duplicates_removed")).alias("row_count_expected"),
        z("checked_rows").alias("row_count_actual"),
        z("stay_mismatch").alias("stay_mismatch"),
        z("cost_per_day_mismatch").alias("cost_per_day_mismatch"),
        z("invalid_age_group").alias("invalid_age_group"),
        z("invalid_readmission_type").alias("invalid_readmission_type"),
        z("stay_out_of_bounds").alias("stay_out_of_bounds"),
        z("negative_cost_per_day").alias("negative_cost_per_day"),
        z("negative_cost").alias("negative_cost"),
        z("remaining_duplicates").alias("remaining_duplicates"),
    )
    passed = (
        (F.col("checked_rows") > 0)
        & F.col("columns_ok")
        & (F.col("row_count_expected") == F.col("row_count_actual"))
    )
    for c in AUDIT_COUNTERS:
        if c not in ("checked_rows", "row_count_expected", "row_count_actual"):
            passed = passed & (F.col(c) == 0)
    return out.withColumn("passed", passed)


def failure_reason() -> Column:
    """The first audit counter that fails a delivery, NULL when it passes."""
    exact = ("checked_rows", "row_count_expected", "row_count_actual")
    reason = F.when(F.col("checked_rows") == 0, F.lit("checked_rows"))
    for c in AUDIT_COUNTERS:
        if c == "row_count_actual":
            reason = reason.when(F.col("row_count_expected") != F.col(c), F.lit(c))
        elif c not in exact:
            reason = reason.when(F.col(c) > 0, F.lit(c))
    return reason


def summary(validation: DataFrame, dedup: DataFrame, audited: DataFrame) -> DataFrame:
    """Nineteen counters per delivery, as written beside its outputs."""
    j = validation.join(dedup, "source_file").join(audited, "source_file")
    return j.select(
        "source_file",
        "total_rows",
        "valid_rows",
        "invalid_rows",
        "duplicates_removed",
        "processed_rows",
        *[F.col(c).alias(f"backup_{c}") for c in AUDIT_COUNTERS],
        F.when(F.col("passed"), F.col("processed_rows"))
        .otherwise(F.lit(0).cast("long"))
        .alias("output_rows"),
        F.col("invalid_rows").alias("invalid_rows_written"),
    )


class DeliveryFrames:
    """Every frame of one run of the delivery job.

    Only the flagged and processed rows are wired up front; the per-delivery
    tables are built on first use, so a query that needs one frame does not pay
    for planning the others.
    """

    def __init__(self, keep: list[str], flagged: DataFrame, processed: DataFrame,
                 validation: DataFrame | None = None) -> None:
        self.keep = keep
        self.flagged = flagged
        self.processed = processed
        self._validation = validation

    @cached_property
    def validation(self) -> DataFrame:
        return self._validation if self._validation is not None else validation_counts(self.flagged)

    @cached_property
    def dedup(self) -> DataFrame:
        return dedup_counts(self.validation, kept_counts(self.processed))

    @cached_property
    def audit(self) -> DataFrame:
        return audit(self.validation, self.dedup, self.processed)

    @cached_property
    def summary(self) -> DataFrame:
        return summary(self.validation, self.dedup, self.audit)

    @property
    def published(self) -> DataFrame:
        passing = self.audit.where(F.col("passed")).select("source_file")
        joined = self.processed.join(passing, "source_file", "left_semi")
        return joined.select(*self.processed.columns)

    def counted(self) -> "DeliveryFrames":
        """The same frames with only their per-delivery counts checkpointed.

        For callers that want counters, not rows: the input is read once for each of the
        two counts, and no row is copied.
        """
        with ThreadPoolExecutor(max_workers=2) as pool:
            v = pool.submit(self.validation.checkpoint, True)
            c = pool.submit(audit_counts(self.processed).checkpoint, True)
            validation, counts = v.result(), c.result()
        done = DeliveryFrames(self.keep, self.flagged, self.processed, validation)
        kept = counts.select("source_file", F.col("checked_rows").alias("_kept"))
        done.__dict__["dedup"] = dedup_counts(validation, kept)
        done.__dict__["audit"] = audit(validation, done.dedup, self.processed, counts)
        return done

    def materialized(self) -> "DeliveryFrames":
        """The same frames with the processed rows and per-delivery counts checkpointed.

        Every audit counter reads the processed rows; checkpointing them (and the
        small per-delivery tables) to the shared folder means the input is read and
        deduplicated once, not once per counter, and a lost executor recomputes
        nothing upstream of the checkpoint. The two independent checkpoints run as
        concurrent jobs.
        """
        with ThreadPoolExecutor(max_workers=2) as pool:
            p = pool.submit(self.processed.checkpoint, True)
            v = pool.submit(self.validation.checkpoint, True)
            processed, validation = p.result(), v.result()
        done = DeliveryFrames(self.keep, self.flagged, processed, validation)
        done.__dict__["audit"] = done.audit.checkpoint(eager=True)
        return done

    @property
    def quarantine(self) -> DataFrame:
        cols = self.keep + adm.REQUIRED_COLUMNS
        return self.flagged.where(~F.col("valid")).select(*cols)


def build(
    landed: DataFrame,
    keep: list[str],
    order: list[str],
    record_ok: str | None = None,
) -> DeliveryFrames:
    """Wire the job. ``keep`` columns (ids, ``source_file``, line number) pass through;
    ``order`` gives file order within a delivery for deduplication."""
    if "source_file" not in keep:
        raise ValueError("keep must include source_file")
    flagged = flag(landed, keep, record_ok)
    valid = flagged.where(F.col("valid")).select(*keep, *adm.REQUIRED_COLUMNS)
    processed = enrich(survivors(valid, order), keep)
    return DeliveryFrames(keep, flagged, processed)
