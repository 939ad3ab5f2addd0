"""Named admission queries over a folder of tables: each is ``fn(spark, data_dir, ...)``.

They read ``admission_rows`` (one row per delivered CSV line, cells as text) and
share the delivery job of ``quarry.operators.deliveries``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import admissions as adm
from quarry.operators import deliveries as job
from quarry.plans import admissions as runner
from quarry.sinks import deliveries as out
from quarry.sources.tables import read_table
from quarry.workspace import fresh_dir, job_dir, work_root

ROWS = "admission_rows"
KEEP = ["row_id", "source_file", "line_no"]
ORDER = ["line_no", "row_id"]


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ROWS)


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return adm.clean(_rows(spark, data_dir), KEEP)


def delivery_frames(spark: SparkSession, data_dir: str) -> job.DeliveryFrames:
    return job.build(_rows(spark, data_dir), KEEP, ORDER)


def clean_admission_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, trimmed and normalised values of every raw line; validity not judged."""
    return _cleaned(spark, data_dir)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and cost parsed as numbers; failures are NULL."""
    return _rows(spark, data_dir).select(
        "row_id", *[adm.parsed_number(F.col(c)).alias(c) for c in adm.NUMERIC_COLUMNS]
    )


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission and discharge parsed as timestamps; failures are NULL."""
    return _rows(spark, data_dir).select(
        "row_id", *[adm.parsed_date(F.col(c)).alias(c) for c in adm.DATE_COLUMNS]
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text fields trimmed; gender upper-cased (unmapped); readmission lower-cased."""
    from quarry.functions.text import clean_text

    df = _rows(spark, data_dir)
    cols = []
    for c in adm.CLEAN_TEXT_COLUMNS:
        if c == "gender":
            cols.append(adm.normalized_gender(F.col(c)).alias(c))
        elif c == "readmission":
            cols.append(adm.normalized_readmission(F.col(c)).alias(c))
        else:
            cols.append(clean_text(F.col(c)).alias(c))
    return df.select("row_id", *cols)


def map_gender_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised gender with MALE and FEMALE mapped to M and F."""
    return _rows(spark, data_dir).select("row_id", adm.mapped_gender(F.col("gender")).alias("gender"))


def parse_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised readmission text as a boolean; NULL stays NULL."""
    text = adm.normalized_readmission(F.col("readmission"))
    return _rows(spark, data_dir).select("row_id", adm.readmission_flag(text).alias("readmission"))


def format_admission_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed admission and discharge dates as YYYY-MM-DD text."""
    return _rows(spark, data_dir).select(
        "row_id",
        *[adm.date_text(adm.parsed_date(F.col(c))).alias(c) for c in adm.DATE_COLUMNS],
    )


def escape_csv_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text columns with spreadsheet formulas defused by an apostrophe."""
    from quarry.functions.text import escape_formula

    c = _cleaned(spark, data_dir)
    return c.select("row_id", *[escape_formula(F.col(x)).alias(x) for x in adm.CLEAN_TEXT_COLUMNS])


def _rules(spark: SparkSession, data_dir: str, names: list[str]) -> DataFrame:
    r = adm.rule_columns()
    return _cleaned(spark, data_dir).select("row_id", *[r[n].alias(n) for n in names])


def rule_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender is M or F and readmission is true or false."""
    return _rules(spark, data_dir, ["gender_ok", "readmission_ok"])


def rule_id_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient and doctor ids match their fixed patterns."""
    return _rules(spark, data_dir, ["patient_ok", "doctor_ok"])


def rule_numeric_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age within 0 to 120 and cost not negative."""
    return _rules(spark, data_dir, ["age_ok", "cost_ok"])


def rule_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both dates parse and discharge is not before admission."""
    return _rules(spark, data_dir, ["dates_ok"])


def rule_required_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, diagnosis, ward and insurance are present and not blank."""
    return _rules(spark, data_dir, ["text_ok"])


def split_valid_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row judged valid or invalid; the two sets partition the input."""
    return delivery_frames(spark, data_dir).flagged.select("row_id", "source_file", "valid")


def validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, valid and invalid rows per delivery."""
    return delivery_frames(spark, data_dir).validation


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each rule, per delivery; a row breaking several counts under each."""
    c = _cleaned(spark, data_dir)
    rules = adm.rule_by_name()
    wide = c.groupBy("source_file").agg(
        *[F.count_if(~ok).cast("long").alias(f"fail__{name}") for name, ok in rules.items()]
    )
    entries = F.array(
        *[F.struct(F.lit(n).alias("rule"), F.col(f"fail__{n}").alias("failed_rows")) for n in rules]
    )
    return wide.select("source_file", F.inline(entries))


def quarantine_with_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid rows with raw and cleaned age and cost and the rules they break."""
    raw = _rows(spark, data_dir)
    cols = adm.cleaned_columns()
    c = raw.select(
        *KEEP,
        F.col("age").alias("raw_age"),
        F.col("cost_eur").alias("raw_cost_eur"),
        *[cols[x].alias(x) for x in adm.REQUIRED_COLUMNS],
    )
    return (
        c.where(~adm.validity())
        .select(*KEEP, "raw_age", "raw_cost_eur", "age", "cost_eur", adm.failed_rules().alias("failed_rules"))
    )


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_frames(spark, data_dir).flagged.where(F.col("valid"))


def length_of_stay_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete 24-hour periods of each valid admission."""
    return _valid(spark, data_dir).select(
        "row_id",
        adm.length_of_stay(F.col("admission_date"), F.col("discharge_date")).alias("length_of_stay_days"),
    )


def age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age band of each valid admission."""
    return _valid(spark, data_dir).select("row_id", adm.age_group(F.col("age")).alias("age_group"))


def cost_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per day of each valid admission, rounded to cents."""
    stay = adm.length_of_stay(F.col("admission_date"), F.col("discharge_date"))
    return _valid(spark, data_dir).select(
        "row_id", adm.cost_per_day(F.col("cost_eur"), stay).alias("cost_per_day")
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First valid row in file order per delivery, patient and stay."""
    valid = _valid(spark, data_dir).select(*KEEP, *adm.REQUIRED_COLUMNS)
    return job.survivors(valid, ORDER).select("row_id", "source_file", "line_no")


def dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicates removed and rows kept per delivery."""
    return delivery_frames(spark, data_dir).dedup


def admissions_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched, deduplicated rows of every delivery, before the audit."""
    return delivery_frames(spark, data_dir).processed


def _counted(spark: SparkSession, data_dir: str) -> job.DeliveryFrames:
    work_root(spark)
    return delivery_frames(spark, data_dir).counted()


def _audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _counted(spark, data_dir).audit


def audit_output_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed rows per delivery and whether the derived columns exist."""
    return _audit(spark, data_dir).select(
        "source_file", "checked_rows", (F.col("checked_rows") > 0).alias("has_rows"), "columns_ok"
    )


def audit_critical_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed rows with a missing critical value, per delivery."""
    return _audit(spark, data_dir).select("source_file", "null_critical")


def audit_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected against actual processed rows per delivery."""
    return _audit(spark, data_dir).select(
        "source_file",
        "row_count_expected",
        "row_count_actual",
        (F.col("row_count_expected") == F.col("row_count_actual")).alias("matches"),
    )


def audit_stay_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays that differ from the day difference of the published date text."""
    return _audit(spark, data_dir).select("source_file", "stay_mismatch")


def audit_cost_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Costs per day off by more than a cent from their recomputation."""
    return _audit(spark, data_dir).select("source_file", "cost_per_day_mismatch")


def audit_label_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age groups and readmission flags outside their domains."""
    return _audit(spark, data_dir).select("source_file", "invalid_age_group", "invalid_readmission_type")


def audit_domain_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays outside 0 to 365 days and negative costs."""
    return _audit(spark, data_dir).select(
        "source_file", "stay_out_of_bounds", "negative_cost_per_day", "negative_cost"
    )


def audit_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed rows that still repeat a patient and stay by date text."""
    return _audit(spark, data_dir).select("source_file", "remaining_duplicates")


def admissions_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every audit counter per delivery and whether it passes."""
    return _audit(spark, data_dir)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nineteen run counters per delivery."""
    return _counted(spark, data_dir).summary


def delivery_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery date: deliveries, lines, valid and duplicate counts, audit outcomes.

    The date is the YYYYMMDD part of the delivery file name; it watches the feed's
    quality over time from the per-delivery summaries.
    """
    f = _counted(spark, data_dir)
    per = f.summary.join(f.audit.select("source_file", "passed"), "source_file")
    day = F.to_date(F.regexp_extract(F.col("source_file"), r"_([0-9]{8})_", 1), "yyyyMMdd")
    zero = F.lit(0).cast("long")
    return per.groupBy(day.alias("delivery_date")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("total_rows").cast("long").alias("total_rows"),
        F.sum("valid_rows").cast("long").alias("valid_rows"),
        F.sum("duplicates_removed").cast("long").alias("duplicates_removed"),
        F.coalesce(F.sum("output_rows"), zero).cast("long").alias("published_rows"),
        F.count_if(F.col("passed")).cast("long").alias("passed_deliveries"),
    )


def admissions_delivery_run(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Run the delivery job with all its outputs; return the published clean rows."""
    outputs = runner.DeliveryOutputs(output_root or job_dir(spark, "admissions", "rows"))
    return runner.run(spark, delivery_frames(spark, data_dir), outputs)


def write_clean_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job into a fresh folder; count clean and invalid rows read back per delivery."""
    frames = delivery_frames(spark, data_dir)
    outputs = runner.DeliveryOutputs(fresh_dir(spark, "admissions", "rows"))
    runner.run(spark, frames, outputs)
    names = frames.validation.select(
        "source_file", out.delivery_name(F.col("source_file")).alias(out.DELIVERY_COLUMN)
    )
    live = out.live(spark, outputs.ledger)
    clean = out.read_csv(spark, outputs.clean, frames.processed.columns, live).groupBy(out.DELIVERY_COLUMN).agg(
        F.count(F.lit(1)).alias("clean_rows")
    )
    invalid = out.read_csv(spark, outputs.invalid, frames.quarantine.columns, live).groupBy(out.DELIVERY_COLUMN).agg(
        F.count(F.lit(1)).alias("invalid_rows")
    )
    zero = F.lit(0).cast("long")
    return (
        names.join(clean, out.DELIVERY_COLUMN, "left")
        .join(invalid, out.DELIVERY_COLUMN, "left")
        .select(
            "source_file",
            F.coalesce(F.col("clean_rows"), zero).alias("clean_rows"),
            F.coalesce(F.col("invalid_rows"), zero).alias("invalid_rows"),
        )
    )


def write_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job into a fresh folder; read each JSON summary back."""
    frames = delivery_frames(spark, data_dir)
    outputs = runner.DeliveryOutputs(fresh_dir(spark, "admissions", "rows"))
    runner.run(spark, frames, outputs)
    names = frames.validation.select(
        "source_file", out.delivery_name(F.col("source_file")).alias(out.DELIVERY_COLUMN)
    )
    text = out.read_summary_text(spark, outputs.summary, out.live(spark, outputs.ledger))
    parsed = text.select(
        out.DELIVERY_COLUMN,
        F.size(F.json_object_keys("value")).cast("int").alias("counters"),
        F.get_json_object("value", "$.output_rows").cast("long").alias("output_rows"),
        F.get_json_object("value", "$.invalid_rows_written").cast("long").alias("invalid_rows_written"),
    )
    return names.join(parsed, out.DELIVERY_COLUMN).select(
        "source_file", "counters", "output_rows", "invalid_rows_written"
    )


# ---- reference SQL (DuckDB) -------------------------------------------------------
# Each statement states what the query of the same name returns, over a view
# ``admission_rows``. Tests run them in DuckDB and compare the results with Spark's.

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in __import__(
    "quarry.functions.text", fromlist=["NULL_TOKENS"]).NULL_TOKENS)
# Python's str.strip() white space, as an RE2 character class.
_WS = (
    r"[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


def _tok(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num(c: str) -> str:
    s = _strip(_tok(c))
    return (
        f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN CAST({s} AS DOUBLE) END)"
    )


def _ts(c: str) -> str:
    s = _strip(_tok(c))
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
        f"THEN TRY_CAST(replace({s}, 'T', ' ') AS TIMESTAMP) END)"
    )


_GENDER = f"upper({_strip(_tok('gender'))})"

CLEAN_ADMISSION_CELLS_SQL = f"""
SELECT row_id, source_file, line_no,
       {_strip(_tok('patient_id'))} AS patient_id,
       {_strip(_tok('name'))} AS name,
       {_num('age')} AS age,
       CASE {_GENDER} WHEN 'MALE' THEN 'M' WHEN 'FEMALE' THEN 'F' ELSE {_GENDER} END AS gender,
       {_ts('admission_date')} AS admission_date,
       {_ts('discharge_date')} AS discharge_date,
       {_strip(_tok('diagnosis'))} AS diagnosis,
       {_strip(_tok('ward'))} AS ward,
       {_strip(_tok('doctor_id'))} AS doctor_id,
       {_num('cost_eur')} AS cost_eur,
       {_strip(_tok('insurance'))} AS insurance,
       lower({_strip(_tok('readmission'))}) AS readmission
FROM admission_rows"""

_RULES = {
    "gender_ok": "coalesce(gender IN ('M', 'F'), false)",
    "readmission_ok": "coalesce(readmission IN ('true', 'false'), false)",
    "patient_ok": "coalesce(regexp_full_match(patient_id, 'P[0-9]{4}'), false)",
    "doctor_ok": "coalesce(regexp_full_match(doctor_id, 'DR[0-9]{3}'), false)",
    "age_ok": "coalesce(age BETWEEN 0 AND 120, false)",
    "cost_ok": "coalesce(cost_eur >= 0, false)",
    "dates_ok": "coalesce(admission_date IS NOT NULL AND discharge_date IS NOT NULL "
                "AND discharge_date >= admission_date, false)",
    "text_ok": "coalesce(" + " AND ".join(
        f"{c} IS NOT NULL AND {c} <> ''" for c in ("name", "diagnosis", "ward", "insurance")
    ) + ", false)",
}
_VALID = " AND ".join(_RULES.values())
FLAGGED_SQL = (
    "SELECT *, " + ", ".join(f"{v} AS {k}" for k, v in _RULES.items())
    + f", {_VALID} AS valid FROM ({CLEAN_ADMISSION_CELLS_SQL})"
)

COERCE_NUMERIC_SQL = f"SELECT row_id, {_num('age')} AS age, {_num('cost_eur')} AS cost_eur FROM admission_rows"
COERCE_TIMESTAMP_SQL = (
    f"SELECT row_id, {_ts('admission_date')} AS admission_date, "
    f"{_ts('discharge_date')} AS discharge_date FROM admission_rows"
)
NORMALIZE_TEXT_SQL = (
    f"SELECT row_id, {_strip(_tok('patient_id'))} AS patient_id, {_strip(_tok('name'))} AS name, "
    f"{_GENDER} AS gender, {_strip(_tok('diagnosis'))} AS diagnosis, {_strip(_tok('ward'))} AS ward, "
    f"{_strip(_tok('doctor_id'))} AS doctor_id, {_strip(_tok('insurance'))} AS insurance, "
    f"lower({_strip(_tok('readmission'))}) AS readmission FROM admission_rows"
)
MAP_GENDER_VALUES_SQL = (
    f"SELECT row_id, CASE {_GENDER} WHEN 'MALE' THEN 'M' WHEN 'FEMALE' THEN 'F' ELSE {_GENDER} END"
    " AS gender FROM admission_rows"
)
PARSE_READMISSION_SQL = (
    f"SELECT row_id, lower({_strip(_tok('readmission'))}) = 'true' AS readmission FROM admission_rows"
)
FORMAT_ADMISSION_DATES_SQL = (
    f"SELECT row_id, strftime({_ts('admission_date')}, '%Y-%m-%d') AS admission_date, "
    f"strftime({_ts('discharge_date')}, '%Y-%m-%d') AS discharge_date FROM admission_rows"
)
RULE_ALLOWED_VALUES_SQL = f"SELECT row_id, gender_ok, readmission_ok FROM ({FLAGGED_SQL})"
RULE_ID_PATTERNS_SQL = f"SELECT row_id, patient_ok, doctor_ok FROM ({FLAGGED_SQL})"
RULE_NUMERIC_BOUNDS_SQL = f"SELECT row_id, age_ok, cost_ok FROM ({FLAGGED_SQL})"
RULE_DATE_ORDER_SQL = f"SELECT row_id, dates_ok FROM ({FLAGGED_SQL})"
RULE_REQUIRED_TEXT_SQL = f"SELECT row_id, text_ok FROM ({FLAGGED_SQL})"
SPLIT_VALID_INVALID_SQL = f"SELECT row_id, source_file, valid FROM ({FLAGGED_SQL})"
VALIDATION_COUNTS_SQL = (
    "SELECT source_file, CAST(count(*) AS BIGINT) AS total_rows, "
    "CAST(count_if(valid) AS BIGINT) AS valid_rows, CAST(count_if(NOT valid) AS BIGINT) AS invalid_rows "
    f"FROM ({FLAGGED_SQL}) GROUP BY source_file"
)

_STAY = (
    "CAST(floor(CAST(date_diff('microsecond', admission_date, discharge_date) AS DOUBLE)"
    " / 86400000000.0) AS BIGINT)"
)
_AGE_GROUP = (
    "CASE WHEN age >= 0 AND age <= 18 THEN 'child' WHEN age > 18 AND age <= 35 THEN 'young_adult' "
    "WHEN age > 35 AND age <= 50 THEN 'adult' WHEN age > 50 AND age <= 65 THEN 'middle_age' "
    "WHEN age > 65 AND age <= 120 THEN 'senior' END"
)


def _cpd(cost: str, stay: str) -> str:
    return (
        f"round_even({cost} / CAST(CASE WHEN {stay} = 0 THEN 1 ELSE {stay} END AS DOUBLE) * 100, 0)"
        " / 100"
    )


LENGTH_OF_STAY_DAYS_SQL = f"SELECT row_id, {_STAY} AS length_of_stay_days FROM ({FLAGGED_SQL}) WHERE valid"
AGE_GROUP_SQL = f"SELECT row_id, {_AGE_GROUP} AS age_group FROM ({FLAGGED_SQL}) WHERE valid"
COST_PER_DAY_SQL = (
    f"SELECT row_id, {_cpd('cost_eur', _STAY)} AS cost_per_day FROM ({FLAGGED_SQL}) WHERE valid"
)
_RANKED = (
    f"SELECT *, row_number() OVER (PARTITION BY source_file, patient_id, admission_date, "
    f"discharge_date ORDER BY line_no, row_id) AS rk FROM ({FLAGGED_SQL}) WHERE valid"
)
DEDUP_KEEP_FIRST_SQL = f"SELECT row_id, source_file, line_no FROM ({_RANKED}) WHERE rk = 1"
ADMISSIONS_PROCESSED_SQL = f"""
SELECT row_id, source_file, line_no, patient_id, name, age, gender,
       strftime(admission_date, '%Y-%m-%d') AS admission_date,
       strftime(discharge_date, '%Y-%m-%d') AS discharge_date,
       diagnosis, ward, doctor_id, cost_eur, insurance, readmission = 'true' AS readmission,
       {_STAY} AS length_of_stay_days, {_AGE_GROUP} AS age_group,
       {_cpd('cost_eur', _STAY)} AS cost_per_day
FROM ({_RANKED}) WHERE rk = 1"""
DEDUP_COUNTS_SQL = f"""
SELECT v.source_file, v.valid_rows - coalesce(p.n, 0) AS duplicates_removed,
       CAST(coalesce(p.n, 0) AS BIGINT) AS processed_rows
FROM ({VALIDATION_COUNTS_SQL}) v
LEFT JOIN (SELECT source_file, count(*) AS n FROM ({ADMISSIONS_PROCESSED_SQL}) GROUP BY 1) p
USING (source_file)"""

_RECOMPUTED = "date_diff('day', TRY_CAST(admission_date AS DATE), TRY_CAST(discharge_date AS DATE))"
_EXPECTED_CPD = (
    "CASE WHEN length_of_stay_days IS NULL THEN NULL ELSE round_even(cost_eur / "
    "CAST(greatest(length_of_stay_days, 1) AS DOUBLE) * 100, 0) / 100 END"
)
_AUDIT_ROWS = f"""
SELECT source_file, count(*) AS checked_rows,
  count_if(patient_id IS NULL OR admission_date IS NULL OR discharge_date IS NULL OR cost_eur IS NULL
           OR length_of_stay_days IS NULL OR age_group IS NULL OR cost_per_day IS NULL) AS null_critical,
  count_if({_RECOMPUTED} IS NULL OR length_of_stay_days IS DISTINCT FROM {_RECOMPUTED}) AS stay_mismatch,
  count_if(coalesce(abs(cost_per_day - ({_EXPECTED_CPD})) > 0.01, true)) AS cost_per_day_mismatch,
  count_if(NOT coalesce(age_group IN ('child', 'young_adult', 'adult', 'middle_age', 'senior'), false))
    AS invalid_age_group,
  count_if(readmission IS NULL) AS invalid_readmission_type,
  count_if(length_of_stay_days < 0 OR length_of_stay_days > 365) AS stay_out_of_bounds,
  count_if(cost_per_day < 0) AS negative_cost_per_day,
  count_if(cost_eur < 0) AS negative_cost
FROM ({ADMISSIONS_PROCESSED_SQL}) GROUP BY source_file"""
_REPEATS = f"""
SELECT source_file, sum(n - 1) AS remaining_duplicates FROM (
  SELECT source_file, patient_id, admission_date, discharge_date, count(*) AS n
  FROM ({ADMISSIONS_PROCESSED_SQL}) GROUP BY ALL) GROUP BY source_file"""
ADMISSIONS_AUDIT_SQL = f"""
SELECT source_file, checked_rows, columns_ok, null_critical, row_count_expected, row_count_actual,
       stay_mismatch, cost_per_day_mismatch, invalid_age_group, invalid_readmission_type,
       stay_out_of_bounds, negative_cost_per_day, negative_cost, remaining_duplicates,
       checked_rows > 0 AND columns_ok AND row_count_expected = row_count_actual
       AND null_critical = 0 AND stay_mismatch = 0 AND cost_per_day_mismatch = 0
       AND invalid_age_group = 0 AND invalid_readmission_type = 0 AND stay_out_of_bounds = 0
       AND negative_cost_per_day = 0 AND negative_cost = 0 AND remaining_duplicates = 0 AS passed
FROM (
  SELECT v.source_file,
         CAST(coalesce(a.checked_rows, 0) AS BIGINT) AS checked_rows,
         true AS columns_ok,
         CAST(coalesce(a.null_critical, 0) AS BIGINT) AS null_critical,
         CAST(v.valid_rows - d.duplicates_removed AS BIGINT) AS row_count_expected,
         CAST(coalesce(a.checked_rows, 0) AS BIGINT) AS row_count_actual,
         CAST(coalesce(a.stay_mismatch, 0) AS BIGINT) AS stay_mismatch,
         CAST(coalesce(a.cost_per_day_mismatch, 0) AS BIGINT) AS cost_per_day_mismatch,
         CAST(coalesce(a.invalid_age_group, 0) AS BIGINT) AS invalid_age_group,
         CAST(coalesce(a.invalid_readmission_type, 0) AS BIGINT) AS invalid_readmission_type,
         CAST(coalesce(a.stay_out_of_bounds, 0) AS BIGINT) AS stay_out_of_bounds,
         CAST(coalesce(a.negative_cost_per_day, 0) AS BIGINT) AS negative_cost_per_day,
         CAST(coalesce(a.negative_cost, 0) AS BIGINT) AS negative_cost,
         CAST(coalesce(r.remaining_duplicates, 0) AS BIGINT) AS remaining_duplicates
  FROM ({VALIDATION_COUNTS_SQL}) v
  JOIN ({DEDUP_COUNTS_SQL}) d USING (source_file)
  LEFT JOIN ({_AUDIT_ROWS}) a USING (source_file)
  LEFT JOIN ({_REPEATS}) r USING (source_file))"""
AUDIT_OUTPUT_SHAPE_SQL = (
    f"SELECT source_file, checked_rows, checked_rows > 0 AS has_rows, columns_ok FROM ({ADMISSIONS_AUDIT_SQL})"
)
AUDIT_CRITICAL_NULLS_SQL = f"SELECT source_file, null_critical FROM ({ADMISSIONS_AUDIT_SQL})"
AUDIT_ROW_RECONCILIATION_SQL = (
    "SELECT source_file, row_count_expected, row_count_actual, "
    f"row_count_expected = row_count_actual AS matches FROM ({ADMISSIONS_AUDIT_SQL})"
)
AUDIT_STAY_RECOMPUTE_SQL = f"SELECT source_file, stay_mismatch FROM ({ADMISSIONS_AUDIT_SQL})"
AUDIT_COST_RECOMPUTE_SQL = f"SELECT source_file, cost_per_day_mismatch FROM ({ADMISSIONS_AUDIT_SQL})"
AUDIT_LABEL_DOMAINS_SQL = (
    f"SELECT source_file, invalid_age_group, invalid_readmission_type FROM ({ADMISSIONS_AUDIT_SQL})"
)
AUDIT_DOMAIN_BOUNDS_SQL = (
    "SELECT source_file, stay_out_of_bounds, negative_cost_per_day, negative_cost "
    f"FROM ({ADMISSIONS_AUDIT_SQL})"
)
AUDIT_KEY_UNIQUENESS_SQL = f"SELECT source_file, remaining_duplicates FROM ({ADMISSIONS_AUDIT_SQL})"
RUN_SUMMARY_SQL = f"""
SELECT v.source_file, v.total_rows, v.valid_rows, v.invalid_rows, d.duplicates_removed, d.processed_rows,
       a.checked_rows AS backup_checked_rows, a.null_critical AS backup_null_critical,
       a.row_count_expected AS backup_row_count_expected, a.row_count_actual AS backup_row_count_actual,
       a.stay_mismatch AS backup_stay_mismatch, a.cost_per_day_mismatch AS backup_cost_per_day_mismatch,
       a.invalid_age_group AS backup_invalid_age_group,
       a.invalid_readmission_type AS backup_invalid_readmission_type,
       a.stay_out_of_bounds AS backup_stay_out_of_bounds,
       a.negative_cost_per_day AS backup_negative_cost_per_day, a.negative_cost AS backup_negative_cost,
       a.remaining_duplicates AS backup_remaining_duplicates,
       CAST(CASE WHEN a.passed THEN d.processed_rows ELSE 0 END AS BIGINT) AS output_rows,
       v.invalid_rows AS invalid_rows_written
FROM ({VALIDATION_COUNTS_SQL}) v JOIN ({DEDUP_COUNTS_SQL}) d USING (source_file)
JOIN ({ADMISSIONS_AUDIT_SQL}) a USING (source_file)"""
ADMISSIONS_DELIVERY_RUN_SQL = (
    f"SELECT * FROM ({ADMISSIONS_PROCESSED_SQL}) WHERE source_file IN "
    f"(SELECT source_file FROM ({ADMISSIONS_AUDIT_SQL}) WHERE passed)"
)
_RULE_NAMES = [
    ("patient_id", "patient_ok"), ("name", None), ("age", "age_ok"), ("gender", "gender_ok"),
    ("dates", "dates_ok"), ("diagnosis", None), ("ward", None), ("doctor_id", "doctor_ok"),
    ("cost_eur", "cost_ok"), ("insurance", None), ("readmission", "readmission_ok"),
]


def _rule_pass(name: str, flag: str | None) -> str:
    return flag if flag else f"coalesce({name} IS NOT NULL AND {name} <> '', false)"


RULE_FAILURE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT source_file, '{n}' AS rule, CAST(count_if(NOT {_rule_pass(n, f)}) AS BIGINT) AS failed_rows "
    f"FROM ({FLAGGED_SQL}) GROUP BY source_file"
    for n, f in _RULE_NAMES
)
QUARANTINE_WITH_REASONS_SQL = (
    "SELECT f.row_id, f.source_file, f.line_no, r.raw_age, r.raw_cost_eur, "
    "f.age, f.cost_eur, list_filter(["
    + ", ".join(f"CASE WHEN NOT {_rule_pass(n, fl)} THEN '{n}' END" for n, fl in _RULE_NAMES)
    + f"], lambda x: x IS NOT NULL) AS failed_rules FROM ({FLAGGED_SQL}) f "
    "JOIN (SELECT row_id, age AS raw_age, cost_eur AS raw_cost_eur FROM admission_rows) r "
    "USING (row_id) WHERE NOT f.valid"
)

DELIVERY_QUALITY_TREND_SQL = f"""
SELECT TRY_CAST(strptime(regexp_extract(s.source_file, '_([0-9]{{8}})_', 1), '%Y%m%d') AS DATE) AS delivery_date,
       CAST(count(*) AS BIGINT) AS deliveries, CAST(sum(total_rows) AS BIGINT) AS total_rows,
       CAST(sum(valid_rows) AS BIGINT) AS valid_rows,
       CAST(sum(duplicates_removed) AS BIGINT) AS duplicates_removed,
       CAST(sum(output_rows) AS BIGINT) AS published_rows,
       CAST(count_if(a.passed) AS BIGINT) AS passed_deliveries
FROM ({RUN_SUMMARY_SQL}) s JOIN ({ADMISSIONS_AUDIT_SQL}) a USING (source_file)
GROUP BY 1"""

REFERENCE_SQL = {
    "delivery_quality_trend": DELIVERY_QUALITY_TREND_SQL,
    "clean_admission_cells": CLEAN_ADMISSION_CELLS_SQL,
    "coerce_numeric": COERCE_NUMERIC_SQL,
    "coerce_timestamp": COERCE_TIMESTAMP_SQL,
    "normalize_text": NORMALIZE_TEXT_SQL,
    "map_gender_values": MAP_GENDER_VALUES_SQL,
    "parse_readmission": PARSE_READMISSION_SQL,
    "format_admission_dates": FORMAT_ADMISSION_DATES_SQL,
    "rule_allowed_values": RULE_ALLOWED_VALUES_SQL,
    "rule_id_patterns": RULE_ID_PATTERNS_SQL,
    "rule_numeric_bounds": RULE_NUMERIC_BOUNDS_SQL,
    "rule_date_order": RULE_DATE_ORDER_SQL,
    "rule_required_text": RULE_REQUIRED_TEXT_SQL,
    "split_valid_invalid": SPLIT_VALID_INVALID_SQL,
    "validation_counts": VALIDATION_COUNTS_SQL,
    "rule_failure_counts": RULE_FAILURE_COUNTS_SQL,
    "quarantine_with_reasons": QUARANTINE_WITH_REASONS_SQL,
    "length_of_stay_days": LENGTH_OF_STAY_DAYS_SQL,
    "age_group": AGE_GROUP_SQL,
    "cost_per_day": COST_PER_DAY_SQL,
    "dedup_keep_first": DEDUP_KEEP_FIRST_SQL,
    "dedup_counts": DEDUP_COUNTS_SQL,
    "admissions_processed": ADMISSIONS_PROCESSED_SQL,
    "audit_output_shape": AUDIT_OUTPUT_SHAPE_SQL,
    "audit_critical_nulls": AUDIT_CRITICAL_NULLS_SQL,
    "audit_row_reconciliation": AUDIT_ROW_RECONCILIATION_SQL,
    "audit_stay_recompute": AUDIT_STAY_RECOMPUTE_SQL,
    "audit_cost_recompute": AUDIT_COST_RECOMPUTE_SQL,
    "audit_label_domains": AUDIT_LABEL_DOMAINS_SQL,
    "audit_domain_bounds": AUDIT_DOMAIN_BOUNDS_SQL,
    "audit_key_uniqueness": AUDIT_KEY_UNIQUENESS_SQL,
    "admissions_audit": ADMISSIONS_AUDIT_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "admissions_delivery_run": ADMISSIONS_DELIVERY_RUN_SQL,
}
