"""Admission rows: cleaning, row rules, the valid/invalid split and derived columns.

Everything here is a projection or a filter, evaluated per row inside whole-stage
code generation; nothing shuffles. Rows of one delivery share a ``source_file``
value, which later grouping steps use as part of every key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.buckets import bucketize
from quarry.functions.memo import per_application
from quarry.functions.parse import DATE_OR_DATETIME_PATTERN, micros_between, text_to_double, text_to_timestamp
from quarry.functions.text import clean_text, null_tokens_to_null

# The twelve columns every admission delivery must carry, in file order.
REQUIRED_COLUMNS = [
    "patient_id",
    "name",
    "age",
    "gender",
    "admission_date",
    "discharge_date",
    "diagnosis",
    "ward",
    "doctor_id",
    "cost_eur",
    "insurance",
    "readmission",
]
PLAIN_TEXT_COLUMNS = ["patient_id", "name", "diagnosis", "ward", "doctor_id", "insurance"]
NUMERIC_COLUMNS = ["age", "cost_eur"]
DATE_COLUMNS = ["admission_date", "discharge_date"]
REQUIRED_TEXT_COLUMNS = ["name", "diagnosis", "ward", "insurance"]
# Columns of cleaned output that are text, in output order.
CLEAN_TEXT_COLUMNS = [
    "patient_id",
    "name",
    "gender",
    "diagnosis",
    "ward",
    "doctor_id",
    "insurance",
    "readmission",
]

GENDER_CODES = {"MALE": "M", "FEMALE": "F"}
ALLOWED_GENDERS = ["M", "F"]
ALLOWED_READMISSION = ["true", "false"]
PATIENT_ID_PATTERN = r"^P[0-9]{4}$"
DOCTOR_ID_PATTERN = r"^DR[0-9]{3}$"
AGE_MIN, AGE_MAX = 0, 120

# Age bands, closed on the right with the lowest edge included.
AGE_EDGES = [0, 18, 35, 50, 65, 120]
AGE_LABELS = ["child", "young_adult", "adult", "middle_age", "senior"]

# Row rules in the order their names are reported. Each name is the column it
# judges (``dates`` judges both dates together).
RULE_ORDER = [
    "patient_id",
    "name",
    "age",
    "gender",
    "dates",
    "diagnosis",
    "ward",
    "doctor_id",
    "cost_eur",
    "insurance",
    "readmission",
]

MICROS_PER_DAY = 86_400_000_000


# ---- cleaning -------------------------------------------------------------------


def normalized_gender(raw: Column) -> Column:
    """Trimmed and upper-cased, without mapping."""
    return F.upper(clean_text(raw))


def mapped_gender(raw: Column) -> Column:
    """Normalised, then spelled-out values mapped to their one-letter codes."""
    g = normalized_gender(raw)
    expr = g
    for spelled, code in GENDER_CODES.items():
        expr = F.when(g == F.lit(spelled), F.lit(code)).otherwise(expr)
    return expr


def normalized_readmission(raw: Column) -> Column:
    return F.lower(clean_text(raw))


def parsed_number(raw: Column) -> Column:
    return text_to_double(null_tokens_to_null(raw))


def parsed_date(raw: Column) -> Column:
    return text_to_timestamp(null_tokens_to_null(raw), DATE_OR_DATETIME_PATTERN)


@per_application
def cleaned_columns() -> dict[str, Column]:
    """Typed, trimmed and normalised value of each required column from its raw text."""
    out: dict[str, Column] = {}
    for c in REQUIRED_COLUMNS:
        raw = F.col(c).cast("string")
        if c in PLAIN_TEXT_COLUMNS:
            out[c] = clean_text(raw)
        elif c in NUMERIC_COLUMNS:
            out[c] = parsed_number(raw)
        elif c in DATE_COLUMNS:
            out[c] = parsed_date(raw)
        elif c == "gender":
            out[c] = mapped_gender(raw)
        elif c == "readmission":
            out[c] = normalized_readmission(raw)
    return out


def clean(df: DataFrame, keep: list[str]) -> DataFrame:
    """Raw text cells to cleaned values; ``keep`` columns pass through first, unchanged."""
    cols = cleaned_columns()
    return df.select(*keep, *[cols[c].alias(c) for c in REQUIRED_COLUMNS])


# ---- row rules (on cleaned columns) --------------------------------------------


def _never_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


@per_application
def rule_columns() -> dict[str, Column]:
    """Each rule as a boolean that is never NULL: a missing value fails."""
    text_ok = F.lit(True)
    for c in REQUIRED_TEXT_COLUMNS:
        text_ok = text_ok & F.col(c).isNotNull() & (F.col(c) != "")
    adm, dis = F.col("admission_date"), F.col("discharge_date")
    return {
        "gender_ok": _never_null(F.col("gender").isin(ALLOWED_GENDERS)),
        "readmission_ok": _never_null(F.col("readmission").isin(ALLOWED_READMISSION)),
        "patient_ok": _never_null(F.col("patient_id").rlike(PATIENT_ID_PATTERN)),
        "doctor_ok": _never_null(F.col("doctor_id").rlike(DOCTOR_ID_PATTERN)),
        "age_ok": _never_null(F.col("age").between(AGE_MIN, AGE_MAX)),
        "cost_ok": _never_null(F.col("cost_eur") >= 0),
        "dates_ok": _never_null(adm.isNotNull() & dis.isNotNull() & (dis >= adm)),
        "text_ok": _never_null(text_ok),
    }


@per_application
def rule_by_name() -> dict[str, Column]:
    """Each named rule of ``RULE_ORDER`` as a never-NULL pass flag."""
    r = rule_columns()
    out = {
        "patient_id": r["patient_ok"],
        "age": r["age_ok"],
        "gender": r["gender_ok"],
        "dates": r["dates_ok"],
        "doctor_id": r["doctor_ok"],
        "cost_eur": r["cost_ok"],
        "readmission": r["readmission_ok"],
    }
    for c in REQUIRED_TEXT_COLUMNS:
        out[c] = _never_null(F.col(c).isNotNull() & (F.col(c) != ""))
    return {name: out[name] for name in RULE_ORDER}


def validity(extra_ok: Column | None = None) -> Column:
    """A row is valid when every rule holds (and ``extra_ok``, such as a well-formed record)."""
    ok = F.lit(True)
    for c in rule_columns().values():
        ok = ok & c
    if extra_ok is not None:
        ok = ok & _never_null(extra_ok)
    return ok


def failed_rules() -> Column:
    """Names of the rules a row breaks, in report order."""
    names = [F.when(~ok, F.lit(name)) for name, ok in rule_by_name().items()]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


# ---- derived columns (on valid rows) ------------------------------------------


def length_of_stay(adm: Column, dis: Column) -> Column:
    """Complete 24-hour periods from admission to discharge, rounded down."""
    return F.floor(micros_between(adm, dis) / F.lit(float(MICROS_PER_DAY))).cast("long")


def age_group(age: Column) -> Column:
    return bucketize(age, AGE_EDGES, AGE_LABELS, closed="right", include_lowest=True)


def round_cents(x: Column) -> Column:
    """Two decimals, ties to even, as ``rint(x * 100) / 100``."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def cost_per_day(cost: Column, stay: Column) -> Column:
    """Cost over the stay, a zero-day stay counting as one day, rounded to cents."""
    days = F.when(stay == 0, F.lit(1)).otherwise(stay)
    return round_cents(cost / days.cast("double"))


def readmission_flag(text: Column) -> Column:
    """True for 'true', false for any other value, NULL for NULL."""
    return F.when(text.isNotNull(), text == F.lit("true"))


def date_text(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd")
