"""Dataset-level quality rules for monthly trip files.

Rules count violations and never remove a row. Every counter of every rule is one
aggregate expression, so a whole table is validated in a single scan: one
``groupBy(file).agg(...)`` whose partial aggregation runs map-side, leaving one
small row per file to shuffle. The ``check_*`` views, the findings table and the
gate are cheap projections of that one row per file.

Rules follow the column contract below. A column of text type is parsed
leniently, so a mis-typed file still gets every count; a rule on an absent optional
column is skipped, and a missing mandatory column stops every other rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.parse import (
    raw_missing,
    to_double,
    to_timestamp,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Column contract of a monthly trip file.
MANDATORY_COLUMNS = [
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "total_amount",
]
OPTIONAL_COLUMNS = [
    "passenger_count",
    "tip_amount",
    "tolls_amount",
    "extra",
    "Airport_fee",
    "congestion_surcharge",
    "cbd_congestion_fee",
    "store_and_fwd_flag",
    "RatecodeID",
]
TIME_COLUMNS = ["tpep_pickup_datetime", "tpep_dropoff_datetime"]
NUMERIC_MANDATORY_COLUMNS = [
    "trip_distance",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "total_amount",
]

# (column, minimum, maximum or None, severity); bounds are inclusive.
RANGE_RULES = [
    ("trip_distance", 0, None, "error"),
    ("PULocationID", 1, 265, "error"),
    ("DOLocationID", 1, 265, "error"),
    ("passenger_count", 0, 9, "warning"),
    ("fare_amount", 0, None, "warning"),
    ("total_amount", 0, None, "warning"),
]

# Columns whose present values must parse as numbers, with the severity of a failure.
PARSE_RULES = [
    ("trip_distance", "error"),
    ("PULocationID", "error"),
    ("DOLocationID", "error"),
    ("payment_type", "error"),
    ("fare_amount", "warning"),
    ("total_amount", "warning"),
    ("passenger_count", "warning"),
]

VALID_PAYMENT_TYPES = [1, 2, 3, 4, 5, 6]
VALID_RATE_CODES = [1, 2, 3, 4, 5, 6]
VALID_STORE_FWD_FLAGS = ["Y", "N"]

OPTIONAL_AMOUNT_COLUMNS = [
    "tip_amount",
    "tolls_amount",
    "extra",
    "Airport_fee",
    "congestion_surcharge",
    "cbd_congestion_fee",
]

FINDINGS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("check", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("condition", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("affected_rows", T.LongType()),
    ]
)


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def expected_year_from_name(file_col: Column) -> Column:
    """Year in a file name: the text after its last '_' and before the next '-'.

    'yellow_tripdata_2025-01.parquet' gives 2025; NULL when that text is not an integer.
    """
    name = F.substring_index(file_col, "/", -1)
    stem = F.regexp_replace(name, r"\.[^.]*$", "")
    token = F.substring_index(F.substring_index(stem, "_", -1), "-", 1)
    return F.when(token.rlike(r"^[+-]?[0-9]{1,9}$"), token.try_cast("int"))


@dataclass(frozen=True)
class TripSchema:
    """What the rules can see of a trip table's schema."""

    types: dict

    @classmethod
    def of(cls, df: DataFrame) -> "TripSchema":
        return cls({f.name: f.dataType for f in df.schema.fields})

    def has(self, name: str) -> bool:
        return name in self.types

    @property
    def missing_mandatory(self) -> list[str]:
        return [c for c in MANDATORY_COLUMNS if c not in self.types]

    @property
    def missing_optional(self) -> list[str]:
        return [c for c in OPTIONAL_COLUMNS if c not in self.types]

    def wrong_types(self) -> list[tuple[str, str]]:
        """Present mandatory columns of the wrong kind, with the kind expected."""
        out = []
        for c in TIME_COLUMNS:
            if c in self.types and not isinstance(
                self.types[c], (T.TimestampType, T.TimestampNTZType)
            ):
                out.append((c, "timestamp"))
        for c in NUMERIC_MANDATORY_COLUMNS:
            if c in self.types and not isinstance(self.types[c], T.NumericType):
                out.append((c, "numeric"))
        return out

    def number(self, name: str) -> Column:
        return to_double(F.col(name), self.types[name])

    def timestamp(self, name: str) -> Column:
        return to_timestamp(F.col(name), self.types[name])

    def missing(self, name: str) -> Column:
        return raw_missing(F.col(name), self.types[name])


# Column expressions are unresolved trees that any DataFrame can reuse; building
# the rule set once per schema saves thousands of calls into the JVM per query.
_BUILT: dict = {}


def _memo(kind: str, df: DataFrame, file_col: str, build):
    key = (kind, df.sparkSession.sparkContext.applicationId, file_col,
           tuple((f.name, f.dataType.simpleString()) for f in df.schema.fields))
    if key not in _BUILT:
        _BUILT[key] = build()
    return _BUILT[key]


def rule_counts(df: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Every rule counter of every file in one aggregation: one row per file.

    Column names are ``<counter>__<column>`` plus ``rows``, ``ts_unparseable``,
    ``reversed``, ``equal``, ``expected_year``, ``wrong_year`` and
    ``total_below_fare``. When a mandatory column is missing only ``rows`` is
    computed, because no other rule may run.
    """
    s = TripSchema.of(df)
    aggs = _memo("counts", df, file_col, lambda: _rule_aggregates(s, file_col))
    counts = df.groupBy(file_col).agg(*aggs)
    if not s.missing_mandatory:
        expected = expected_year_from_name(F.col(file_col))
        counts = counts.withColumn("expected_year", expected).withColumn(
            "wrong_year", F.when(F.col("expected_year").isNotNull(), F.col("wrong_year"))
        )
    return counts


def _rule_aggregates(s: TripSchema, file_col: str) -> list[Column]:
    aggs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    if not s.missing_mandatory:
        for c in MANDATORY_COLUMNS:
            aggs.append(_count_if(s.missing(c)).alias(f"null__{c}"))
        for c, _ in PARSE_RULES:
            if s.has(c):
                aggs.append(
                    _count_if(~s.missing(c) & s.number(c).isNull()).alias(f"unparseable__{c}")
                )
        for c, lo, hi, _ in RANGE_RULES:
            if s.has(c):
                v = s.number(c)
                aggs.append(_count_if(v < F.lit(lo)).alias(f"below__{c}"))
                above = _count_if(v > F.lit(hi)) if hi is not None else F.lit(0).cast("long")
                aggs.append(above.alias(f"above__{c}"))
        for c, codes in (("payment_type", VALID_PAYMENT_TYPES), ("RatecodeID", VALID_RATE_CODES)):
            if s.has(c):
                v = s.number(c)
                aggs.append(
                    _count_if(v.isNotNull() & ~v.isin([float(x) for x in codes])).alias(
                        f"outside__{c}"
                    )
                )
        if s.has("store_and_fwd_flag"):
            flag = F.upper(
                F.regexp_replace(
                    F.col("store_and_fwd_flag").cast("string"),
                    r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+\z",
                    "",
                )
            )
            aggs.append(
                _count_if(flag.isNotNull() & ~flag.isin(VALID_STORE_FWD_FLAGS)).alias(
                    "outside__store_and_fwd_flag"
                )
            )
        pickup, dropoff = s.timestamp(PICKUP), s.timestamp(DROPOFF)
        aggs.append(
            (
                _count_if(~s.missing(PICKUP) & pickup.isNull())
                + _count_if(~s.missing(DROPOFF) & dropoff.isNull())
            ).alias("ts_unparseable")
        )
        aggs.append(_count_if(dropoff < pickup).alias("reversed"))
        aggs.append(_count_if(dropoff == pickup).alias("equal"))
        expected = expected_year_from_name(F.col(file_col))
        aggs.append(
            _count_if(pickup.isNotNull() & (F.year(pickup) != expected)).alias("wrong_year")
        )
        fare, total = s.number("fare_amount"), s.number("total_amount")
        aggs.append(
            _count_if(
                (fare >= 0) & (total >= 0) & (total < fare)
            ).alias("total_below_fare")
        )
        for c in OPTIONAL_AMOUNT_COLUMNS:
            if s.has(c):
                v = s.number(c)
                aggs.append(_count_if(v.isNull()).alias(f"null_after_parse__{c}"))
                aggs.append(
                    _count_if(~s.missing(c) & v.isNull()).alias(f"opt_unparseable__{c}")
                )
                aggs.append(_count_if(v < 0).alias(f"negative__{c}"))
    return aggs


def _unpivot(wide: DataFrame, keep: list[str], entries: list[dict]) -> DataFrame:
    """Turn one wide row into one row per entry; each entry maps output names to Columns."""
    if not entries:
        raise ValueError("nothing to unpivot")
    structs = [F.struct(*[v.alias(k) for k, v in e.items()]) for e in entries]
    return wide.select(*keep, F.inline(F.array(*structs)))


def _empty(wide: DataFrame, schema_ddl: str) -> DataFrame:
    spark = wide.sparkSession
    return spark.createDataFrame([], schema_ddl)


def mandatory_nulls(wide: DataFrame, schema: TripSchema, file_col: str = "source_file") -> DataFrame:
    cols = [c for c in MANDATORY_COLUMNS if schema.has(c)]
    if schema.missing_mandatory or not cols:
        return _empty(wide, "source_file string, column_name string, null_rows bigint")
    return _unpivot(
        wide,
        [file_col],
        [{"column_name": F.lit(c), "null_rows": F.col(f"null__{c}")} for c in cols],
    )


def numeric_parse(wide: DataFrame, schema: TripSchema, file_col: str = "source_file") -> DataFrame:
    cols = [(c, sev) for c, sev in PARSE_RULES if schema.has(c)]
    if schema.missing_mandatory or not cols:
        return _empty(
            wide,
            "source_file string, column_name string, severity string, unparseable_rows bigint",
        )
    return _unpivot(
        wide,
        [file_col],
        [
            {
                "column_name": F.lit(c),
                "severity": F.lit(sev),
                "unparseable_rows": F.col(f"unparseable__{c}"),
            }
            for c, sev in cols
        ],
    )


def ranges(wide: DataFrame, schema: TripSchema, file_col: str = "source_file") -> DataFrame:
    rules = [r for r in RANGE_RULES if schema.has(r[0])]
    if schema.missing_mandatory or not rules:
        return _empty(
            wide,
            "source_file string, column_name string, severity string, "
            "below_rows bigint, above_rows bigint",
        )
    return _unpivot(
        wide,
        [file_col],
        [
            {
                "column_name": F.lit(c),
                "severity": F.lit(sev),
                "below_rows": F.col(f"below__{c}"),
                "above_rows": F.col(f"above__{c}"),
            }
            for c, _, _, sev in rules
        ],
    )


def code_sets(wide: DataFrame, schema: TripSchema, file_col: str = "source_file") -> DataFrame:
    def pick(c: str) -> Column:
        if schema.has(c) and not schema.missing_mandatory:
            return F.col(f"outside__{c}")
        return F.lit(None).cast("long")

    return wide.select(
        file_col,
        pick("payment_type").alias("payment_type_outside"),
        pick("RatecodeID").alias("ratecode_outside"),
        pick("store_and_fwd_flag").alias("flag_outside"),
    )


def optional_amounts(wide: DataFrame, schema: TripSchema, file_col: str = "source_file") -> DataFrame:
    cols = [c for c in OPTIONAL_AMOUNT_COLUMNS if schema.has(c)]
    if schema.missing_mandatory or not cols:
        return _empty(
            wide,
            "source_file string, column_name string, null_rows bigint, "
            "unparseable_rows bigint, negative_rows bigint",
        )
    return _unpivot(
        wide,
        [file_col],
        [
            {
                "column_name": F.lit(c),
                "null_rows": F.col(f"null_after_parse__{c}"),
                "unparseable_rows": F.col(f"opt_unparseable__{c}"),
                "negative_rows": F.col(f"negative__{c}"),
            }
            for c in cols
        ],
    )


def _finding(severity, check, column, condition, detail, affected) -> dict:
    return {
        "severity": F.lit(severity),
        "check": F.lit(check),
        "column_name": F.lit(column),
        "condition": F.lit(condition),
        "detail": detail if isinstance(detail, Column) else F.lit(detail),
        "affected_rows": affected if isinstance(affected, Column) else F.lit(affected).cast("long"),
    }


def findings(wide: DataFrame, schema: TripSchema, file_col: str = "source_file") -> DataFrame:
    """Every nonzero rule result as one row per file, check, column and condition.

    ``affected_rows`` is NULL where a finding concerns the whole file (a missing
    mandatory column or a column of the wrong type).
    """
    sig = tuple(sorted((k, v.simpleString()) for k, v in schema.types.items()))
    key = ("findings", wide.sparkSession.sparkContext.applicationId, file_col, sig)
    if key not in _BUILT:
        _BUILT[key] = _finding_rows(schema)
    generator = _BUILT[key]
    rows = wide.select(file_col, generator)
    return rows.where(F.col("affected_rows").isNull() | (F.col("affected_rows") > 0)).select(
        F.col(file_col).alias("source_file"),
        "severity",
        "check",
        "column_name",
        "condition",
        "detail",
        "affected_rows",
    )


def _finding_rows(schema: TripSchema) -> Column:
    """The generator expression turning a file's counter row into its finding rows."""
    entries: list[dict] = []
    missing = schema.missing_mandatory
    if missing:
        entries.append(
            _finding(
                "error",
                "mandatory_columns_exist",
                ",".join(missing),
                "missing",
                "mandatory columns missing from the file: " + ", ".join(missing),
                None,
            )
        )
    else:
        for c, kind in schema.wrong_types():
            entries.append(
                _finding("error", "data_type_check", c, "wrong_type", f"expected a {kind} column", None)
            )
        for c in MANDATORY_COLUMNS:
            entries.append(
                _finding(
                    "error", "mandatory_null_check", c, "null",
                    "null values in a mandatory column", F.col(f"null__{c}"),
                )
            )
        parse_sev = dict(PARSE_RULES)
        for c, lo, hi, sev in RANGE_RULES:
            if not schema.has(c):
                continue
            entries.append(
                _finding(sev, "range_check", c, "unparseable", "values that are not numbers",
                         F.col(f"unparseable__{c}"))
            )
            entries.append(
                _finding(sev, "range_check", c, "below", f"values below the minimum ({lo})",
                         F.col(f"below__{c}"))
            )
            if hi is not None:
                entries.append(
                    _finding(sev, "range_check", c, "above", f"values above the maximum ({hi})",
                             F.col(f"above__{c}"))
                )
        entries.append(
            _finding(parse_sev["payment_type"], "range_check", "payment_type", "unparseable",
                     "values that are not numbers", F.col("unparseable__payment_type"))
        )
        entries.append(
            _finding(
                "error", "semantic_check", ",".join(TIME_COLUMNS), "unparseable",
                "pickup or dropoff values that are not valid timestamps", F.col("ts_unparseable"),
            )
        )
        for c, codes in (
            ("payment_type", VALID_PAYMENT_TYPES),
            ("RatecodeID", VALID_RATE_CODES),
            ("store_and_fwd_flag", VALID_STORE_FWD_FLAGS),
        ):
            if schema.has(c):
                entries.append(
                    _finding("warning", "code_set_check", c, "outside_set",
                             f"{c} outside the valid set {codes}", F.col(f"outside__{c}"))
                )
        entries.append(
            _finding("warning", "time_order_check", DROPOFF, "reversed",
                     "dropoff earlier than pickup", F.col("reversed"))
        )
        entries.append(
            _finding("warning", "time_order_check", DROPOFF, "equal",
                     "dropoff equal to pickup", F.col("equal"))
        )
        entries.append(
            _finding(
                "warning", "source_year_check", PICKUP, "wrong_year",
                F.concat(F.lit("pickup year differs from the file year "),
                         F.col("expected_year").cast("string")),
                F.coalesce(F.col("wrong_year"), F.lit(0).cast("long")),
            )
        )
        entries.append(
            _finding("warning", "total_vs_fare_check", "total_amount", "total_below_fare",
                     "total_amount below fare_amount", F.col("total_below_fare"))
        )
        for c in OPTIONAL_AMOUNT_COLUMNS:
            if not schema.has(c):
                continue
            entries.append(
                _finding("warning", "optional_amount_check", c, "null",
                         f"{c} is null or not a number", F.col(f"null_after_parse__{c}"))
            )
            entries.append(
                _finding("warning", "optional_amount_check", c, "unparseable",
                         f"{c} values that are not numbers", F.col(f"opt_unparseable__{c}"))
            )
            entries.append(
                _finding("warning", "optional_amount_check", c, "negative",
                         f"negative {c} values", F.col(f"negative__{c}"))
            )
    structs = [F.struct(*[v.alias(k) for k, v in e.items()]) for e in entries]
    return F.inline(F.array(*structs))


def gate(files: DataFrame, found: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Verdict per file: passed when it has no error finding; totals of its findings.

    ``files`` lists every file (one row each), so files without findings pass.
    """
    totals = found.groupBy("source_file").agg(
        F.count_if(F.col("severity") == "error").cast("long").alias("error_findings"),
        F.sum(F.when(F.col("severity") == "error", F.col("affected_rows"))).cast("long").alias(
            "error_affected_rows"
        ),
        F.count_if(F.col("severity") == "warning").cast("long").alias("warning_findings"),
    )
    zero = F.lit(0).cast("long")
    return (
        files.select(F.col(file_col).alias("source_file"))
        .join(totals, "source_file", "left")
        .select(
            "source_file",
            (F.coalesce(F.col("error_findings"), zero) == 0).alias("passed"),
            F.coalesce(F.col("error_findings"), zero).alias("error_findings"),
            F.coalesce(F.col("error_affected_rows"), zero).alias("error_affected_rows"),
            F.coalesce(F.col("warning_findings"), zero).alias("warning_findings"),
        )
    )
