"""Named trip queries over a folder of tables: each is ``fn(spark, data_dir, ...)``.

They read the ``taxi_trips`` table and return a DataFrame; the writers among them
write under the session's shared work folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import trip_enrich, trip_fares, trip_months, trip_routes, trip_rules
from quarry.plans import trips as job
from quarry.sinks.findings import read_findings, store_failures
from quarry.sinks.parquet import republish
from quarry.sources.tables import read_table
from quarry.workspace import fresh_dir

TRIPS = "taxi_trips"


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRIPS)


def _derived(spark: SparkSession, data_dir: str, name: str, cast: str | None = None) -> DataFrame:
    df = _trips(spark, data_dir)
    col = trip_enrich.derived_columns(df)[name]
    if cast:
        col = col.cast(cast)
    return df.select("trip_id", col.alias(name))


def trip_duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropoff minus pickup in fractional minutes, per trip."""
    return _derived(spark, data_dir, "trip_duration_minutes", "double")


def average_speed_mph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Miles per hour for trips with a positive duration."""
    return _derived(spark, data_dir, "average_speed_mph", "double")


def revenue_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount per mile for trips with a positive distance."""
    return _derived(spark, data_dir, "revenue_per_mile", "double")


def trip_distance_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short, Medium or Long by distance."""
    return _derived(spark, data_dir, "trip_distance_category")


def fare_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, Medium or High by fare."""
    return _derived(spark, data_dir, "fare_category")


def trip_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Night, Morning, Afternoon or Evening by pickup hour."""
    return _derived(spark, data_dir, "trip_time_of_day")


def pickup_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar year and month of each pickup."""
    df = _trips(spark, data_dir)
    d = trip_enrich.derived_columns(df)
    return df.select(
        "trip_id",
        d["pickup_year"].cast("smallint").alias("pickup_year"),
        d["pickup_month"].cast("tinyint").alias("pickup_month"),
    )


def drop_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows without the vendor, store-and-forward and rate-code columns."""
    return trip_enrich.drop_unused(_trips(spark, data_dir))


def narrow_trip_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger count, distance, fare and total as single-precision floats."""
    df = _trips(spark, data_dir)
    cols = ["passenger_count", "trip_distance", "fare_amount", "total_amount"]
    p = trip_enrich.parsed_inputs(df)
    return df.select("trip_id", *[p[c].cast("float").alias(c) for c in cols])


def trip_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip row enriched, unused columns dropped and types narrowed."""
    return trip_enrich.enrich(_trips(spark, data_dir))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mandatory and optional trip columns missing from the table's schema."""
    s = trip_rules.TripSchema.of(_trips(spark, data_dir))
    rows = [(c, True) for c in s.missing_mandatory] + [(c, False) for c in s.missing_optional]
    return spark.createDataFrame(rows, "column_name string, required boolean")


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mandatory trip columns whose declared type is not the kind expected."""
    s = trip_rules.TripSchema.of(_trips(spark, data_dir))
    return spark.createDataFrame(s.wrong_types(), "column_name string, expected string")


def _counts(spark: SparkSession, data_dir: str):
    df = _trips(spark, data_dir)
    return trip_rules.TripSchema.of(df), trip_rules.rule_counts(df)


def _view(counts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Counters under new names; no rows if a counter's trip column is missing."""
    known = all(name in counts.columns for name in columns)
    picked = [(F.col(name) if name in counts.columns else F.lit(None).cast("long")).alias(new) for name, new in columns.items()]
    return counts.where(F.lit(known)).select("source_file", *picked)


def check_mandatory_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null (or NaN) count of each mandatory column per file."""
    s, wide = _counts(spark, data_dir)
    return trip_rules.mandatory_nulls(wide, s)


def check_numeric_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present values that do not parse as numbers, per file and column."""
    s, wide = _counts(spark, data_dir)
    return trip_rules.numeric_parse(wide, s)


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values below or above their inclusive bounds, per file and column."""
    s, wide = _counts(spark, data_dir)
    return trip_rules.ranges(wide, s)


def check_code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment types, rate codes and flags outside their code sets, per file."""
    s, wide = _counts(spark, data_dir)
    return trip_rules.code_sets(wide, s)


def check_timestamp_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unparseable pickup and dropoff cells per file."""
    _, wide = _counts(spark, data_dir)
    return _view(wide, {"ts_unparseable": "unparseable_cells"})


def check_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropoffs before or equal to the pickup, per file."""
    _, wide = _counts(spark, data_dir)
    return _view(wide, {"reversed": "dropoff_before_pickup", "equal": "dropoff_equals_pickup"})


def check_source_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups whose year differs from the year in the file name, per file."""
    _, wide = _counts(spark, data_dir)
    view = _view(wide, {"expected_year": "expected_year", "wrong_year": "wrong_year_rows"})
    return view.withColumn("expected_year", F.col("expected_year").cast("int"))


def check_total_vs_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals below the fare among non-negative pairs, per file."""
    _, wide = _counts(spark, data_dir)
    return _view(wide, {"total_below_fare": "total_below_fare"})


def check_optional_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, unparseable and negative optional amounts, per file and column."""
    s, wide = _counts(spark, data_dir)
    return trip_rules.optional_amounts(wide, s)


def collect_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every nonzero rule result, errors and warnings, one table for all files."""
    s, wide = _counts(spark, data_dir)
    return trip_rules.findings(wide, s)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail per file, with error and warning totals."""
    return job.validate(_trips(spark, data_dir)).verdict


def select_trip_month(spark: SparkSession, data_dir: str, month: str = "2025-01") -> DataFrame:
    """One month file's rows, unchanged; a bad or empty month is an error."""
    return job.select_month(_trips(spark, data_dir), month)


def trip_month_run(
    spark: SparkSession,
    data_dir: str,
    month: str = "2025-01",
    output_dir: str | None = None,
    published_dir: str | None = None,
    findings_dir: str | None = None,
    snapshot_root: str | None = None,
) -> DataFrame:
    """Validate one month and, when its gate passes, publish and return its enriched rows."""
    dirs = job.default_dirs(spark)
    return job.run_month(
        spark,
        _trips(spark, data_dir),
        month,
        output_dir or dirs["output_dir"],
        published_dir or dirs["published_dir"],
        findings_dir or dirs["findings_dir"],
        snapshot_root,
    )


def trip_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    findings_dir: str | None = None,
) -> DataFrame:
    """Run the monthly job for every file at once; return the published rows."""
    dirs = job.default_dirs(spark)
    trips = _trips(spark, data_dir)
    result = job.publish_passing(
        trips,
        output_dir or dirs["output_dir"],
        findings_dir or dirs["findings_dir"],
        store_all_findings=True,
    )
    return job.read_published(spark, trips, result)


def _row_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))


def write_trip_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write passing months to a fresh folder and count the rows read back per file."""
    trips = _trips(spark, data_dir)
    out = fresh_dir(spark, "trips", "curated")
    result = job.publish_passing(trips, out, fresh_dir(spark, "trips", "findings"))
    return _row_counts(job.read_published(spark, trips, result))


def republish_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write passing months, copy them to a published location, count the copy."""
    trips = _trips(spark, data_dir)
    out = fresh_dir(spark, "trips", "curated")
    result = job.publish_passing(trips, out, fresh_dir(spark, "trips", "findings"))
    if not result.passed:
        raise ValueError("refusing to publish zero rows: no month passed its gate")
    target = fresh_dir(spark, "trips", "published")
    schema = job.enriched_schema(trips)
    return republish(spark, out, target, schema, job.partitions_of(spark, result.passed))


def write_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store findings and verdicts of failing files and read the findings back."""
    v = job.validate(_trips(spark, data_dir))
    root = fresh_dir(spark, "trips", "findings")
    failing = [r.source_file for r in v.verdict.where(~F.col("passed")).collect()]
    if not failing:
        return spark.createDataFrame(
            [],
            "source_file string, severity string, check string, column_name string, "
            "condition string, affected_rows bigint",
        )
    store_failures(v.findings, v.verdict, root)
    return read_findings(spark, root, failing).select(
        "source_file", "severity", "check", "column_name", "condition", "affected_rows"
    )


def trip_zone_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone and pickup day: trips, suspicious trips and revenue.

    Shows where bad records concentrate. One aggregation with map-side partial
    aggregation, so a zone holding a large share of all trips is combined before
    the shuffle instead of gathering in one task.
    """
    df = _trips(spark, data_dir)
    p = trip_enrich.parsed_inputs(df)
    pickup, dropoff = p["tpep_pickup_datetime"], p["tpep_dropoff_datetime"]
    dist, total = p["trip_distance"], p["total_amount"]

    def n(c):
        return F.count_if(F.coalesce(c, F.lit(False))).cast("long")

    return df.groupBy(
        F.col("PULocationID").alias("pickup_zone"), F.to_date(pickup).alias("pickup_date")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        n(dist == 0).alias("zero_distance"),
        n(dropoff < pickup).alias("reversed_times"),
        n(total < 0).alias("refunds"),
        F.sum(total).alias("revenue"),
    )


def trip_late_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How trips that arrive in later month files change months that were reported already."""
    return trip_months.restatement(job.passing(_trips(spark, data_dir))[0])


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, bounds and quantiles of every numeric column per month file."""
    return trip_months.column_profile(_trips(spark, data_dir))


def trip_route_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published trips whose distance or duration cannot be right for their route."""
    return trip_routes.outliers(job.passing(_trips(spark, data_dir))[0])


def trip_fare_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fares of the newest passing month beside what earlier months lead one to expect.

    The model and its errors are stored under ``model_dir``, for months to come.
    """
    trips, files = job.passing(_trips(spark, data_dir))
    columns = ["trip_id", "fare_amount", "trip_distance", "trip_duration_minutes", "tpep_pickup_datetime", *trip_fares.ZONES]
    rides = trip_enrich.enrich(trips)
    newest = F.col("source_file") == (files[-1] if files else "")
    model = None
    if len(files) > 1:
        model = trip_fares.learn(trip_fares.usable(rides.where(~newest)).select(columns).checkpoint(eager=True))
    if model is None:
        return spark.createDataFrame([], "trip_id long, fare_amount float, expected_fare double")
    root = model_dir or fresh_dir(spark, "trips", "fare_model")
    model.save(root)
    judged = trip_fares.expected(trip_fares.usable(rides.where(newest)), model).checkpoint(eager=True)
    trip_fares.errors(judged, model).write.mode("overwrite").parquet(f"{root}/errors")
    return judged


# ---- reference SQL (DuckDB) -------------------------------------------------------
# Each statement states what the query of the same name returns, over a view
# ``taxi_trips``. Tests run them in DuckDB and compare the results with Spark's.

_MINUTES = (
    "CAST(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) AS DOUBLE)"
    " / 60000000.0"
)
_FINITE = "({c} IS NOT NULL AND NOT isnan({c}) AND NOT isinf({c}))"
_SPEED = f"CASE WHEN {_MINUTES} > 0 THEN trip_distance / ({_MINUTES} / 60.0) END"
_RPM = "CASE WHEN trip_distance > 0 THEN total_amount / trip_distance END"
_DIST_CAT = (
    f"CASE WHEN NOT {_FINITE.format(c='trip_distance')} THEN NULL "
    "WHEN trip_distance < 2 THEN 'Short' WHEN trip_distance < 10 THEN 'Medium' ELSE 'Long' END"
)
_FARE_CAT = (
    f"CASE WHEN NOT {_FINITE.format(c='fare_amount')} THEN NULL "
    "WHEN fare_amount < 20 THEN 'Low' WHEN fare_amount < 50 THEN 'Medium' ELSE 'High' END"
)
_TIME_OF_DAY = (
    "CASE WHEN tpep_pickup_datetime IS NULL THEN NULL "
    "WHEN hour(tpep_pickup_datetime) <= 5 THEN 'Night' "
    "WHEN hour(tpep_pickup_datetime) <= 11 THEN 'Morning' "
    "WHEN hour(tpep_pickup_datetime) <= 17 THEN 'Afternoon' ELSE 'Evening' END"
)

TRIP_DURATION_MINUTES_SQL = f"SELECT trip_id, {_MINUTES} AS trip_duration_minutes FROM taxi_trips"
AVERAGE_SPEED_MPH_SQL = f"SELECT trip_id, {_SPEED} AS average_speed_mph FROM taxi_trips"
REVENUE_PER_MILE_SQL = f"SELECT trip_id, {_RPM} AS revenue_per_mile FROM taxi_trips"
TRIP_DISTANCE_CATEGORY_SQL = f"SELECT trip_id, {_DIST_CAT} AS trip_distance_category FROM taxi_trips"
FARE_CATEGORY_SQL = f"SELECT trip_id, {_FARE_CAT} AS fare_category FROM taxi_trips"
TRIP_TIME_OF_DAY_SQL = f"SELECT trip_id, {_TIME_OF_DAY} AS trip_time_of_day FROM taxi_trips"
PICKUP_DATE_PARTS_SQL = (
    "SELECT trip_id, CAST(year(tpep_pickup_datetime) AS SMALLINT) AS pickup_year, "
    "CAST(month(tpep_pickup_datetime) AS TINYINT) AS pickup_month FROM taxi_trips"
)
DROP_TRIP_COLUMNS_SQL = (
    "SELECT * EXCLUDE (VendorID, store_and_fwd_flag, RatecodeID) FROM taxi_trips"
)
NARROW_TRIP_TYPES_SQL = (
    "SELECT trip_id, CAST(passenger_count AS FLOAT) AS passenger_count, "
    "CAST(trip_distance AS FLOAT) AS trip_distance, CAST(fare_amount AS FLOAT) AS fare_amount, "
    "CAST(total_amount AS FLOAT) AS total_amount FROM taxi_trips"
)
_ENRICHED_SELECT = f"""
SELECT trip_id, source_file, tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(passenger_count AS FLOAT) AS passenger_count, CAST(trip_distance AS FLOAT) AS trip_distance,
       PULocationID, DOLocationID, payment_type, CAST(fare_amount AS FLOAT) AS fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       CAST(total_amount AS FLOAT) AS total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee,
       CAST({_MINUTES} AS FLOAT) AS trip_duration_minutes,
       CAST({_SPEED} AS FLOAT) AS average_speed_mph,
       CAST(year(tpep_pickup_datetime) AS SMALLINT) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS TINYINT) AS pickup_month,
       CAST({_RPM} AS FLOAT) AS revenue_per_mile,
       {_DIST_CAT} AS trip_distance_category, {_FARE_CAT} AS fare_category,
       {_TIME_OF_DAY} AS trip_time_of_day
FROM taxi_trips"""
TRIP_ENRICHMENT_SQL = _ENRICHED_SELECT

_MANDATORY = [
    "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "PULocationID",
    "DOLocationID", "payment_type", "fare_amount", "total_amount",
]
_DOUBLES = {"trip_distance", "fare_amount", "total_amount", "extra", "tip_amount",
            "tolls_amount", "congestion_surcharge", "Airport_fee", "cbd_congestion_fee"}
_RANGES = [
    ("trip_distance", 0, None, "error"), ("PULocationID", 1, 265, "error"),
    ("DOLocationID", 1, 265, "error"), ("passenger_count", 0, 9, "warning"),
    ("fare_amount", 0, None, "warning"), ("total_amount", 0, None, "warning"),
]
_PARSED = [("trip_distance", "error"), ("PULocationID", "error"), ("DOLocationID", "error"),
           ("payment_type", "error"), ("fare_amount", "warning"), ("total_amount", "warning"),
           ("passenger_count", "warning")]
_OPTIONAL_AMOUNTS = ["tip_amount", "tolls_amount", "extra", "Airport_fee",
                     "congestion_surcharge", "cbd_congestion_fee"]


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _DOUBLES else f"{c} IS NULL"


def _n(cond: str) -> str:
    return f"CAST(count_if(coalesce({cond}, false)) AS BIGINT)"


_EXPECTED_YEAR = (
    "TRY_CAST(string_split(string_split(regexp_replace(source_file, '\\.[^.]*$', ''), '_')[-1], '-')[1]"
    " AS INTEGER)"
)

# One row per file with every counter, the shared base of the check statements.
TRIP_RULE_COUNTS_SQL = "SELECT source_file, count(*) AS rows, " + ", ".join(
    [f"{_n(_missing(c))} AS null__{c}" for c in _MANDATORY]
    + [f"{_n(f'{c} < {lo}')} AS below__{c}" for c, lo, _, _ in _RANGES]
    + [f"{_n(f'{c} > {hi}') if hi is not None else 'CAST(0 AS BIGINT)'} AS above__{c}"
       for c, _, hi, _ in _RANGES]
    + [f"CAST(0 AS BIGINT) AS unparseable__{c}" for c, _ in _PARSED]
    + [
        f"{_n('payment_type NOT IN (1, 2, 3, 4, 5, 6)')} AS outside__payment_type",
        f"{_n('RatecodeID NOT IN (1, 2, 3, 4, 5, 6)')} AS outside__RatecodeID",
        f"{_n(chr(39).join(['upper(trim(store_and_fwd_flag)) NOT IN (', 'Y', ', ', 'N', ')']))}"
        " AS outside__store_and_fwd_flag",
        "CAST(0 AS BIGINT) AS ts_unparseable",
        f"{_n('tpep_dropoff_datetime < tpep_pickup_datetime')} AS reversed",
        f"{_n('tpep_dropoff_datetime = tpep_pickup_datetime')} AS equal",
        f"{_EXPECTED_YEAR} AS expected_year",
        f"CASE WHEN {_EXPECTED_YEAR} IS NULL THEN NULL ELSE "
        f"{_n(f'year(tpep_pickup_datetime) <> {_EXPECTED_YEAR}')} END AS wrong_year",
        f"{_n('fare_amount >= 0 AND total_amount >= 0 AND total_amount < fare_amount')}"
        " AS total_below_fare",
    ]
    + [f"{_n(_missing(c))} AS optnull__{c}" for c in _OPTIONAL_AMOUNTS]
    + [f"{_n(f'{c} < 0')} AS negative__{c}" for c in _OPTIONAL_AMOUNTS]
) + " FROM taxi_trips GROUP BY source_file"

_C = f"({TRIP_RULE_COUNTS_SQL}) AS c"

CHECK_MANDATORY_NULLS_SQL = " UNION ALL ".join(
    f"SELECT source_file, '{c}' AS column_name, null__{c} AS null_rows FROM {_C}" for c in _MANDATORY
)
CHECK_NUMERIC_PARSE_SQL = " UNION ALL ".join(
    f"SELECT source_file, '{c}' AS column_name, '{sev}' AS severity, "
    f"unparseable__{c} AS unparseable_rows FROM {_C}"
    for c, sev in _PARSED
)
CHECK_RANGES_SQL = " UNION ALL ".join(
    f"SELECT source_file, '{c}' AS column_name, '{sev}' AS severity, below__{c} AS below_rows, "
    f"above__{c} AS above_rows FROM {_C}"
    for c, _, _, sev in _RANGES
)
CHECK_CODE_SETS_SQL = (
    "SELECT source_file, outside__payment_type AS payment_type_outside, "
    "outside__RatecodeID AS ratecode_outside, outside__store_and_fwd_flag AS flag_outside "
    f"FROM {_C}"
)
CHECK_TIMESTAMP_PARSE_SQL = f"SELECT source_file, ts_unparseable AS unparseable_cells FROM {_C}"
CHECK_TIME_ORDER_SQL = (
    "SELECT source_file, reversed AS dropoff_before_pickup, equal AS dropoff_equals_pickup "
    f"FROM {_C}"
)
CHECK_SOURCE_YEAR_SQL = (
    f"SELECT source_file, expected_year, wrong_year AS wrong_year_rows FROM {_C}"
)
CHECK_TOTAL_VS_FARE_SQL = f"SELECT source_file, total_below_fare FROM {_C}"
CHECK_OPTIONAL_AMOUNTS_SQL = " UNION ALL ".join(
    f"SELECT source_file, '{c}' AS column_name, optnull__{c} AS null_rows, "
    f"CAST(0 AS BIGINT) AS unparseable_rows, negative__{c} AS negative_rows FROM {_C}"
    for c in _OPTIONAL_AMOUNTS
)

_ERRORS = (
    [(f"null__{c}", "mandatory_null_check", c, "null") for c in _MANDATORY]
    + [(f"unparseable__{c}", "range_check", c, "unparseable")
       for c in ("trip_distance", "PULocationID", "DOLocationID", "payment_type")]
    + [("below__trip_distance", "range_check", "trip_distance", "below"),
       ("below__PULocationID", "range_check", "PULocationID", "below"),
       ("above__PULocationID", "range_check", "PULocationID", "above"),
       ("below__DOLocationID", "range_check", "DOLocationID", "below"),
       ("above__DOLocationID", "range_check", "DOLocationID", "above"),
       ("ts_unparseable", "semantic_check", "tpep_pickup_datetime,tpep_dropoff_datetime",
        "unparseable")]
)
_WARNINGS = (
    [(f"unparseable__{c}", "range_check", c, "unparseable")
     for c in ("passenger_count", "fare_amount", "total_amount")]
    + [("below__passenger_count", "range_check", "passenger_count", "below"),
       ("above__passenger_count", "range_check", "passenger_count", "above"),
       ("below__fare_amount", "range_check", "fare_amount", "below"),
       ("below__total_amount", "range_check", "total_amount", "below"),
       ("outside__payment_type", "code_set_check", "payment_type", "outside_set"),
       ("outside__RatecodeID", "code_set_check", "RatecodeID", "outside_set"),
       ("outside__store_and_fwd_flag", "code_set_check", "store_and_fwd_flag", "outside_set"),
       ("reversed", "time_order_check", "tpep_dropoff_datetime", "reversed"),
       ("equal", "time_order_check", "tpep_dropoff_datetime", "equal"),
       ("coalesce(wrong_year, 0)", "source_year_check", "tpep_pickup_datetime", "wrong_year"),
       ("total_below_fare", "total_vs_fare_check", "total_amount", "total_below_fare")]
    + [(f"{k}__{c}", "optional_amount_check", c, cond)
       for c in _OPTIONAL_AMOUNTS
       for k, cond in (("optnull", "null"), ("unparseable", "unparseable"), ("negative", "negative"))
       if not (k == "unparseable")]
    + [("CAST(0 AS BIGINT)", "optional_amount_check", c, "unparseable") for c in _OPTIONAL_AMOUNTS]
)

# Findings without the human-readable detail.
TRIP_FINDINGS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT source_file, '{sev}' AS severity, '{chk}' AS \"check\", '{col}' AS column_name, "
    f"'{cond}' AS condition, CAST({expr} AS BIGINT) AS affected_rows FROM {_C}"
    for sev, items in (("error", _ERRORS), ("warning", _WARNINGS))
    for expr, chk, col, cond in items
) + ") WHERE affected_rows > 0"

QUALITY_GATE_SQL = f"""
SELECT c.source_file,
       coalesce(e.n, 0) = 0 AS passed,
       CAST(coalesce(e.n, 0) AS BIGINT) AS error_findings,
       CAST(coalesce(e.total, 0) AS BIGINT) AS error_affected_rows,
       CAST(coalesce(w.n, 0) AS BIGINT) AS warning_findings
FROM (SELECT DISTINCT source_file FROM taxi_trips) c
LEFT JOIN (SELECT source_file, count(*) AS n, sum(affected_rows) AS total
           FROM ({TRIP_FINDINGS_SQL}) WHERE severity = 'error' GROUP BY 1) e USING (source_file)
LEFT JOIN (SELECT source_file, count(*) AS n
           FROM ({TRIP_FINDINGS_SQL}) WHERE severity = 'warning' GROUP BY 1) w USING (source_file)
"""
_PASSING = f"SELECT source_file FROM ({QUALITY_GATE_SQL}) WHERE passed"

WRITE_FINDINGS_SQL = (
    f"SELECT * FROM ({TRIP_FINDINGS_SQL}) "
    f"WHERE source_file IN (SELECT source_file FROM ({QUALITY_GATE_SQL}) WHERE NOT passed)"
)
SELECT_TRIP_MONTH_SQL = (
    "SELECT * FROM taxi_trips WHERE source_file = 'yellow_tripdata_2025-01.parquet'"
)
TRIP_BACKFILL_SQL = f"SELECT * FROM ({_ENRICHED_SELECT}) WHERE source_file IN ({_PASSING})"
TRIP_MONTH_RUN_SQL = (
    f"SELECT * FROM ({TRIP_BACKFILL_SQL}) "
    "WHERE source_file = 'yellow_tripdata_2025-01.parquet'"
)
_PASSING_COUNTS = (
    "SELECT source_file, CAST(count(*) AS BIGINT) AS row_count FROM taxi_trips "
    f"WHERE source_file IN ({_PASSING}) GROUP BY 1"
)
WRITE_TRIP_PARQUET_SQL = _PASSING_COUNTS
REPUBLISH_PARQUET_SQL = _PASSING_COUNTS

TRIP_ZONE_DAILY_QUALITY_SQL = """
SELECT PULocationID AS pickup_zone, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(count(*) AS BIGINT) AS trips,
       CAST(count_if(coalesce(trip_distance = 0, false)) AS BIGINT) AS zero_distance,
       CAST(count_if(coalesce(tpep_dropoff_datetime < tpep_pickup_datetime, false)) AS BIGINT)
         AS reversed_times,
       CAST(count_if(coalesce(total_amount < 0, false)) AS BIGINT) AS refunds,
       sum(total_amount) AS revenue
FROM taxi_trips GROUP BY ALL"""

TRIP_LATE_RESTATEMENT_SQL = f"""
WITH once AS (
  SELECT trip_id, any_value(source_file) AS source_file, any_value(total_amount) AS total_amount,
         any_value(year(tpep_pickup_datetime)) AS py, any_value(month(tpep_pickup_datetime)) AS pm
  FROM taxi_trips WHERE source_file IN (SELECT source_file FROM ({QUALITY_GATE_SQL}) WHERE passed) GROUP BY trip_id),
added AS (SELECT py, pm, source_file, count(*) AS trips, coalesce(sum(total_amount), 0) AS revenue FROM once GROUP BY ALL)
SELECT CAST(py AS SMALLINT) AS pickup_year, CAST(pm AS TINYINT) AS pickup_month, source_file, trips, revenue,
       CAST(sum(trips) OVER w AS BIGINT) AS trips_to_date, sum(revenue) OVER w AS revenue_to_date,
       TRY_CAST(regexp_extract(source_file, '_([0-9]{{4}})-([0-9]{{2}})[.]parquet$', 1) AS INT) * 12
         + TRY_CAST(regexp_extract(source_file, '_([0-9]{{4}})-([0-9]{{2}})[.]parquet$', 2) AS INT) - py * 12 - pm AS months_late
FROM added WINDOW w AS (PARTITION BY py, pm ORDER BY source_file)"""

TRIP_ROUTE_OUTLIERS_SQL = f"""
WITH once AS (
  SELECT trip_id, any_value(source_file) AS source_file, any_value(PULocationID) AS p, any_value(DOLocationID) AS d,
         any_value(CAST(trip_distance AS DOUBLE)) AS trip_distance,
         any_value(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 6e7 AS trip_duration_minutes
  FROM taxi_trips WHERE source_file IN (SELECT source_file FROM ({QUALITY_GATE_SQL}) WHERE passed) GROUP BY trip_id),
measured AS (
  SELECT * FROM (UNPIVOT once ON trip_distance, trip_duration_minutes INTO NAME measure VALUE value)
  WHERE value > 0 AND isfinite(value))
SELECT trip_id, source_file, measure, value, typical_value
FROM (SELECT *, median(value) OVER (PARTITION BY p, d, measure) AS typical_value FROM measured)
WHERE value > 10 * typical_value OR value < typical_value / 10"""

REFERENCE_SQL = {
    "trip_route_outliers": TRIP_ROUTE_OUTLIERS_SQL,
    "trip_late_restatement": TRIP_LATE_RESTATEMENT_SQL,
    "trip_zone_daily_quality": TRIP_ZONE_DAILY_QUALITY_SQL,
    "trip_duration_minutes": TRIP_DURATION_MINUTES_SQL,
    "average_speed_mph": AVERAGE_SPEED_MPH_SQL,
    "revenue_per_mile": REVENUE_PER_MILE_SQL,
    "trip_distance_category": TRIP_DISTANCE_CATEGORY_SQL,
    "fare_category": FARE_CATEGORY_SQL,
    "trip_time_of_day": TRIP_TIME_OF_DAY_SQL,
    "pickup_date_parts": PICKUP_DATE_PARTS_SQL,
    "drop_trip_columns": DROP_TRIP_COLUMNS_SQL,
    "narrow_trip_types": NARROW_TRIP_TYPES_SQL,
    "trip_enrichment": TRIP_ENRICHMENT_SQL,
    "check_mandatory_nulls": CHECK_MANDATORY_NULLS_SQL,
    "check_numeric_parse": CHECK_NUMERIC_PARSE_SQL,
    "check_ranges": CHECK_RANGES_SQL,
    "check_code_sets": CHECK_CODE_SETS_SQL,
    "check_timestamp_parse": CHECK_TIMESTAMP_PARSE_SQL,
    "check_time_order": CHECK_TIME_ORDER_SQL,
    "check_source_year": CHECK_SOURCE_YEAR_SQL,
    "check_total_vs_fare": CHECK_TOTAL_VS_FARE_SQL,
    "check_optional_amounts": CHECK_OPTIONAL_AMOUNTS_SQL,
    "quality_gate": QUALITY_GATE_SQL,
    "write_findings": WRITE_FINDINGS_SQL,
    "select_trip_month": SELECT_TRIP_MONTH_SQL,
    "trip_month_run": TRIP_MONTH_RUN_SQL,
    "trip_backfill": TRIP_BACKFILL_SQL,
    "write_trip_parquet": WRITE_TRIP_PARQUET_SQL,
    "republish_parquet": REPUBLISH_PARQUET_SQL,
}
