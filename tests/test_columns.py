"""Boundary cases of the column builders, on literal rows built here."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import functions as F

from quarry.functions.text import escape_formula, normalize_name, clean_text
from quarry.operators import admissions as adm
from quarry.operators import trip_enrich as te


def _one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {ddl}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_distance_category_edges(spark):
    vals = [-1.0, 1.99, 2.0, 9.99, 10.0, None, float("nan"), float("inf"), float("-inf")]
    got = _one_col(spark, vals, "double", te.distance_category)
    assert got == ["Short", "Short", "Medium", "Medium", "Long", None, None, None, None]


def test_fare_category_edges(spark):
    got = _one_col(spark, [19.99, 20.0, 49.99, 50.0, -5.0], "double", te.fare_category)
    assert got == ["Low", "Medium", "Medium", "High", "Low"]


def test_time_of_day_edges(spark):
    times = [dt.datetime(2025, 1, 1, h, m) for h, m in ((5, 59), (6, 0), (11, 59), (12, 0), (17, 59), (18, 0), (0, 0), (23, 59))]
    got = _one_col(spark, times + [None], "timestamp_ntz", te.time_of_day)
    assert got == ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Night", "Evening", None]


def test_speed_and_revenue_keep_rows(spark):
    rows = [
        (1, dt.datetime(2025, 1, 1, 10), dt.datetime(2025, 1, 1, 10), 3.0, 10.0),
        (2, dt.datetime(2025, 1, 1, 10), dt.datetime(2025, 1, 1, 9), 3.0, 10.0),
        (3, dt.datetime(2025, 1, 1, 10), dt.datetime(2025, 1, 1, 10, 30), 0.0, 10.0),
        (4, dt.datetime(2025, 1, 1, 10), dt.datetime(2025, 1, 1, 10, 30), 5.0, -20.0),
    ]
    df = spark.createDataFrame(
        rows, "k int, p timestamp_ntz, d timestamp_ntz, dist double, total double"
    )
    m = te.duration_minutes(F.col("p"), F.col("d"))
    out = df.orderBy("k").select(
        m.alias("m"), te.average_speed(F.col("dist"), m).alias("s"),
        te.revenue_per_mile(F.col("total"), F.col("dist")).alias("r"),
    ).collect()
    assert [r.m for r in out] == [0.0, -60.0, 30.0, 30.0]
    assert [r.s for r in out] == [None, None, 0.0, 10.0]
    assert [r.r for r in out] == [10.0 / 3.0, 10.0 / 3.0, None, -4.0]


def test_age_group_edges(spark):
    got = _one_col(spark, [0.0, 18.0, 18.5, 35.0, 50.0, 65.0, 120.0, -0.5, 120.5, None], "double", adm.age_group)
    assert got == ["child", "child", "young_adult", "young_adult", "adult", "middle_age", "senior", None, None, None]


def test_stay_and_cost_per_day(spark):
    rows = [
        (1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), 100.0),
        (2, dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1), 100.0),
        (3, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 11), 1000.0),
        (4, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 15), 8389.71),
    ]
    df = spark.createDataFrame(rows, "k int, a timestamp_ntz, d timestamp_ntz, c double")
    stay = adm.length_of_stay(F.col("a"), F.col("d"))
    out = df.orderBy("k").select(stay.alias("s"), adm.cost_per_day(F.col("c"), stay).alias("cpd")).collect()
    assert [r.s for r in out] == [0, 0, 10, 14]
    assert out[0].cpd == 100.0 and out[2].cpd == 100.0
    # 8389.71 / 14 lands on a half cent: ties round to even on the double value times 100.
    x = 8389.71 / 14 * 100
    assert out[3].cpd == round(x) / 100


def test_header_names(spark):
    got = _one_col(spark, ["Cost (EUR)", " AGE ", "A b", "a-b", "__x__", "Patient ID"], "string", normalize_name)
    assert got == ["cost_eur", "age", "a_b", "a_b", "x", "patient_id"]


def test_formula_escape(spark):
    got = _one_col(spark, ["=1", " +1", "a=1", "-x", "@home", "", None, " =2"], "string", escape_formula)
    assert got == ["'=1", "' +1", "a=1", "'-x", "'@home", "", None, "' =2"]


def test_text_cleaning_unicode_and_tokens(spark):
    got = _one_col(spark, ["  a b \t", " x　", "None", "NA", " NA ", "   ", "", None], "string", clean_text)
    # ' NA ' is not a token (tokens match before trimming), so it trims to 'NA'.
    assert got == ["a b", "x", None, None, "NA", "", None, None]


def test_numeric_parsing(spark):
    vals = ["1e3", ".5", "5.", " 61.0 ", "-250", "1d", "n.a.", "NaN", "abc", "１２", "1_000", "+3", None]
    got = _one_col(spark, vals, "string", adm.parsed_number)
    assert got == [1000.0, 0.5, 5.0, 61.0, -250.0, None, None, None, None, None, None, 3.0, None]


def test_cost_rule_nan_and_text(spark):
    rows = [(1, "NaN"), (2, "1d"), (3, "0"), (4, "-0.0")]
    df = spark.createDataFrame(rows, "k int, cost_eur string")
    ok = adm.rule_columns()["cost_ok"]
    out = df.orderBy("k").select(adm.parsed_number(F.col("cost_eur")).alias("cost_eur")).select(ok).collect()
    assert [r[0] for r in out] == [False, False, True, True]


def test_date_parsing(spark):
    vals = ["2025-02-30", "2024-13-01", "unknown", "14/03/2025", "2025-03-14", "2025-03-14 23:10:05",
            "2025-03-14T23:10:05", "2025-03-14 23:10", " 2025-03-14 "]
    got = _one_col(spark, vals, "string", adm.parsed_date)
    assert got == [None, None, None, None, dt.datetime(2025, 3, 14), dt.datetime(2025, 3, 14, 23, 10, 5),
                   dt.datetime(2025, 3, 14, 23, 10, 5), None, dt.datetime(2025, 3, 14)]


def test_id_patterns_ascii_only(spark):
    rows = [(1, "P0123", "DR012"), (2, "p0123", "dr012"), (3, "P123", "DR12"), (4, "P０123", "DR0123"), (5, None, None)]
    df = spark.createDataFrame(rows, "k int, patient_id string, doctor_id string")
    r = adm.rule_columns()
    out = df.orderBy("k").select(r["patient_ok"], r["doctor_ok"]).collect()
    assert [tuple(x) for x in out] == [(True, True), (False, False), (False, False), (False, False), (False, False)]


def test_gender_and_readmission(spark):
    # '' is a null token; a blank of spaces trims to ''.
    vals = ["male", " female ", "m", "X", "", "  ", None, "FeMaLe"]
    assert _one_col(spark, vals, "string", adm.mapped_gender) == ["M", "F", "M", "X", None, "", None, "F"]
    flags = _one_col(spark, ["True", " TRUE ", "false", "yes", "1", None], "string",
                     lambda c: adm.readmission_flag(adm.normalized_readmission(c)))
    assert flags == [True, True, False, False, False, None]
