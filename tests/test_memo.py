"""Column builders are built once per application and reused safely across queries."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.functions.memo import per_application
from quarry.operators import admissions as adm

CALLS = []


@per_application
def _built(n: int):
    CALLS.append(n)
    return F.lit(n)


def test_built_once_and_reusable(spark):
    first, again = _built(3), _built(3)
    assert first is again and CALLS.count(3) == 1
    a = spark.range(2).select(first.alias("x")).collect()
    b = spark.range(3).select(again.alias("y")).collect()
    assert [r.x for r in a] == [3, 3] and [r.y for r in b] == [3, 3, 3]


def test_cached_rules_resolve_against_each_frame(spark):
    ok = adm.rule_columns()["age_ok"]
    one = spark.createDataFrame([(1, 40.0)], "k int, age double").select(ok).collect()
    two = spark.createDataFrame([(2, -1.0, "x")], "k int, age double, other string").select(ok).collect()
    assert one[0][0] is True and two[0][0] is False
