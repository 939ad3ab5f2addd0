"""Plans stay on the JVM: no Python UDF or pandas operator in any query's plan."""

from __future__ import annotations

import pytest

from quarry.plans import admission_queries as aq
from quarry.plans import file_queries as fq
from quarry.plans import trip_queries as tq

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
LAZY = [
    (tq, "trip_enrichment"), (tq, "collect_findings"), (tq, "check_ranges"), (tq, "trip_zone_daily_quality"),
    (aq, "clean_admission_cells"), (aq, "quarantine_with_reasons"), (aq, "admissions_processed"),
    (aq, "rule_failure_counts"), (fq, "file_manifest"), (fq, "read_admission_csv"), (fq, "normalize_headers"),
    (fq, "redelivered_content"), (fq, "latest_delivery_state"),
]


@pytest.mark.parametrize("module,name", LAZY, ids=[n for _, n in LAZY])
def test_no_python_in_plan(spark, sf0001, module, name):
    plan = getattr(module, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), name
