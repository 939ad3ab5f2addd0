"""Each query with reference SQL returns the same rows as DuckDB at sf0.01."""

from __future__ import annotations

import pytest

from quarry.plans import admission_queries, file_queries, stay_queries, trip_queries
from tests.compare import assert_same, duck

CASES = [(m, name) for m in (trip_queries, admission_queries, file_queries, stay_queries) for name in getattr(m, "REFERENCE_SQL", {})]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference(spark, sf001, con, module, name):
    result = getattr(module, name)(spark, sf001)
    assert_same(result, con, module.REFERENCE_SQL[name])
