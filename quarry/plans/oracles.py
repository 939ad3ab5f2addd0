"""Reference SQL (DuckDB dialect) stating what several named queries return.

Each statement computes one query's result over views named after the tables;
the tests compare the Spark query with it. The statements are top-level
constants of the query modules, beside the code they specify.
"""

from __future__ import annotations


def oracle_sql() -> dict[str, str]:
    from quarry.plans import admission_queries, file_queries, stay_queries, trip_queries

    out: dict[str, str] = {}
    for module in (trip_queries, admission_queries, file_queries, stay_queries):
        out.update(getattr(module, "REFERENCE_SQL", {}))
    return out
