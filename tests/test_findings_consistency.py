"""The findings table repeats exactly the nonzero counts of the check views."""

from __future__ import annotations

from quarry.plans import trip_queries as tq


def test_findings_equal_check_counts(spark, sf001):
    found = {(r.source_file, r.check, r.column_name, r.condition): (r.severity, r.affected_rows)
             for r in tq.collect_findings(spark, sf001).collect()}
    expected = {}

    def add(f, sev, check, col, cond, n):
        if n:
            expected[(f, check, col, cond)] = (sev, n)

    for r in tq.check_mandatory_nulls(spark, sf001).collect():
        add(r.source_file, "error", "mandatory_null_check", r.column_name, "null", r.null_rows)
    for r in tq.check_numeric_parse(spark, sf001).collect():
        add(r.source_file, r.severity, "range_check", r.column_name, "unparseable", r.unparseable_rows)
    for r in tq.check_ranges(spark, sf001).collect():
        add(r.source_file, r.severity, "range_check", r.column_name, "below", r.below_rows)
        add(r.source_file, r.severity, "range_check", r.column_name, "above", r.above_rows)
    for r in tq.check_code_sets(spark, sf001).collect():
        add(r.source_file, "warning", "code_set_check", "payment_type", "outside_set", r.payment_type_outside)
        add(r.source_file, "warning", "code_set_check", "RatecodeID", "outside_set", r.ratecode_outside)
        add(r.source_file, "warning", "code_set_check", "store_and_fwd_flag", "outside_set", r.flag_outside)
    for r in tq.check_timestamp_parse(spark, sf001).collect():
        add(r.source_file, "error", "semantic_check", "tpep_pickup_datetime,tpep_dropoff_datetime",
            "unparseable", r.unparseable_cells)
    for r in tq.check_time_order(spark, sf001).collect():
        add(r.source_file, "warning", "time_order_check", "tpep_dropoff_datetime", "reversed", r.dropoff_before_pickup)
        add(r.source_file, "warning", "time_order_check", "tpep_dropoff_datetime", "equal", r.dropoff_equals_pickup)
    for r in tq.check_source_year(spark, sf001).collect():
        add(r.source_file, "warning", "source_year_check", "tpep_pickup_datetime", "wrong_year", r.wrong_year_rows)
    for r in tq.check_total_vs_fare(spark, sf001).collect():
        add(r.source_file, "warning", "total_vs_fare_check", "total_amount", "total_below_fare", r.total_below_fare)
    for r in tq.check_optional_amounts(spark, sf001).collect():
        add(r.source_file, "warning", "optional_amount_check", r.column_name, "null", r.null_rows)
        add(r.source_file, "warning", "optional_amount_check", r.column_name, "unparseable", r.unparseable_rows)
        add(r.source_file, "warning", "optional_amount_check", r.column_name, "negative", r.negative_rows)
    assert found == expected
    gate = {r.source_file: r for r in tq.quality_gate(spark, sf001).collect()}
    for f, g in gate.items():
        errors = [v for k, v in expected.items() if k[0] == f and v[0] == "error"]
        warnings = [v for k, v in expected.items() if k[0] == f and v[0] == "warning"]
        assert g.passed == (not errors)
        assert g.error_findings == len(errors) and g.warning_findings == len(warnings)
        assert g.error_affected_rows == sum(n for _, n in errors)
