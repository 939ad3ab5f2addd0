"""Invariants over the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.plans import admission_queries as aq
from quarry.plans import trip_queries as tq
from quarry.sources.tables import read_table


def test_split_partitions_every_delivery(spark, sf001):
    rows = read_table(spark, sf001, "admission_rows")
    counts = aq.validation_counts(spark, sf001).collect()
    assert all(r.total_rows == r.valid_rows + r.invalid_rows for r in counts)
    assert sum(r.total_rows for r in counts) == rows.count()
    flags = aq.split_valid_invalid(spark, sf001)
    assert flags.where(F.col("valid").isNull()).count() == 0
    assert flags.count() == rows.count()


def test_enrichment_and_backfill_keep_rows(spark, sf001):
    trips = read_table(spark, sf001, "taxi_trips")
    assert tq.trip_enrichment(spark, sf001).count() == trips.count()
    gate = {r.source_file: r.passed for r in tq.quality_gate(spark, sf001).collect()}
    passing = [f for f, ok in gate.items() if ok]
    assert tq.trip_backfill(spark, sf001).count() == trips.where(F.col("source_file").isin(passing)).count()


def test_processed_rows_reconcile(spark, sf001):
    summary = aq.run_summary(spark, sf001).collect()
    for r in summary:
        assert r.processed_rows == r.valid_rows - r.duplicates_removed
        assert r.backup_row_count_expected == r.backup_row_count_actual == r.processed_rows
        assert r.invalid_rows_written == r.invalid_rows
