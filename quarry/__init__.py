"""quarry: data-quality and ETL operators for Spark.

The library checks tables and file deliveries against declarative rules, cleans and
enriches their rows, quarantines bad records, removes duplicates deterministically,
audits its own output and publishes results with findings and run summaries.

Layout:

* ``quarry.functions`` builds ``Column`` expressions (parsing, trimming, bucketing).
* ``quarry.sources`` reads tables, file listings, CSV content and the processing ledger.
* ``quarry.operators`` turns ``DataFrame`` into ``DataFrame``: rules, enrichment,
  deduplication and audits.
* ``quarry.sinks`` writes Parquet, CSV and JSON outputs and reads them back.
* ``quarry.plans`` composes the operators into the monthly trip job and the
  admission delivery job, and exposes every named query as ``fn(spark, data_dir)``.
* ``quarry.streaming`` runs the delivery job on files as they arrive.
"""

__version__ = "0.1.0"
