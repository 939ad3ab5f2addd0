"""Command line: ``python -m quarry`` locally, or ``spark-submit quarry/__main__.py`` on a cluster.

Examples::

    python -m quarry trip-month --data-dir /data/tables --month 2025-01
    python -m quarry trip-backfill --data-dir /data/tables
    python -m quarry deliveries --data-dir /data/tables --output /lake/admissions
    python -m quarry sweep --data-dir /data/tables --as-of "2026-01-01 00:00:00"
    python -m quarry stream --landing /landing/incoming --output /lake/admissions \\
        --checkpoint /checkpoints/admissions --archive /landing/archive

Session settings (master, ``spark.checkpoint.dir``, shuffle partitions) come
from the environment, as ``spark-submit`` passes them.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="quarry", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    month = sub.add_parser("trip-month", help="validate and publish one monthly trip file")
    month.add_argument("--data-dir", required=True)
    month.add_argument("--month", required=True)
    month.add_argument("--output")
    month.add_argument("--published")
    month.add_argument("--findings")
    month.add_argument("--snapshot-root")
    back = sub.add_parser("trip-backfill", help="validate and publish every monthly trip file")
    back.add_argument("--data-dir", required=True)
    back.add_argument("--output")
    back.add_argument("--findings")
    dl = sub.add_parser("deliveries", help="run the delivery job on landed admission rows")
    dl.add_argument("--data-dir", required=True)
    dl.add_argument("--output")
    sw = sub.add_parser("sweep", help="process landed files not yet processed successfully")
    sw.add_argument("--data-dir", required=True)
    sw.add_argument("--as-of", default="2026-01-01 00:00:00")
    sw.add_argument("--output")
    st = sub.add_parser("stream", help="ingest admission files as they land")
    st.add_argument("--landing", required=True)
    st.add_argument("--output", required=True)
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--archive")
    st.add_argument("--once", action="store_true", help="drain what is there, then stop")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"quarry-{args.command}").getOrCreate()
    if args.command == "trip-month":
        from quarry.plans import trip_queries

        rows = trip_queries.trip_month_run(
            spark, args.data_dir, args.month, args.output, args.published, args.findings, args.snapshot_root
        )
        print(json.dumps({"month": args.month, "published_rows": rows.count()}))
    elif args.command == "trip-backfill":
        from quarry.plans import trip_queries

        rows = trip_queries.trip_backfill(spark, args.data_dir, args.output, args.findings)
        counts = {r.source_file: r["count"] for r in rows.groupBy("source_file").count().collect()}
        print(json.dumps({"published": counts}))
    elif args.command == "deliveries":
        from quarry.plans import admission_queries

        rows = admission_queries.admissions_delivery_run(spark, args.data_dir, args.output)
        print(json.dumps({"published_rows": rows.count()}))
    elif args.command == "sweep":
        from quarry.plans import file_queries

        status = file_queries.admissions_sweep(spark, args.data_dir, args.as_of, args.output)
        print(json.dumps({r.path: r.status for r in status.collect()}))
    elif args.command == "stream":
        from quarry.plans.admissions import DeliveryOutputs
        from quarry.streaming import ingest

        query = ingest.start(
            spark, args.landing, DeliveryOutputs(args.output), args.checkpoint, args.archive,
            available_now=args.once,
        )
        query.awaitTermination()


if __name__ == "__main__":
    main()
