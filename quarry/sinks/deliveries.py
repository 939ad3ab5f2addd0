"""Per-delivery outputs: clean and quarantine CSV, JSON run summary, ledger records.

Each output is one dataset partitioned by run and delivery
(``run=<run id>/delivery=<file name>``); typed rows, which only jobs read, have one folder
for a whole run. A run only writes folders of its own, and its
last ledger records say that it counts. Readers follow the ledger (``live``), so a rerun
replaces all outputs of a delivery at once, also those that it no longer has, and until
then the earlier run stays in force. A replayed micro-batch writes the same folders again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import escape_formula
from quarry.sinks.folders import mounted, write_lines
from quarry.sources.ledger import last_finished

DELIVERY_COLUMN = "delivery"
RUN_COLUMN = "run"
#: What one task writes at most: making a folder takes far longer than filling it.
FOLDERS_PER_TASK = 100
ROWS_PER_TASK = 1_000_000

# CSV as RFC 4180 expects it: quotes doubled, white space kept, NULL as an empty
# field and the empty string as "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("sha256", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("event_at", T.TimestampType()),
        T.StructField("archive_path", T.StringType()),
        T.StructField("clean_path", T.StringType()),
        T.StructField("quarantine_path", T.StringType()),
        T.StructField("summary_path", T.StringType()),
    ]
)
#: Records of this library also tell why a run failed, and name its folders and file version.
RECORD_SCHEMA = T.StructType(
    [
        *LEDGER_SCHEMA.fields,
        T.StructField("reason", T.StringType()),
        T.StructField(DELIVERY_COLUMN, T.StringType()),
        T.StructField("version", T.LongType()),
    ]
)


def delivery_name(source_file: Column) -> Column:
    """Folder value of a delivery: its file's base name, encoded so that no two names clash."""
    return F.url_encode(F.substring_index(source_file, "/", -1))


def escape_text(df: DataFrame) -> DataFrame:
    """Formula escaping on every string column; numbers, dates and booleans are untouched."""
    return df.select(
        *[
            escape_formula(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) and f.name != "source_file"
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_tasks(deliveries: int, rows: int) -> int:
    """How many tasks share the writing of so many deliveries with so many rows."""
    return max(1, -(-deliveries // FOLDERS_PER_TASK), -(-rows // ROWS_PER_TASK))


def _write_folders(df: DataFrame, path: str, run: int, tasks: int, line: Column, kind: str, options: dict[str, str]) -> None:
    """Write one folder per delivery into the folder of the run, which replaces an earlier one.

    Rows are clustered by delivery, so each folder gets one file, or one for every
    ``ROWS_PER_TASK`` lines of a big delivery. The number of tasks is given, as small
    deliveries would otherwise be merged by size until one task makes all folders.
    ``line`` is a row as Spark writes it in format ``kind`` with ``options``.
    """
    folder = f"{path}/{RUN_COLUMN}={run}"
    local = mounted(df.sparkSession, folder)
    keys = [F.col(DELIVERY_COLUMN)]
    if "line_no" in df.columns:
        keys.append(F.floor(F.col("line_no") / ROWS_PER_TASK))
    dealt = df.repartition(tasks, *keys)
    # On a mounted disk Spark only makes the empty folder of the run; tasks fill it.
    by_spark = dealt if local is None else df.limit(0)
    by_spark.write.mode("overwrite").partitionBy(DELIVERY_COLUMN).options(**options).format(kind).save(folder)
    if local is not None:
        header = ",".join(c for c in df.columns if c != DELIVERY_COLUMN) + "\n" if options.get("header") == "true" else ""
        write_lines(dealt.sortWithinPartitions(DELIVERY_COLUMN).select(DELIVERY_COLUMN, line.alias("line")), local, header, f".{kind}")


def _named(df: DataFrame) -> DataFrame:
    return df.withColumn(DELIVERY_COLUMN, delivery_name(F.col("source_file")))


def write_csv(df: DataFrame, path: str, run: int = 0, tasks: int = 1) -> None:
    """Headed CSV, formula-escaped."""
    line = F.to_csv(F.struct(*df.columns), CSV_WRITE_OPTIONS)
    _write_folders(_named(escape_text(df)), path, run, tasks, line, "csv", CSV_WRITE_OPTIONS)


def write_parquet(df: DataFrame, path: str, run: int = 0) -> None:
    """Typed rows of all deliveries of a run, clustered by delivery, Snappy Parquet."""
    (
        _named(df).withColumn(RUN_COLUMN, F.lit(run).cast("long"))
        .hint("rebalance", DELIVERY_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(RUN_COLUMN)
        .parquet(path)
    )


def write_summary(summary: DataFrame, path: str, counters: list[str], run: int = 0, tasks: int = 1) -> None:
    """One JSON object per delivery holding exactly the integer counters."""
    rows = _named(summary).select(DELIVERY_COLUMN, *counters)
    _write_folders(rows, path, run, tasks, F.to_json(F.struct(*counters)), "json", {})


def _in_force(df: DataFrame, live: DataFrame | None) -> DataFrame:
    """Rows of the runs in force; of every run if ``live`` is not given."""
    if live is not None:
        # One short row per path, like the list of folders that any reader needs.
        runs = F.broadcast(live.select(DELIVERY_COLUMN, RUN_COLUMN))
        df = df.withColumn(RUN_COLUMN, F.col(RUN_COLUMN).cast("long")).join(
            runs, [DELIVERY_COLUMN, RUN_COLUMN], "left_semi"
        )
    return df.drop(RUN_COLUMN)


def _folder_value(group: int) -> Column:
    """The run (1) or delivery (2) whose folder holds a row's file."""
    folders = f"/{RUN_COLUMN}=([^/]*)/{DELIVERY_COLUMN}=([^/]*)/[^/]*$"
    value = F.regexp_extract("_metadata.file_path", folders, group)
    for _ in range(2):  # encoded as the name of a folder, then as part of an address
        value = F.url_decode(F.replace(value, F.lit("+"), F.lit("%2B")))
    return F.nullif(value, F.lit("__HIVE_DEFAULT_PARTITION__"))


def _read_folders(
    spark: SparkSession, path: str, kind: str, schema: T.StructType, live: DataFrame | None, options: dict[str, str]
) -> DataFrame:
    """Rows in force of a dataset with a folder for each run and delivery, with their ``delivery``.

    Run and delivery are taken from the paths of the files. As partitions, the driver would
    resolve them in a time that grows with the square of their number.
    """
    rows = spark.read.format(kind).options(recursiveFileLookup="true", **options).schema(schema).load(path)
    rows = rows.select("*", _folder_value(2).alias(DELIVERY_COLUMN), _folder_value(1).alias(RUN_COLUMN))
    if live is not None:
        # Known beforehand, so that files of other runs are not opened.
        runs = [str(r[0]) for r in live.select(RUN_COLUMN).distinct().collect()]
        rows = rows.where(F.col(RUN_COLUMN).isin(runs))
    return _in_force(rows, live)


def _fields(names: list[str], kind: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(c, kind) for c in names])


def read_parquet(spark: SparkSession, path: str, schema: T.StructType, live: DataFrame | None = None) -> DataFrame:
    """Read typed rows back with their own schema."""
    # Naming the other columns too lets an empty dataset be read.
    full = T.StructType([*schema.fields, *_fields([DELIVERY_COLUMN, RUN_COLUMN], T.StringType())])
    return _in_force(spark.read.schema(full).parquet(path), live).select(*[f.name for f in schema.fields])


def read_csv(spark: SparkSession, path: str, columns: list[str], live: DataFrame | None = None) -> DataFrame:
    """Read written CSV back as text, with the folder of each row's delivery."""
    return _read_folders(spark, path, "csv", _fields(columns, T.StringType()), live, CSV_READ_OPTIONS)


def read_csv_exact(spark: SparkSession, path: str, columns: list[str], live: DataFrame | None = None) -> DataFrame:
    """Read written CSV back as text, exactly: NULL stays NULL and '' stays ''.

    Spark's CSV reader turns a quoted empty field into NULL, so the files are read
    whole and parsed with the library's own RFC 4180 expressions instead.
    """
    from quarry.sources.files import csv_fields, csv_records

    text = _read_folders(spark, path, "text", _fields(["value"], T.StringType()), live, {"wholetext": "true"})
    records = text.select(DELIVERY_COLUMN, F.posexplode(csv_records(F.col("value"))).alias("_i", "_r"))
    data = records.where(F.col("_i") > 0).select(
        DELIVERY_COLUMN, csv_fields(F.col("_r"), empty_as_null=True).alias("_f")
    )
    return data.select(
        DELIVERY_COLUMN, *[F.get(F.col("_f"), i).alias(c) for i, c in enumerate(columns)]
    )


def read_summary_text(spark: SparkSession, path: str, live: DataFrame | None = None) -> DataFrame:
    """Written summaries as (JSON text, delivery) lines."""
    return _read_folders(spark, path, "text", _fields(["value"], T.StringType()), live, {})


def read_summary(spark: SparkSession, path: str, counters: list[str], live: DataFrame | None = None) -> DataFrame:
    """Written summaries as one row of counters for each delivery."""
    return _read_folders(spark, path, "json", _fields(counters, T.LongType()), live, {})


def ledger_records(
    deliveries: DataFrame,
    status: Column,
    batch_id: int,
    paths: dict[str, Column] | None = None,
) -> DataFrame:
    """Ledger rows for deliveries (``source_file`` plus optional fingerprint columns).

    A ``path`` column names the file where ``source_file`` names one version of it, and
    ``file_id`` the version. ``reason`` tells why a run failed.
    """
    cols = set(deliveries.columns)
    path = F.coalesce("path", "source_file") if "path" in cols else F.col("source_file")

    def col_or_null(name: str, dtype: str) -> Column:
        return F.col(name).cast(dtype) if name in cols else F.lit(None).cast(dtype)

    paths = paths or {}
    rec = deliveries.select(
        path.alias("path"),
        F.substring_index(path, "/", -1).alias("name"),
        col_or_null("size_bytes", "long").alias("size_bytes"),
        col_or_null("modified_at", "timestamp").alias("modified_at"),
        col_or_null("sha256", "string").alias("sha256"),
        status.alias("status"),
        F.current_timestamp().alias("event_at"),
        *[
            (paths[k] if k in paths else F.lit(None).cast("string")).alias(k)
            for k in ("archive_path", "clean_path", "quarantine_path", "summary_path")
        ],
        col_or_null("reason", "string").alias("reason"),
        delivery_name(F.col("source_file")).alias("delivery"),
        col_or_null("file_id", "long").alias("version"),
    )
    entry = F.xxhash64(F.lit(batch_id), F.col("path"), F.col("status"), F.col("sha256"), F.col("version"))
    return rec.select(
        entry.alias("entry_id"),
        F.lit(batch_id).cast("long").alias("batch_id"),
        *[f.name for f in RECORD_SCHEMA.fields[2:]],
    )


def append_ledger(records: DataFrame, path: str) -> None:
    """Append records; readers take the latest state per fingerprint."""
    records.select(*[f.name for f in RECORD_SCHEMA.fields]).write.mode("append").parquet(path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def live(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The run in force for each path: its last finished one, with ``delivery`` and ``run``."""
    return last_finished(read_ledger(spark, ledger_path)).withColumnRenamed("batch_id", RUN_COLUMN)
