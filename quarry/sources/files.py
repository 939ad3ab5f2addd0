"""Delivered files as rows: fingerprints, eligibility, and CSV content parsed in Spark.

A file is a row of (``file_id``, ``path``, ``modified_at``, ``content``), as listed
from a landing folder (``spark.read.format("text").option("wholetext", True)`` with
``_metadata`` gives the same shape for real files). Parsing is pure Spark SQL: the
content is split into RFC 4180 records with one regular expression, each record
into fields with another, and fields are bound to columns by the normalised header
name. The work is one row per file until the records are exploded, so files are
parsed in parallel; a file's size is capped before its content is parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.ordinal import with_ordinal
from quarry.functions.text import normalize_name, null_tokens_to_null

DEFAULT_FOLDER = "/landing/admissions/incoming"
DEFAULT_EXTENSION = ".csv"
MAX_FILE_BYTES = 52_428_800
MIN_AGE_SECONDS = 15
MAX_COLUMNS = 200
DEFAULT_AS_OF = "2026-01-01 00:00:00"

# One field. A quote opens a quoted section only at the start of a field; inside
# it "" is a quote and line breaks and commas are data. Characters after the
# closing quote, and quotes inside an unquoted field, are kept as they are.
_FIELD = r'(?:"(?:[^"]++|"")*+"[^,\r\n]*+|[^,\r\n]*+)'
# One record: fields separated by commas, up to a line break outside quotes.
_RECORD = _FIELD + r"(?:," + _FIELD + r")*+"

REJECTION_ORDER = [
    "not_in_folder",
    "extension",
    "empty",
    "too_large",
    "no_rows",
    "too_many_columns",
    "header_collision",
    "missing_columns",
]


def first_record(content: Column) -> Column:
    """The first non-blank record of CSV text, found without splitting the rest."""
    return F.regexp_extract(content, r"^[\r\n]*(" + _RECORD + ")", 1)


def csv_records(content: Column) -> Column:
    """Array of the non-blank records of CSV text (blank lines skipped)."""
    found = F.regexp_extract_all(content, F.lit(_RECORD), 0)
    return F.filter(found, lambda r: r != "")


_QUOTED = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.regexp_extract(field, _QUOTED, 1), '""', '"')
    rest = F.regexp_extract(field, _QUOTED, 2)
    return F.when(field.rlike(_QUOTED), F.concat(inner, rest)).otherwise(field)


def csv_fields(record: Column, empty_as_null: bool = False) -> Column:
    """Array of the unquoted fields of one record.

    With ``empty_as_null`` an empty unquoted field is NULL while a quoted empty
    field ("") stays '', which is how this library's writers tell them apart.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit("," + "(" + _FIELD + ")"), 1)
    if empty_as_null:
        return F.transform(raw, lambda x: F.when(x == "", F.lit(None).cast("string")).otherwise(_unquote(x)))
    return F.transform(raw, _unquote)


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def folder_of(path: Column) -> Column:
    """Everything before the last '/'."""
    return F.regexp_replace(path, r"/[^/]*$", "")


def extension(name: Column) -> Column:
    """Lower-case suffix from the last '.', or '' when no '.' follows the first character."""
    has = F.instr(F.substring(name, 2, 1 << 30), ".") > 0
    return F.when(has, F.concat(F.lit("."), F.lower(F.substring_index(name, ".", -1)))).otherwise(
        F.lit("")
    )


def manifest(files: DataFrame) -> DataFrame:
    """Fingerprint of every file version: name, extension, byte size and SHA-256."""
    name = base_name(F.col("path"))
    return files.select(
        "file_id",
        "path",
        name.alias("name"),
        extension(name).alias("extension"),
        F.octet_length("content").cast("long").alias("size_bytes"),
        "modified_at",
        F.sha2(F.col("content").cast("binary"), 256).alias("sha256"),
    )


def utc_instant(text: str):
    """A 'YYYY-MM-DD HH:MM:SS' time read as UTC, whatever the session time zone."""
    t = text.strip().replace(" ", "T")
    if not (t.endswith("Z") or "+" in t[10:] or "-" in t[10:]):
        t += "Z"
    return F.lit(t).cast("timestamp")


def version_name() -> Column:
    """A name for one version of a path."""
    return F.concat_ws("@", "path", F.unix_micros("modified_at").cast("string"), F.col("file_id").cast("string"))


def current_versions(listing: DataFrame, as_of: str) -> DataFrame:
    """The folder at ``as_of``: per path, its latest version modified by then.

    One aggregation keyed by path; ``max_by`` keeps the row, so repeated versions
    of a path are combined map-side rather than gathered. Pass a narrow listing
    (a manifest, not the file text) so only metadata is shuffled.
    """
    cols = [c for c in listing.columns if c != "path"]
    seen = listing.where(F.col("modified_at") <= utc_instant(as_of))
    latest = seen.groupBy("path").agg(
        F.max_by(F.struct(*cols), F.struct("modified_at", "file_id")).alias("_v")
    )
    return latest.select("path", "_v.*").select(*listing.columns)


def size_reason(max_bytes: int = MAX_FILE_BYTES) -> Column:
    """``empty`` or ``too_large`` for files whose size keeps them from being read, else NULL."""
    return F.when(F.col("size_bytes") < 1, F.lit("empty")).when(F.col("size_bytes") > max_bytes, F.lit("too_large"))


def eligibility_reason(
    m: DataFrame,
    as_of: str,
    folder: str = DEFAULT_FOLDER,
    ext: str = DEFAULT_EXTENSION,
    max_bytes: int = MAX_FILE_BYTES,
) -> Column:
    """First listing-level reason a manifest row cannot be processed, else NULL."""
    return (
        F.when(folder_of(F.col("path")) != F.lit(folder.rstrip("/")), F.lit("not_in_folder"))
        .when(F.col("extension") != F.lit(ext), F.lit("extension"))
        .otherwise(size_reason(max_bytes))
    )


def old_enough(as_of: str, min_age_seconds: int = MIN_AGE_SECONDS) -> Column:
    ready_at = F.col("modified_at") + F.make_dt_interval(secs=F.lit(min_age_seconds))
    return ready_at <= utc_instant(as_of)


def eligible_versions(
    listed: DataFrame,
    as_of: str,
    folder: str = DEFAULT_FOLDER,
    ext: str = DEFAULT_EXTENSION,
    max_bytes: int = MAX_FILE_BYTES,
    min_age_seconds: int = MIN_AGE_SECONDS,
) -> DataFrame:
    """Rows of a manifest that are ready at ``as_of``: the current version of each path."""
    m = current_versions(listed, as_of)
    return m.where(
        eligibility_reason(m, as_of, folder, ext, max_bytes).isNull() & old_enough(as_of, min_age_seconds)
    )


def eligible(
    files: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    folder: str = DEFAULT_FOLDER,
    ext: str = DEFAULT_EXTENSION,
    max_bytes: int = MAX_FILE_BYTES,
    min_age_seconds: int = MIN_AGE_SECONDS,
    ordered: bool = True,
) -> DataFrame:
    """Files ready at ``as_of``: their manifest and ``pick_order`` (1 = oldest).

    The ordering runs on the narrow manifest; use ``with_content`` to add the text.
    Jobs that process every eligible file anyway pass ``ordered=False`` and skip it.
    """
    ok = eligible_versions(manifest(files), as_of, folder, ext, max_bytes, min_age_seconds)
    if not ordered:
        return ok
    return with_ordinal(ok, [F.col("modified_at"), F.col("path"), F.col("file_id")], "pick_order")


def with_content(listed: DataFrame, files: DataFrame) -> DataFrame:
    """Add each listed file version's text back by ``file_id``."""
    return listed.join(files.select("file_id", "content"), "file_id")


def parse_files(files: DataFrame, required: list[str], max_columns: int = MAX_COLUMNS) -> DataFrame:
    """Per file: header facts and the first applicable content-level rejection.

    Adds ``_records`` (non-blank records), ``_names`` (normalised header names),
    ``_pos_<column>`` (1-based header position of each required column, 0 when
    absent) and ``reject`` (NULL when the file is readable).
    """
    recs = csv_records(F.col("content"))
    with_recs = files.withColumn("_records", recs)
    header = csv_fields(F.get(F.col("_records"), 0))
    with_head = with_recs.withColumn(
        "_names",
        F.when(F.size("_records") > 0, F.transform(header, normalize_name)).otherwise(
            F.array().cast("array<string>")
        ),
    )
    names = F.col("_names")
    collide = F.size(F.array_distinct(names)) < F.size(names)
    missing = F.lit(False)
    for c in required:
        missing = missing | ~F.array_contains(names, F.lit(c))
    reject = (
        F.when(F.octet_length("content") == 0, F.lit("empty"))
        .when(F.size("_records") < 2, F.lit("no_rows"))
        .when(F.size(names) > max_columns, F.lit("too_many_columns"))
        .when(collide, F.lit("header_collision"))
        .when(missing, F.lit("missing_columns"))
    )
    out = with_head.withColumn("reject", reject)
    for c in required:
        out = out.withColumn(f"_pos_{c}", F.array_position(names, F.lit(c)).cast("int"))
    return out


def record_counts(files: DataFrame) -> DataFrame:
    """Data records of each file, readable or not, and those with more cells than its header."""
    split = files.select("file_id", csv_records(F.col("content")).alias("lines"))
    width = F.size(csv_fields(F.get("lines", 0)))
    data = F.slice("lines", 2, 1 << 30)
    return split.select(
        "file_id", F.greatest(F.size("lines") - 1, F.lit(0)).cast("long").alias("records"),
        F.size(F.filter(data, lambda r: F.size(csv_fields(r)) > width)).cast("long").alias("over_long"),
    )


def csv_rows(parsed: DataFrame, required: list[str], keep: list[str]) -> DataFrame:
    """One row per data record of readable files, cells bound by header name.

    ``line_no`` is the record number among data records. ``record_ok`` is false for a
    record with more cells than its header. Short records get NULL for missing
    cells; null tokens become NULL; nothing is trimmed.
    """
    readable = parsed.where(F.col("reject").isNull())
    data = readable.select(
        *keep,
        F.size("_names").alias("_width"),
        *[f"_pos_{c}" for c in required],
        F.posexplode(F.slice(F.col("_records"), 2, 1 << 30)).alias("_i", "_record"),
    )
    fields = data.select("*", csv_fields(F.col("_record")).alias("_fields"))
    cells = [
        null_tokens_to_null(F.get(F.col("_fields"), F.col(f"_pos_{c}") - 1)).alias(c)
        for c in required
    ]
    return fields.select(
        *keep,
        (F.col("_i") + 1).cast("long").alias("line_no"),
        *cells,
        (F.size("_fields") <= F.col("_width")).alias("record_ok"),
    )


def header_names(files: DataFrame) -> DataFrame:
    """Header of every non-empty file: position, raw and normalised name, collisions."""
    first = first_record(F.col("content"))
    head = files.where(F.octet_length("content") > 0).select(
        "file_id", F.when(first != "", csv_fields(first)).alias("_h")
    )
    pos = head.where(F.col("_h").isNotNull()).select(
        "file_id", F.posexplode("_h").alias("_p", "raw_name")
    )
    named = pos.select(
        "file_id",
        (F.col("_p") + 1).cast("int").alias("position"),
        "raw_name",
        normalize_name(F.col("raw_name")).alias("column_name"),
    )
    same = Window.partitionBy("file_id", "column_name")
    return named.select("*", (F.count(F.lit(1)).over(same) > 1).alias("collides"))
