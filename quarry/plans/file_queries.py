"""Named queries over delivered files and the ledger: each is ``fn(spark, data_dir, ...)``.

They read ``admission_files`` (one row per file version found in the landing
folder, with its text) and ``delivery_ledger`` (records of earlier runs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import admissions as adm
from quarry.operators.redelivery import redeliveries
from quarry.plans import admissions as runner
from quarry.plans import files as plan
from quarry.sources import files as src
from quarry.sources import ledger as led
from quarry.sources.tables import read_table
from quarry.workspace import fresh_dir, job_dir, work_root

FILES = "admission_files"
LEDGER = "delivery_ledger"


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FILES)


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LEDGER)


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path, name, extension, size, modification time and SHA-256 of every file version."""
    return src.manifest(_files(spark, data_dir))


def eligible_files(spark: SparkSession, data_dir: str, as_of: str = src.DEFAULT_AS_OF) -> DataFrame:
    """Files ready to process at ``as_of``, oldest first."""
    e = src.eligible(_files(spark, data_dir), as_of)
    return e.select("file_id", "path", "modified_at", "size_bytes", "pick_order")


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and normalised header names of every file, with collisions flagged."""
    return src.header_names(_files(spark, data_dir))


def read_admission_csv(spark: SparkSession, data_dir: str, as_of: str = src.DEFAULT_AS_OF) -> DataFrame:
    """Records of readable eligible files, cells bound by header name; over-long records left out."""
    files = _files(spark, data_dir)
    rows = plan.read_rows(src.with_content(src.eligible(files, as_of, ordered=False), files))
    return rows.where(F.col("record_ok")).select(
        "file_id", "source_file", "line_no", *adm.REQUIRED_COLUMNS
    )


def file_rejections(
    spark: SparkSession,
    data_dir: str,
    as_of: str = src.DEFAULT_AS_OF,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Current file versions that cannot be processed, with the first reason.

    Each one is also recorded as ``failed`` in the ledger; the list is checkpointed
    first, so the records and the result are the same rows.
    """
    work_root(spark)
    files = _files(spark, data_dir)
    rejected = plan.rejections(files, as_of).checkpoint(eager=True)
    ledger = ledger_dir or job_dir(spark, "admissions", "files", "ledger")
    plan.record_rejections(files, rejected, ledger)
    return rejected


def pending_deliveries(spark: SparkSession, data_dir: str, as_of: str = src.DEFAULT_AS_OF) -> DataFrame:
    """Eligible files whose fingerprint has no successful run, with the reason."""
    e = src.eligible(_files(spark, data_dir), as_of, ordered=False)
    return led.pending(e, _ledger(spark, data_dir)).select("file_id", "path", "sha256", "reason")


def latest_delivery_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest processing state of each fingerprint in the ledger."""
    return led.latest_state(_ledger(spark, data_dir)).drop("picks")


def stalled_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints whose last run stopped after being picked or failed."""
    return led.stalled(_ledger(spark, data_dir))


def redelivered_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same bytes under another name, and new bytes under a name used before."""
    return redeliveries(src.manifest(_files(spark, data_dir)))


def admissions_file_ingest(
    spark: SparkSession,
    data_dir: str,
    as_of: str = src.DEFAULT_AS_OF,
    output_root: str | None = None,
) -> DataFrame:
    """Read eligible files by their own headers, run the delivery job, return published rows."""
    outputs = runner.DeliveryOutputs(output_root or job_dir(spark, "admissions", "files"))
    files = _files(spark, data_dir)
    m = src.current_versions(src.manifest(files), as_of)
    reason = src.eligibility_reason(m, as_of)
    not_listed = m.where(reason.isNotNull()).select("file_id", "path", reason.alias("reason"))
    plan.record_rejections(files, not_listed, outputs.ledger)
    e = src.with_content(src.eligible(files, as_of, ordered=False), files)
    published, _ = plan.ingest(spark, e, outputs)
    return published


def admissions_sweep(
    spark: SparkSession,
    data_dir: str,
    as_of: str = src.DEFAULT_AS_OF,
    output_root: str | None = None,
) -> DataFrame:
    """Process eligible files not yet succeeded with the same fingerprint; status per file."""
    outputs = runner.DeliveryOutputs(output_root or job_dir(spark, "admissions", "sweep"))
    return plan.sweep(spark, _files(spark, data_dir), _ledger(spark, data_dir), outputs, as_of)


def admissions_redelivery_run(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Process every version of each landed file, later ones replacing the outputs of earlier ones."""
    outputs = runner.DeliveryOutputs(output_root or fresh_dir(spark, "admissions", "redeliveries"))
    return plan.redeliveries(spark, _files(spark, data_dir), outputs)


def admission_file_accounting(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """What became of every record of every landed file, and why a file publishes nothing."""
    outputs = runner.DeliveryOutputs(output_root or fresh_dir(spark, "admissions", "accounting"))
    return plan.accounting(spark, _files(spark, data_dir), outputs)


#: The first instant of each month after the first deliveries.
MONTHLY = [f"{2025 + month // 12}-{month % 12 + 1:02d}-01 00:00:00" for month in range(1, 13)]


def admissions_repeated_sweeps(
    spark: SparkSession,
    data_dir: str,
    sweeps: list[str] | None = None,
    output_root: str | None = None,
    archive: str = "/landing/admissions/archive",
) -> DataFrame:
    """Sweep the landing folder time after time; each sweep remembers what earlier ones processed."""
    outputs = runner.DeliveryOutputs(output_root or fresh_dir(spark, "admissions", "sweeps"))
    return plan.sweeps(spark, _files(spark, data_dir), _ledger(spark, data_dir), outputs, sweeps or MONTHLY, archive)


# ---- reference SQL (DuckDB) -------------------------------------------------------
# Each statement states what the query of the same name returns, over views
# ``admission_files`` and ``delivery_ledger``, for the default ``as_of``.

_AS_OF = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"
_NAME = "regexp_extract(path, '[^/]*$')"
_EXT = (
    f"CASE WHEN strpos(substr({_NAME}, 2), '.') > 0 "
    f"THEN '.' || lower(regexp_extract({_NAME}, '[^.]*$')) ELSE '' END"
)
FILE_MANIFEST_SQL = f"""
SELECT file_id, path, {_NAME} AS name, {_EXT} AS extension, CAST(strlen(content) AS BIGINT) AS size_bytes,
       modified_at, sha256(content) AS sha256
FROM admission_files"""
_CURRENT = f"""
SELECT * FROM ({FILE_MANIFEST_SQL}) WHERE modified_at <= {_AS_OF}
QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) = 1"""
_ELIGIBLE = f"""
SELECT * FROM ({_CURRENT})
WHERE regexp_replace(path, '/[^/]*$', '') = '/landing/admissions/incoming'
  AND extension = '.csv' AND size_bytes BETWEEN 1 AND 52428800
  AND epoch({_AS_OF}) - epoch(modified_at) >= 15"""
ELIGIBLE_FILES_SQL = f"""
SELECT file_id, path, modified_at, size_bytes,
       CAST(row_number() OVER (ORDER BY modified_at, path, file_id) AS BIGINT) AS pick_order
FROM ({_ELIGIBLE})"""
_FP = "path, modified_at, size_bytes, sha256"
_LEDGER = "SELECT DISTINCT * FROM delivery_ledger"
LATEST_DELIVERY_STATE_SQL = f"""
SELECT l.path, l.modified_at, l.size_bytes, l.sha256, l.status, l.event_at, l.batch_id, l.clean_path,
       CAST(n.records AS BIGINT) AS records
FROM (SELECT * FROM ({_LEDGER})
      QUALIFY row_number() OVER (PARTITION BY {_FP} ORDER BY event_at DESC, entry_id DESC) = 1) l
JOIN (SELECT {_FP}, count(DISTINCT entry_id) AS records FROM ({_LEDGER}) GROUP BY ALL) n
USING (path, modified_at, size_bytes, sha256)"""
STALLED_DELIVERIES_SQL = f"""
SELECT s.path, s.sha256, s.status, s.event_at, CAST(coalesce(p.picks, 0) AS BIGINT) AS picks
FROM ({LATEST_DELIVERY_STATE_SQL}) s
LEFT JOIN (SELECT {_FP}, count(DISTINCT entry_id) AS picks FROM ({_LEDGER})
           WHERE status = 'picked' GROUP BY ALL) p USING (path, modified_at, size_bytes, sha256)
WHERE s.status IN ('picked', 'failed')"""
PENDING_DELIVERIES_SQL = f"""
SELECT e.file_id, e.path, e.sha256,
       CASE WHEN fp.any_record THEN 'retry' WHEN ps.path IS NOT NULL THEN 'changed' ELSE 'new' END AS reason
FROM ({_ELIGIBLE}) e
LEFT JOIN (SELECT {_FP}, true AS any_record, bool_or(status = 'succeeded') AS done
           FROM delivery_ledger GROUP BY ALL) fp USING (path, modified_at, size_bytes, sha256)
LEFT JOIN (SELECT DISTINCT path FROM delivery_ledger WHERE status = 'succeeded') ps ON ps.path = e.path
WHERE NOT coalesce(fp.done, false)"""
REDELIVERED_CONTENT_SQL = f"""
WITH m AS (SELECT * FROM ({FILE_MANIFEST_SQL}) WHERE size_bytes > 0)
SELECT v.file_id, v.path, 'same_content' AS kind, arg_min(w.file_id, (w.modified_at, w.file_id)) AS earlier_file_id
FROM m v JOIN m w ON w.sha256 = v.sha256 AND w.path <> v.path
 AND (w.modified_at < v.modified_at OR (w.modified_at = v.modified_at AND w.file_id < v.file_id))
GROUP BY v.file_id, v.path
UNION ALL
SELECT v.file_id, v.path, 'new_content' AS kind, arg_max(w.file_id, (w.modified_at, w.file_id)) AS earlier_file_id
FROM m v JOIN m w ON w.path = v.path AND w.sha256 <> v.sha256
 AND (w.modified_at < v.modified_at OR (w.modified_at = v.modified_at AND w.file_id < v.file_id))
GROUP BY v.file_id, v.path"""

REFERENCE_SQL = {
    "file_manifest": FILE_MANIFEST_SQL,
    "eligible_files": ELIGIBLE_FILES_SQL,
    "latest_delivery_state": LATEST_DELIVERY_STATE_SQL,
    "stalled_deliveries": STALLED_DELIVERIES_SQL,
    "pending_deliveries": PENDING_DELIVERIES_SQL,
    "redelivered_content": REDELIVERED_CONTENT_SQL,
}
