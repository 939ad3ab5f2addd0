"""Named queries on the stays that all deliveries together publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import stays
from quarry.operators.deliveries import DeliveryFrames
from quarry.plans import admission_queries as admissions
from quarry.plans.admission_queries import delivery_frames
from quarry.sinks import register
from quarry.workspace import fresh_dir, work_root


def _stays(spark: SparkSession, data_dir: str) -> DataFrame:
    work_root(spark)
    return stays.current_stays(delivery_frames(spark, data_dir).materialized().published)


def readmissions_within_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each stay follows an earlier one within 30 days, beside the delivered flag."""
    return stays.readmissions(_stays(spark, data_dir))


def ward_daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients present, admitted and discharged per ward and day."""
    return stays.ward_census(_stays(spark, data_dir))


def _registered(spark: SparkSession, done: DeliveryFrames, root: str | None) -> DataFrame:
    """Merge all deliveries into a register and read its current records."""
    at = root or fresh_dir(spark, "admissions", "register")
    register.create(spark, at)
    register.merge(spark, at, done.validation.select("source_file"), done.published)
    return register.current(register.stored(spark, at))


def admission_register(spark: SparkSession, data_dir: str, register_root: str | None = None) -> DataFrame:
    """The current record of every stay, from the register that all deliveries are merged into."""
    work_root(spark)
    return _registered(spark, delivery_frames(spark, data_dir).materialized(), register_root)


def patient_care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's touching stays as episodes of care, so that a transfer is no readmission."""
    return stays.care_episodes(admission_register(spark, data_dir))


def admission_line_fate(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every delivered line, and which line took its place."""
    work_root(spark)
    frames = delivery_frames(spark, data_dir)
    done = frames.materialized()
    return stays.line_fate(frames.flagged, admissions.ORDER, done.audit, _registered(spark, done, None))


# ---- reference SQL (DuckDB) -------------------------------------------------------
# Each statement states what the query of the same name returns, over a view ``admission_rows``.

ADMISSION_REGISTER_SQL = f"""
SELECT patient_id, admission_date, discharge_date, arg_max(row_id, source_file) AS row_id, max(source_file) AS source_file,
       arg_max(diagnosis, source_file) AS diagnosis, arg_max(ward, source_file) AS ward,
       arg_max(doctor_id, source_file) AS doctor_id, arg_max(cost_eur, source_file) AS cost_eur,
       arg_max(readmission, source_file) AS readmission, count(DISTINCT source_file) AS deliveries,
       count(DISTINCT (diagnosis, ward, doctor_id, cost_eur)) > 1 AS corrected
FROM ({admissions.ADMISSIONS_DELIVERY_RUN_SQL}) GROUP BY ALL"""
ADMISSION_LINE_FATE_SQL = f"""
WITH ranked AS (
  SELECT *, first_value(row_id) OVER (PARTITION BY valid, source_file, patient_id, admission_date, discharge_date
                                      ORDER BY line_no, row_id) AS kept
  FROM ({admissions.FLAGGED_SQL})),
now AS (
  SELECT f.*, a.passed, r.row_id AS current_id
  FROM ranked f JOIN ({admissions.ADMISSIONS_AUDIT_SQL}) a USING (source_file)
  LEFT JOIN ({ADMISSION_REGISTER_SQL}) r ON r.patient_id = f.patient_id
   AND r.admission_date = strftime(f.admission_date, '%Y-%m-%d') AND r.discharge_date = strftime(f.discharge_date, '%Y-%m-%d'))
SELECT row_id, source_file, line_no,
       CASE WHEN NOT valid THEN 'quarantined' WHEN kept <> row_id THEN 'duplicate' WHEN NOT passed THEN 'withheld'
            WHEN current_id <> row_id THEN 'superseded' ELSE 'current' END AS fate,
       CASE WHEN NOT valid THEN NULL WHEN kept <> row_id THEN kept WHEN passed AND current_id <> row_id THEN current_id END
         AS successor_row_id
FROM now"""

PATIENT_CARE_EPISODES_SQL = f"""
WITH stays AS (SELECT * FROM ({ADMISSION_REGISTER_SQL})),
begins AS (
  SELECT DISTINCT patient_id, admission_date AS episode_start FROM stays s
  WHERE NOT EXISTS (SELECT 1 FROM stays o WHERE o.patient_id = s.patient_id
                    AND o.admission_date < s.admission_date AND o.discharge_date >= s.admission_date)),
episodes AS (
  SELECT s.patient_id, max(b.episode_start) AS episode_start, any_value(s.discharge_date) AS discharge_date,
         any_value(s.ward) AS ward, any_value(s.cost_eur) AS cost_eur
  FROM stays s JOIN begins b ON b.patient_id = s.patient_id AND b.episode_start <= s.admission_date
  GROUP BY s.patient_id, s.admission_date, s.discharge_date),
summed AS (
  SELECT patient_id, episode_start, max(discharge_date) AS episode_end, count(*) AS stays, count(DISTINCT ward) AS wards,
         sum(cost_eur) AS cost_eur
  FROM episodes GROUP BY ALL)
SELECT *, CAST(CAST(episode_start AS DATE) - CAST(lag(episode_end) OVER (PARTITION BY patient_id ORDER BY episode_start) AS DATE)
               AS INT) AS days_since_previous
FROM summed"""

REFERENCE_SQL = {
    "patient_care_episodes": PATIENT_CARE_EPISODES_SQL, "admission_register": ADMISSION_REGISTER_SQL, "admission_line_fate": ADMISSION_LINE_FATE_SQL}
