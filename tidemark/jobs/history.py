"""Physician versions: current snapshot, history, change log and merge loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import ntz_literal
from tidemark.jobs.extract import PHYSICIAN_COLUMNS
from tidemark.operators.latest import latest_per_key
from tidemark.operators.merge import merge_with_actions
from tidemark.operators.replay import replay_extracted
from tidemark.plans.store import VersionedTable
from tidemark.session import run_folder
from tidemark.sources.tables import read_source

KEYS = ("tenant", "id")
TRACKED = ["ehr_id", "npi", "first_name", "middle_name", "last_name", "facility_id", "dob", "specialty", "is_active", "created_at"]


def current_physicians(physician: DataFrame) -> DataFrame:
    """Latest captured version per (tenant, id): greatest updated_at, NULL lowest."""
    return latest_per_key(physician, KEYS, ["updated_at"]).select(*PHYSICIAN_COLUMNS)


PHYSICIAN_CURRENT_SNAPSHOT_SQL = """
SELECT id, tenant, ehr_id, npi, first_name, middle_name, last_name, facility_id, dob, specialty, is_active,
       created_at, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY tenant, id ORDER BY updated_at DESC NULLS LAST) AS rn FROM physician)
WHERE rn = 1
"""


def physician_current_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current source physician table."""
    return current_physicians(read_source(spark, source_dir, "physician"))


PHYSICIAN_HISTORY_INTERVALS_SQL = """
WITH v AS (SELECT DISTINCT * FROM physician WHERE updated_at IS NOT NULL)
SELECT tenant, id, ehr_id, npi, first_name, middle_name, last_name, facility_id, dob, specialty, is_active,
       updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY tenant, id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY tenant, id ORDER BY updated_at) IS NULL AS is_current
FROM v
"""


def _versions(spark: SparkSession, source_dir: str) -> DataFrame:
    p = read_source(spark, source_dir, "physician").where(F.col("updated_at").isNotNull())
    # Rows equal in (tenant, id, updated_at) are copies: a plain distinct removes them.
    return p.distinct()


def physician_history_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Physician versions as validity intervals, the latest flagged current."""
    w = Window.partitionBy(*KEYS).orderBy("updated_at")
    nxt = F.lead("updated_at").over(w)
    v = _versions(spark, source_dir).withColumn("valid_to", nxt)
    return v.select(
        "tenant", "id", "ehr_id", "npi", "first_name", "middle_name", "last_name", "facility_id", "dob",
        "specialty", "is_active", F.col("updated_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


PHYSICIAN_CHANGE_LOG_SQL = """
WITH v AS (SELECT DISTINCT * FROM physician WHERE updated_at IS NOT NULL),
l AS (
  SELECT v.*, lag(updated_at) OVER w AS prev_ts,
         lag(ehr_id) OVER w AS p_ehr_id, lag(npi) OVER w AS p_npi, lag(first_name) OVER w AS p_first_name,
         lag(middle_name) OVER w AS p_middle_name, lag(last_name) OVER w AS p_last_name,
         lag(facility_id) OVER w AS p_facility_id, lag(dob) OVER w AS p_dob, lag(specialty) OVER w AS p_specialty,
         lag(is_active) OVER w AS p_is_active, lag(created_at) OVER w AS p_created_at,
         row_number() OVER w AS rn
  FROM v WINDOW w AS (PARTITION BY tenant, id ORDER BY updated_at)
)
SELECT tenant, id, updated_at, prev_ts AS previous_updated_at,
       list_filter([
         CASE WHEN ehr_id IS DISTINCT FROM p_ehr_id THEN 'ehr_id' END,
         CASE WHEN npi IS DISTINCT FROM p_npi THEN 'npi' END,
         CASE WHEN first_name IS DISTINCT FROM p_first_name THEN 'first_name' END,
         CASE WHEN middle_name IS DISTINCT FROM p_middle_name THEN 'middle_name' END,
         CASE WHEN last_name IS DISTINCT FROM p_last_name THEN 'last_name' END,
         CASE WHEN facility_id IS DISTINCT FROM p_facility_id THEN 'facility_id' END,
         CASE WHEN dob IS DISTINCT FROM p_dob THEN 'dob' END,
         CASE WHEN specialty IS DISTINCT FROM p_specialty THEN 'specialty' END,
         CASE WHEN is_active IS DISTINCT FROM p_is_active THEN 'is_active' END,
         CASE WHEN created_at IS DISTINCT FROM p_created_at THEN 'created_at' END
       ], lambda x: x IS NOT NULL) AS changed_columns
FROM l WHERE rn > 1
"""


def physician_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per version after the first, the columns that changed from the previous version."""
    w = Window.partitionBy(*KEYS).orderBy("updated_at")
    v = _versions(spark, source_dir)
    changes = [F.when(~F.col(c).eqNullSafe(F.lag(c).over(w)), F.lit(c)) for c in TRACKED]
    out = v.select(
        "tenant", "id", "updated_at",
        F.lag("updated_at").over(w).alias("previous_updated_at"),
        F.array_compact(F.array(*changes)).alias("changed_columns"),
    )
    return out.where(F.col("previous_updated_at").isNotNull())


MERGE_CUT = dt.datetime(2024, 6, 1)

MERGE_PHYSICIAN_INTO_TARGET_SQL = """
WITH t AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant, id ORDER BY updated_at DESC NULLS LAST) AS rn
    FROM physician WHERE updated_at <= TIMESTAMP '2024-06-01 00:00:00' OR updated_at IS NULL) WHERE rn = 1
), b AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant, id ORDER BY updated_at DESC NULLS LAST) AS rn
    FROM physician WHERE updated_at > TIMESTAMP '2024-06-01 00:00:00') WHERE rn = 1
)
SELECT b.tenant, b.id, b.ehr_id, b.npi, b.first_name, b.middle_name, b.last_name, b.facility_id, b.dob,
       b.specialty, b.is_active, b.created_at, b.updated_at,
       CASE WHEN EXISTS (SELECT 1 FROM t WHERE t.tenant = b.tenant AND t.id = b.id) THEN 'updated' ELSE 'inserted' END AS action
FROM b
UNION ALL
SELECT t.tenant, t.id, t.ehr_id, t.npi, t.first_name, t.middle_name, t.last_name, t.facility_id, t.dob,
       t.specialty, t.is_active, t.created_at, t.updated_at, 'kept'
FROM t WHERE NOT EXISTS (SELECT 1 FROM b WHERE t.tenant = b.tenant AND t.id = b.id)
"""


def merge_physician_into_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the physician versions after 2024-06-01 into the state as of that cut.

    The target is a versioned table: the state at the cut is written first, then the
    merged state as the next version, so readers see one or the other, never a mix.
    """
    p = read_source(spark, source_dir, "physician")
    cut = ntz_literal(MERGE_CUT)
    target_table = VersionedTable(spark, run_folder(spark, "merge-physician-target"))
    target_table.write(current_physicians(p.where((F.col("updated_at") <= cut) | F.col("updated_at").isNull())))
    batch = p.where(F.col("updated_at") > cut)
    merged = merge_with_actions(target_table.read(), batch, KEYS, ["updated_at"])
    columns = ["tenant", "id"] + [c for c in PHYSICIAN_COLUMNS if c not in KEYS] + ["action"]
    target_table.write(merged.select(*columns))
    return target_table.read()


MERGE_ROUNDS_PHYSICIAN_SQL = """
SELECT tenant, id, ehr_id, npi, first_name, middle_name, last_name, facility_id, dob, specialty, is_active,
       created_at, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY tenant, id ORDER BY updated_at DESC NULLS LAST) AS rn
      FROM physician WHERE updated_at IS NULL OR updated_at < TIMESTAMP '2025-01-02 00:00:00')
WHERE rn = 1
"""

MERGE_ROUNDS = (dt.date(2023, 1, 2), dt.date(2025, 1, 2))


def merge_rounds_physician(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final landing table after daily merge loads of physician versions per tenant."""
    p = read_source(spark, source_dir, "physician")
    flagged = replay_extracted(p, "updated_at", F.col("updated_at"), *MERGE_ROUNDS)
    taken = flagged.where(F.col("_extracted")).drop("_extracted")
    out = latest_per_key(taken, KEYS, ["updated_at"])
    return out.select("tenant", "id", *[c for c in PHYSICIAN_COLUMNS if c not in KEYS])


LATEST_MEASUREMENT_PER_PATIENT_SQL = """
SELECT tenant, patient_id, id, measure_code, score, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY tenant, patient_id ORDER BY created_at DESC NULLS LAST, id DESC) AS rn
      FROM measurement)
WHERE rn = 1
"""


def latest_measurement_per_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest measurement per tenant and patient (greatest created_at, then id)."""
    m = read_source(spark, source_dir, "measurement")
    return latest_per_key(m, ("tenant", "patient_id"), ["created_at", "id"], ["id", "measure_code", "score", "created_at"])


INCREMENTAL_ROUNDS = (dt.date(2023, 1, 2), dt.date(2025, 4, 1))


def incremental_rounds_missed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurement rows no daily incremental round ever takes (late arrivals, NULL cursors)."""
    m = read_source(spark, source_dir, "measurement").select("id", "tenant", "created_at", "received_at")
    flagged = replay_extracted(m, "created_at", F.col("received_at"), *INCREMENTAL_ROUNDS)
    return flagged.where(~F.col("_extracted")).select("id", "tenant", "created_at", "received_at")
