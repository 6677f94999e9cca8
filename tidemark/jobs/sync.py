"""Replication jobs over the clinic sources: loads, consolidation and recovery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import ntz_literal
from tidemark.jobs import extract as ex_jobs
from tidemark.jobs.extract import MEASUREMENT, PHYSICIAN
from tidemark.jobs.metadata import SOURCE_DATABASE, clinic_specs
from tidemark.operators import extract as ex
from tidemark.operators.consolidate import preview
from tidemark.plans.enrichment import enriched, run_enrichment
from tidemark.plans.catalog import TableSpec, spec_for
from tidemark.plans.sync import SyncInterrupted, Warehouse, sync_tables, with_tenants
from tidemark.session import run_folder
from tidemark.sources.tables import STATUS_SCHEMA, read_checked, read_source

FACILITY = ("core", "facility")


def _sources(spark: SparkSession, source_dir: str, specs: list[TableSpec], received_before: dt.datetime | None = None):
    out = {}
    for s in specs:
        df = read_checked(spark, source_dir, s.table)
        if received_before is not None and "received_at" in df.columns:
            df = df.where(F.col("received_at") < ntz_literal(received_before))
        out[(s.schema, s.table)] = df
    return out


def _run(spark: SparkSession, source_dir: str, specs: list[TableSpec], warehouse: Warehouse | None = None, **kwargs):
    warehouse = warehouse or Warehouse(spark, run_folder(spark, "sync"), SOURCE_DATABASE)
    status = kwargs.pop("initial_status", None)
    if status is None:
        status = read_source(spark, source_dir, "processing_status")
    summary = sync_tables(warehouse, specs, _sources(spark, source_dir, specs, kwargs.pop("received_before", None)), status, **kwargs)
    return warehouse, summary


def _one(spark: SparkSession, source_dir: str, table: tuple[str, str]) -> tuple[Warehouse, TableSpec]:
    spec = spec_for(clinic_specs(spark, source_dir), *table)
    warehouse, _ = _run(spark, source_dir, [spec])
    return warehouse, spec


def sync_facility_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load of facility per load tenant; the tenants' landing tables with a tenant column."""
    warehouse, spec = _one(spark, source_dir, FACILITY)
    return warehouse.read_landing(spec)


def sync_physician_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge load of physician per tenant; the landed rows with their tenant."""
    warehouse, spec = _one(spark, source_dir, PHYSICIAN)
    return warehouse.read_landing(spec)


def sync_measurement_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incremental load of measurement per tenant; the landed rows with their tenant."""
    warehouse, spec = _one(spark, source_dir, MEASUREMENT)
    return warehouse.read_landing(spec)


def consolidate_facility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consolidated facility table after a full load of its tenants."""
    warehouse, spec = _one(spark, source_dir, FACILITY)
    return warehouse.consolidated(spec).read()


def consolidate_physician(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consolidated physician table after a merge load of its tenants."""
    warehouse, spec = _one(spark, source_dir, PHYSICIAN)
    return warehouse.consolidated(spec).read()


def consolidate_measurement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consolidated measurement table after an incremental load of its tenants."""
    warehouse, spec = _one(spark, source_dir, MEASUREMENT)
    return warehouse.consolidated(spec).read()


def preview_consolidated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Any five rows of the consolidated facility table."""
    return preview(consolidate_facility(spark, source_dir), 5)


def consolidate_single_tenant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consolidation of measurement with north alone: its landed rows pass through, repeats kept."""
    spec = with_tenants(spec_for(clinic_specs(spark, source_dir), *MEASUREMENT), ["north"], ["north"])
    warehouse, _ = _run(spark, source_dir, [spec])
    return warehouse.consolidated(spec).read()


def sync_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole replication of clinicdb: every selected table, every load tenant, then consolidation."""
    _, summary = _run(spark, source_dir, clinic_specs(spark, source_dir))
    return summary


def resume_sync_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """A run stopped between the measurement data write and its checkpoint write, then rerun."""
    specs = clinic_specs(spark, source_dir)
    warehouse = Warehouse(spark, run_folder(spark, "sync-resume"), SOURCE_DATABASE)
    try:
        _run(spark, source_dir, specs, warehouse, stop_before_status=MEASUREMENT)
    except SyncInterrupted:
        pass
    _, summary = _run(spark, source_dir, specs, warehouse)
    return summary.select("tenant", "source_schema", "source_table", "rows_landed", "checkpoint_after")


def replay_sync_no_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """A second complete run on unchanged sources; its summary."""
    specs = clinic_specs(spark, source_dir)
    warehouse, _ = _run(spark, source_dir, specs)
    _, summary = _run(spark, source_dir, specs, warehouse)
    return summary


ROUND_ONE_CUT = dt.datetime(2024, 7, 1)


def refresh_consolidated_two_rounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two incremental rounds of measurement for north and summit, consolidating after each.

    Round one sees the source as it stood at the cut (rows received before it) and
    starts without checkpoints; round two sees everything.
    """
    spec = with_tenants(spec_for(clinic_specs(spark, source_dir), *MEASUREMENT), ["north", "summit"], ["north", "summit"])
    empty = spark.createDataFrame([], STATUS_SCHEMA)
    warehouse, _ = _run(spark, source_dir, [spec], initial_status=empty, received_before=ROUND_ONE_CUT)
    _run(spark, source_dir, [spec], warehouse, initial_status=empty)
    return warehouse.consolidated(spec).read()


ADVANCE_CHECKPOINT_SQL = """
WITH loads AS (
  SELECT 'core' AS schema_name, 'physician' AS table_name, tenant, max(updated_at) AS new_ts
  FROM (""" + ex_jobs.EXTRACT_PHYSICIAN_DELTA_SQL + """) d
  WHERE tenant IN ('north', 'lakeside', 'summit', 'harbor') GROUP BY tenant
  UNION ALL
  SELECT 'quality', 'measurement', tenant, max(created_at)
  FROM (""" + ex_jobs.EXTRACT_MEASUREMENT_DELTA_SQL + """) d
  WHERE tenant IN ('north', 'lakeside', 'summit', 'harbor') GROUP BY tenant
)
SELECT coalesce(s.schema_name, l.schema_name) AS schema_name,
       coalesce(s.table_name, l.table_name) AS table_name,
       coalesce(s.tenant, l.tenant) AS tenant,
       greatest(s.last_processed_timestamp, l.new_ts) AS last_processed_timestamp
FROM processing_status s
FULL OUTER JOIN loads l
  ON s.schema_name = l.schema_name AND s.table_name = l.table_name AND s.tenant = l.tenant
WHERE s.schema_name IS NOT NULL OR l.new_ts IS NOT NULL
"""


def advance_checkpoint(spark: SparkSession, source_dir: str) -> DataFrame:
    """The status table after one physician and one measurement load of every load tenant.

    The loads run for real: each table's status rows are written only after its data,
    and the result is the status table read back from storage.
    """
    specs = [with_tenants(spec_for(clinic_specs(spark, source_dir), *t), consolidate_tenants=[]) for t in (PHYSICIAN, MEASUREMENT)]
    warehouse, _ = _run(spark, source_dir, specs)
    return warehouse.read_status(read_source(spark, source_dir, "processing_status"))


def reconcile_measurement_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tenant: source rows, rows landed by the incremental load, and why the rest was skipped."""
    spec = with_tenants(spec_for(clinic_specs(spark, source_dir), *MEASUREMENT), consolidate_tenants=[])
    warehouse, _ = _run(spark, source_dir, [spec])
    landed = warehouse.read_landing(spec).groupBy("tenant").agg(F.count(F.lit(1)).alias("landed_rows"))
    status = read_source(spark, source_dir, "processing_status")
    src = ex.attach_checkpoint(read_source(spark, source_dir, "measurement").select("tenant", "created_at"), status, *MEASUREMENT)
    has_ckpt = F.col("checkpoint").isNotNull()
    counts = src.groupBy("tenant").agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count(F.when(has_ckpt & F.col("created_at").isNull(), 1)).alias("skipped_null_cursor"),
        F.count(F.when(has_ckpt & (F.col("created_at") == F.col("checkpoint")), 1)).alias("skipped_at_checkpoint"),
        F.count(F.when(has_ckpt & (F.col("created_at") < F.col("checkpoint")), 1)).alias("skipped_before_checkpoint"),
    )
    out = counts.join(landed, "tenant", "left").withColumn("landed_rows", F.coalesce("landed_rows", F.lit(0)))
    return out.select(
        "tenant", "source_rows", "landed_rows", (F.col("source_rows") - F.col("landed_rows")).alias("skipped_rows"),
        "skipped_null_cursor", "skipped_at_checkpoint", "skipped_before_checkpoint",
    )


# The enriched physician table's columns: (source, source type, target, target type).
ENRICHMENT_MAPPING = [
    ("ehr_id", "string", "ehr_id", "string"),
    ("npi", "string", "npi", "string"),
    ("description", "string", "facility_description", "string"),
    ("last_name", "string", "last_name", "string"),
    ("middle_name", "string", "middle_name", "string"),
    ("code", "string", "facility_code", "string"),
    ("first_name", "string", "first_name", "string"),
]

ENRICH_PHYSICIAN_FACILITY_SQL = """
SELECT p.ehr_id, p.npi, f.description AS facility_description, p.last_name, p.middle_name,
       f.code AS facility_code, p.first_name
FROM physician p JOIN facility f ON f.tenant = p.tenant AND f.id = p.facility_id
"""


def enrich(physician: DataFrame, facility: DataFrame) -> DataFrame:
    """Physicians joined to their tenant's facilities and mapped to the seven target columns."""
    fac = facility.select("tenant", "id", "code", "description")
    return enriched(physician, fac, ["tenant", "facility_id"], ["tenant", "id"], ENRICHMENT_MAPPING)


def enrich_physician_facility(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enriched physician table: written, then read back from storage."""
    physician = read_source(spark, source_dir, "physician")
    facility = read_source(spark, source_dir, "facility").select("tenant", "id", "code", "description")
    return run_enrichment(
        physician, facility, ["tenant", "facility_id"], ["tenant", "id"], ENRICHMENT_MAPPING,
        run_folder(spark, "enriched-physician"),
    )


SYNC_FACILITY_FULL_SQL = """
SELECT tenant, id, code, description, facility_type, CAST(is_active AS VARCHAR) AS is_active,
       CAST(bed_count AS VARCHAR) AS bed_count, strftime(opened_on, '%Y-%m-%d') AS opened_on
FROM facility WHERE tenant IN ('north', 'lakeside', 'summit', 'harbor')
"""

_PHYSICIAN_LANDED = """
SELECT tenant, id, ehr_id, npi, first_name, middle_name, last_name, facility_id,
       strftime(CASE WHEN dob > DATE '2100-01-01' THEN DATE '1900-01-01' ELSE dob END, '%Y-%m-%d') AS dob,
       specialty, CAST(is_active AS VARCHAR) AS is_active, created_at, updated_at
FROM (
  SELECT p.*, row_number() OVER (PARTITION BY p.tenant, p.id ORDER BY p.updated_at DESC NULLS LAST) AS rn
  FROM physician p
  LEFT JOIN processing_status s ON s.schema_name = 'core' AND s.table_name = 'physician' AND s.tenant = p.tenant
  WHERE p.tenant IN ('north', 'lakeside', 'summit', 'harbor')
    AND (s.last_processed_timestamp IS NULL OR p.updated_at > s.last_processed_timestamp)
) WHERE rn = 1
"""

SYNC_PHYSICIAN_MERGE_SQL = _PHYSICIAN_LANDED

_MEASUREMENT_LANDED = """
SELECT m.tenant, CAST(m.id AS VARCHAR) AS id, m.facility_id, m.physician_id, CAST(m.patient_id AS VARCHAR) AS patient_id,
       m.measure_code, CAST(to_json(m.metrics) AS VARCHAR) AS metrics, m.score, m.raw_value, m.note,
       m.created_at, m.received_at
FROM measurement m
LEFT JOIN processing_status s ON s.schema_name = 'quality' AND s.table_name = 'measurement' AND s.tenant = m.tenant
WHERE m.tenant IN ('north', 'lakeside', 'summit', 'harbor')
  AND (s.last_processed_timestamp IS NULL OR m.created_at > s.last_processed_timestamp)
"""

SYNC_MEASUREMENT_INCREMENTAL_SQL = _MEASUREMENT_LANDED

CONSOLIDATE_FACILITY_SQL = """
SELECT DISTINCT unhex(replace(id, '-', '')) AS id, code, description, facility_type, is_active, bed_count, opened_on
FROM (""" + SYNC_FACILITY_FULL_SQL + """) l WHERE tenant IN ('north', 'lakeside', 'summit')
"""

CONSOLIDATE_PHYSICIAN_SQL = """
SELECT DISTINCT unhex(replace(id, '-', '')) AS id, ehr_id, npi, first_name, middle_name, last_name,
       unhex(replace(facility_id, '-', '')) AS facility_id, dob, specialty, is_active, created_at, updated_at
FROM (""" + _PHYSICIAN_LANDED + """) l
"""

_MEASUREMENT_CONSOLIDATED_COLUMNS = """
id, unhex(replace(facility_id, '-', '')) AS facility_id, unhex(replace(physician_id, '-', '')) AS physician_id,
patient_id, measure_code, metrics, score, raw_value, note, created_at, received_at
"""

CONSOLIDATE_MEASUREMENT_SQL = (
    "SELECT DISTINCT " + _MEASUREMENT_CONSOLIDATED_COLUMNS
    + " FROM (" + _MEASUREMENT_LANDED + ") l WHERE tenant IN ('north', 'summit')"
)

CONSOLIDATE_SINGLE_TENANT_SQL = (
    "SELECT " + _MEASUREMENT_CONSOLIDATED_COLUMNS + " FROM (" + _MEASUREMENT_LANDED + ") l WHERE tenant = 'north'"
)

REFRESH_CONSOLIDATED_TWO_ROUNDS_SQL = """
WITH r1 AS (SELECT * FROM measurement WHERE tenant IN ('north', 'summit')
            AND received_at < TIMESTAMP '2024-07-01 00:00:00'),
c AS (SELECT tenant, max(created_at) AS ckpt FROM r1 GROUP BY tenant),
r2 AS (SELECT m.* FROM measurement m LEFT JOIN c ON c.tenant = m.tenant
       WHERE m.tenant IN ('north', 'summit') AND (c.ckpt IS NULL OR m.created_at > c.ckpt)),
landed AS (SELECT * FROM r1 UNION ALL SELECT * FROM r2)
SELECT DISTINCT CAST(id AS VARCHAR) AS id, unhex(replace(facility_id, '-', '')) AS facility_id,
       unhex(replace(physician_id, '-', '')) AS physician_id, CAST(patient_id AS VARCHAR) AS patient_id,
       measure_code, CAST(to_json(metrics) AS VARCHAR) AS metrics, score, raw_value, note, created_at, received_at
FROM landed
"""

SYNC_ALL_TABLES_SQL = """
WITH t(tenant) AS (VALUES ('north'), ('lakeside'), ('summit'), ('harbor')),
ps AS (SELECT tenant, last_processed_timestamp AS ts FROM processing_status
       WHERE schema_name = 'core' AND table_name = 'physician'),
ms AS (SELECT tenant, last_processed_timestamp AS ts FROM processing_status
       WHERE schema_name = 'quality' AND table_name = 'measurement'),
pd AS (SELECT p.* FROM physician p LEFT JOIN ps ON ps.tenant = p.tenant WHERE ps.ts IS NULL OR p.updated_at > ps.ts),
md AS (SELECT m.* FROM measurement m LEFT JOIN ms ON ms.tenant = m.tenant WHERE ms.ts IS NULL OR m.created_at > ms.ts)
SELECT t.tenant, 'core' AS source_schema, 'facility' AS source_table, 'full' AS load_method,
       (SELECT count(*) FROM facility f WHERE f.tenant = t.tenant) AS rows_extracted,
       (SELECT count(*) FROM facility f WHERE f.tenant = t.tenant) AS rows_landed,
       NULL::TIMESTAMP AS checkpoint_before, NULL::TIMESTAMP AS checkpoint_after
FROM t
UNION ALL
SELECT t.tenant, 'core', 'physician', 'merge',
       (SELECT count(*) FROM pd WHERE pd.tenant = t.tenant),
       (SELECT count(DISTINCT id) FROM pd WHERE pd.tenant = t.tenant),
       (SELECT ts FROM ps WHERE ps.tenant = t.tenant),
       coalesce((SELECT max(updated_at) FROM pd WHERE pd.tenant = t.tenant), (SELECT ts FROM ps WHERE ps.tenant = t.tenant))
FROM t
UNION ALL
SELECT t.tenant, 'quality', 'measurement', 'incremental',
       (SELECT count(*) FROM md WHERE md.tenant = t.tenant),
       (SELECT count(*) FROM md WHERE md.tenant = t.tenant),
       (SELECT ts FROM ms WHERE ms.tenant = t.tenant),
       coalesce((SELECT max(created_at) FROM md WHERE md.tenant = t.tenant), (SELECT ts FROM ms WHERE ms.tenant = t.tenant))
FROM t
"""

RESUME_SYNC_AFTER_STOP_SQL = (
    "SELECT tenant, source_schema, source_table, rows_landed, checkpoint_after FROM (" + SYNC_ALL_TABLES_SQL + ") s"
)

REPLAY_SYNC_NO_CHANGE_SQL = (
    "SELECT tenant, source_schema, source_table, load_method, "
    "CASE WHEN load_method = 'full' THEN rows_extracted ELSE 0 END AS rows_extracted, rows_landed, "
    "checkpoint_after AS checkpoint_before, checkpoint_after FROM (" + SYNC_ALL_TABLES_SQL + ") s"
)

RECONCILE_MEASUREMENT_LANDING_SQL = """
SELECT m.tenant, count(*) AS source_rows,
       count(*) FILTER (WHERE s.last_processed_timestamp IS NULL OR m.created_at > s.last_processed_timestamp) AS landed_rows,
       count(*) FILTER (WHERE NOT (s.last_processed_timestamp IS NULL OR m.created_at > s.last_processed_timestamp)
                          OR (s.last_processed_timestamp IS NOT NULL AND m.created_at IS NULL)) AS skipped_rows,
       count(*) FILTER (WHERE s.last_processed_timestamp IS NOT NULL AND m.created_at IS NULL) AS skipped_null_cursor,
       count(*) FILTER (WHERE m.created_at = s.last_processed_timestamp) AS skipped_at_checkpoint,
       count(*) FILTER (WHERE m.created_at < s.last_processed_timestamp) AS skipped_before_checkpoint
FROM measurement m
LEFT JOIN processing_status s ON s.schema_name = 'quality' AND s.table_name = 'measurement' AND s.tenant = m.tenant
GROUP BY m.tenant
"""
