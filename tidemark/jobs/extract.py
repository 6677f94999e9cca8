"""Extraction jobs: checkpoints, deltas, landing types and the scalar conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import array_to_json, clamp_date, ntz_literal, uuid_to_binary as uuid_bytes
from tidemark.jobs.metadata import clinic_specs
from tidemark.operators import extract as ex
from tidemark.operators.conform import apply_mapping, conform_types
from tidemark.plans.catalog import column_specs, spec_for
from tidemark.plans.sync import Warehouse, stage_batch
from tidemark.session import run_folder
from tidemark.sources.tables import read_source

PHYSICIAN = ("core", "physician")
MEASUREMENT = ("quality", "measurement")

PHYSICIAN_COLUMNS = [
    "id", "tenant", "ehr_id", "npi", "first_name", "middle_name", "last_name",
    "facility_id", "dob", "specialty", "is_active", "created_at", "updated_at",
]
MEASUREMENT_COLUMNS = [
    "id", "tenant", "facility_id", "physician_id", "patient_id", "measure_code",
    "metrics", "score", "raw_value", "note", "created_at", "received_at",
]


def physician_delta(spark: SparkSession, source_dir: str, tenants=None) -> DataFrame:
    """Physician rows updated after each tenant's checkpoint, birth dates clamped."""
    status = read_source(spark, source_dir, "processing_status")
    ckpts = ex.read_checkpoints(status, *PHYSICIAN)
    rows = ex.extract_delta(read_source(spark, source_dir, "physician"), "updated_at", ckpts, tenants)
    return ex.extract_projection(rows, clamp_columns=["dob"])


def measurement_delta(spark: SparkSession, source_dir: str, tenants=None) -> DataFrame:
    """Measurement rows created after each tenant's checkpoint, metric arrays as JSON."""
    status = read_source(spark, source_dir, "processing_status")
    ckpts = ex.read_checkpoints(status, *MEASUREMENT)
    rows = ex.extract_delta(read_source(spark, source_dir, "measurement"), "created_at", ckpts, tenants)
    return ex.extract_projection(rows, json_columns=["metrics"])


EXTRACT_PHYSICIAN_DELTA_SQL = """
SELECT p.id, p.tenant, p.ehr_id, p.npi, p.first_name, p.middle_name, p.last_name, p.facility_id,
       CASE WHEN p.dob > DATE '2100-01-01' THEN DATE '1900-01-01' ELSE p.dob END AS dob,
       p.specialty, p.is_active, p.created_at, p.updated_at
FROM physician p
LEFT JOIN processing_status s ON s.schema_name = 'core' AND s.table_name = 'physician' AND s.tenant = p.tenant
WHERE s.last_processed_timestamp IS NULL OR p.updated_at > s.last_processed_timestamp
"""


def extract_physician_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rows a physician merge load stages, per tenant checkpoint."""
    return physician_delta(spark, source_dir).select(*PHYSICIAN_COLUMNS)


EXTRACT_MEASUREMENT_DELTA_SQL = """
SELECT m.id, m.tenant, m.facility_id, m.physician_id, m.patient_id, m.measure_code,
       CAST(to_json(m.metrics) AS VARCHAR) AS metrics, m.score, m.raw_value, m.note, m.created_at, m.received_at
FROM measurement m
LEFT JOIN processing_status s ON s.schema_name = 'quality' AND s.table_name = 'measurement' AND s.tenant = m.tenant
WHERE s.last_processed_timestamp IS NULL OR m.created_at > s.last_processed_timestamp
"""


def extract_measurement_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rows a measurement incremental load appends, per tenant checkpoint."""
    return measurement_delta(spark, source_dir).select(*MEASUREMENT_COLUMNS)


ATTACH_CHECKPOINT_SQL = """
SELECT m.id, m.tenant, m.created_at, s.last_processed_timestamp AS checkpoint
FROM measurement m
LEFT JOIN processing_status s ON s.schema_name = 'quality' AND s.table_name = 'measurement' AND s.tenant = m.tenant
"""


def attach_checkpoint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each measurement row with its tenant's current checkpoint."""
    rows = read_source(spark, source_dir, "measurement").select("id", "tenant", "created_at")
    return ex.attach_checkpoint(rows, read_source(spark, source_dir, "processing_status"), *MEASUREMENT)


# Read once against the given status table, the view returns exactly the measurement delta.
PUBLISH_EXTRACT_VIEW_SQL = EXTRACT_MEASUREMENT_DELTA_SQL


def publish_extract_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the measurement extract view and read it once against the given status table."""
    src_view, status_view = "clinic_quality_measurement_source", "clinic_processing_status"
    read_source(spark, source_dir, "measurement").createOrReplaceTempView(src_view)
    read_source(spark, source_dir, "processing_status").createOrReplaceTempView(status_view)
    name = ex.publish_extract_view(
        spark, src_view, status_view, *MEASUREMENT, cursor="created_at", columns=MEASUREMENT_COLUMNS, json_columns=["metrics"]
    )
    return spark.table(name)


VALIDATE_CHECKPOINT_KEYS_SQL = """
SELECT schema_name, table_name, tenant, count(*) AS row_count
FROM processing_status GROUP BY schema_name, table_name, tenant HAVING count(*) > 1
"""


def validate_checkpoint_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status keys held by more than one row; loading such a table must stop."""
    return ex.validate_checkpoint_keys(read_source(spark, source_dir, "processing_status"))


SCAN_MEASUREMENT_PARTITIONED_SQL = "SELECT * FROM measurement"


def scan_measurement_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """The measurement source read as parallel ranges of id, with its declared types."""
    return read_source(spark, source_dir, "measurement").repartitionByRange("id")


METRICS_TO_JSON_SQL = "SELECT id, CAST(to_json(metrics) AS VARCHAR) AS metrics_json FROM measurement"


def metrics_to_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each measurement's metric array as JSON text, null fields kept."""
    m = read_source(spark, source_dir, "measurement")
    return m.select("id", array_to_json("metrics").alias("metrics_json"))


CLAMP_BIRTH_DATES_SQL = """
SELECT tenant, id, updated_at, dob,
       CASE WHEN dob > DATE '2100-01-01' THEN DATE '1900-01-01' ELSE dob END AS dob_clean
FROM physician
"""


def clamp_birth_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Physician birth dates with placeholders after 2100-01-01 replaced by 1900-01-01."""
    p = read_source(spark, source_dir, "physician")
    return p.select("tenant", "id", "updated_at", "dob", clamp_date("dob").alias("dob_clean"))


UUID_TO_BINARY_SQL = """
SELECT uuid, unhex(replace(uuid, '-', '')) AS uuid_bytes FROM (
  SELECT id AS uuid FROM physician UNION SELECT facility_id FROM physician
  UNION SELECT id FROM facility UNION SELECT facility_id FROM measurement
  UNION SELECT physician_id FROM measurement
) u WHERE uuid IS NOT NULL
"""


def uuid_to_binary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct UUID text of the sources with its 16-byte form (one scan per table)."""
    def texts(table: str, *columns: str) -> DataFrame:
        df = read_source(spark, source_dir, table)
        return df.select(F.explode(F.array(*columns)).alias("uuid"))

    found = (
        texts("physician", "id", "facility_id")
        .unionAll(texts("facility", "id"))
        .unionAll(texts("measurement", "facility_id", "physician_id"))
        .where(F.col("uuid").isNotNull())
        .distinct()
    )
    return found.select("uuid", uuid_bytes("uuid").alias("uuid_bytes"))


CONFORM_MEASUREMENT_TYPES_SQL = """
SELECT tenant, CAST(id AS VARCHAR) AS id, facility_id, physician_id, CAST(patient_id AS VARCHAR) AS patient_id,
       measure_code, CAST(to_json(metrics) AS VARCHAR) AS metrics, score, raw_value, note, created_at, received_at
FROM measurement
"""


def _catalog_columns(spark: SparkSession, source_dir: str, schema: str, table: str):
    return column_specs(read_source(spark, source_dir, "column_catalog"))[(schema, table)]


def conform_measurement_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """All measurement rows in landing types, following the catalog's source types."""
    cols = _catalog_columns(spark, source_dir, *MEASUREMENT)
    return conform_types(read_source(spark, source_dir, "measurement"), cols)


CONFORM_PHYSICIAN_TYPES_SQL = """
SELECT tenant, id, ehr_id, npi, first_name, middle_name, last_name, facility_id,
       strftime(dob, '%Y-%m-%d') AS dob, specialty, CAST(is_active AS VARCHAR) AS is_active, created_at, updated_at
FROM physician
"""


def conform_physician_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """All physician rows in landing types, with no value cleaning."""
    cols = _catalog_columns(spark, source_dir, *PHYSICIAN)
    return conform_types(read_source(spark, source_dir, "physician"), cols)


# The enrichment's facility columns: (source, source type, target, target type).
FACILITY_MAPPING = [
    ("id", "string", "facility_id", "string"),
    ("code", "string", "facility_code", "string"),
    ("description", "string", "facility_description", "string"),
    ("bed_count", "int", "bed_count", "string"),
]

APPLY_FACILITY_MAPPING_SQL = """
SELECT id AS facility_id, code AS facility_code, description AS facility_description,
       CAST(bed_count AS VARCHAR) AS bed_count
FROM facility
"""


def apply_facility_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facility rows reduced to the mapped, renamed and cast columns."""
    return apply_mapping(read_source(spark, source_dir, "facility"), FACILITY_MAPPING)


STAGE_PHYSICIAN_BATCH_SQL = """
SELECT tenant, id, ehr_id, npi, first_name, middle_name, last_name, facility_id,
       strftime(dob, '%Y-%m-%d') AS dob, specialty, CAST(is_active AS VARCHAR) AS is_active, created_at, updated_at
FROM (""" + EXTRACT_PHYSICIAN_DELTA_SQL + """) d
"""


def stage_physician_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stage table of a physician merge load: the extracted batch in landing types, written and read back."""
    spec = spec_for(clinic_specs(spark, source_dir), *PHYSICIAN)
    batch = conform_types(physician_delta(spark, source_dir), spec.columns)
    return stage_batch(Warehouse(spark, run_folder(spark, "stage")), spec, batch)


LATE_ROWS_BEHIND_CHECKPOINT_SQL = """
SELECT m.id, m.tenant, m.created_at, m.received_at, s.last_processed_timestamp AS checkpoint
FROM measurement m
JOIN processing_status s ON s.schema_name = 'quality' AND s.table_name = 'measurement' AND s.tenant = m.tenant
WHERE s.last_processed_timestamp IS NOT NULL
  AND m.created_at <= s.last_processed_timestamp AND m.received_at > s.last_processed_timestamp
"""


def _checkpoint_case(ckpts: dict) -> "F.Column":
    """The tenant's checkpoint as a literal CASE expression (NULL for other tenants)."""
    expr = None
    for t, ts in sorted(ckpts.items()):
        if ts is None:
            continue
        expr = (F.when(F.col("tenant") == t, ntz_literal(ts)) if expr is None else expr.when(F.col("tenant") == t, ntz_literal(ts)))
    return ntz_literal(None) if expr is None else expr


def late_rows_behind_checkpoint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurement rows that reached the source after their checkpoint had passed their created_at."""
    ckpts = ex.read_checkpoints(read_source(spark, source_dir, "processing_status"), *MEASUREMENT)
    pred = F.lit(False)
    for t, ts in sorted(ckpts.items()):
        if ts is not None:
            lit = ntz_literal(ts)
            pred = pred | ((F.col("tenant") == t) & (F.col("created_at") <= lit) & (F.col("received_at") > lit))
    m = read_source(spark, source_dir, "measurement").where(pred)
    return m.select("id", "tenant", "created_at", "received_at", _checkpoint_case(ckpts).alias("checkpoint"))


NULL_CURSOR_ROWS_SQL = """
SELECT 'physician' AS source_table, p.tenant, p.id AS row_id
FROM physician p JOIN processing_status s
  ON s.schema_name = 'core' AND s.table_name = 'physician' AND s.tenant = p.tenant
WHERE s.last_processed_timestamp IS NOT NULL AND p.updated_at IS NULL
UNION ALL
SELECT 'measurement', m.tenant, CAST(m.id AS VARCHAR)
FROM measurement m JOIN processing_status s
  ON s.schema_name = 'quality' AND s.table_name = 'measurement' AND s.tenant = m.tenant
WHERE s.last_processed_timestamp IS NOT NULL AND m.created_at IS NULL
"""


def null_cursor_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with a NULL cursor under a tenant that has a checkpoint: no delta will take them."""
    status = read_source(spark, source_dir, "processing_status")
    out = []
    for (schema, table), cursor in ((PHYSICIAN, "updated_at"), (MEASUREMENT, "created_at")):
        dated = [t for t, ts in ex.read_checkpoints(status, schema, table).items() if ts is not None]
        rows = read_source(spark, source_dir, table).where(F.col("tenant").isin(dated) & F.col(cursor).isNull())
        out.append(rows.select(F.lit(table).alias("source_table"), "tenant", F.col("id").cast("string").alias("row_id")))
    return out[0].unionAll(out[1])


SOURCE_FRESHNESS_LAG_SQL = """
SELECT 'physician' AS source_table, p.tenant, any_value(s.last_processed_timestamp) AS checkpoint,
       max(p.updated_at) AS max_cursor,
       count(*) FILTER (WHERE s.last_processed_timestamp IS NULL OR p.updated_at > s.last_processed_timestamp) AS pending_rows
FROM physician p LEFT JOIN processing_status s
  ON s.schema_name = 'core' AND s.table_name = 'physician' AND s.tenant = p.tenant
GROUP BY p.tenant
UNION ALL
SELECT 'measurement', m.tenant, any_value(s.last_processed_timestamp), max(m.created_at),
       count(*) FILTER (WHERE s.last_processed_timestamp IS NULL OR m.created_at > s.last_processed_timestamp)
FROM measurement m LEFT JOIN processing_status s
  ON s.schema_name = 'quality' AND s.table_name = 'measurement' AND s.tenant = m.tenant
GROUP BY m.tenant
"""


def source_freshness_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tenant and delta-loaded table: checkpoint, newest source cursor and pending rows."""
    status = read_source(spark, source_dir, "processing_status")
    out = []
    for (schema, table), cursor in ((PHYSICIAN, "updated_at"), (MEASUREMENT, "created_at")):
        ckpts = ex.read_checkpoints(status, schema, table)
        rows = read_source(spark, source_dir, table).select(
            "tenant", cursor, ex.delta_predicate(cursor, ckpts).alias("_pending")
        )
        agg = rows.groupBy("tenant").agg(
            F.max(cursor).alias("max_cursor"), F.count(F.when(F.col("_pending"), 1)).alias("pending_rows")
        )
        out.append(
            agg.select(
                "tenant", F.lit(table).alias("source_table"), _checkpoint_case(ckpts).alias("checkpoint"),
                "max_cursor", "pending_rows",
            )
        )
    return out[0].unionByName(out[1])


ORPHAN_CHECKPOINT_ROWS_SQL = """
WITH selected(schema_name, table_name, tenant) AS (
  SELECT s, t, unnest(tenants) FROM (VALUES
    ('core', 'facility', ['north', 'lakeside', 'summit', 'harbor']),
    ('core', 'physician', ['north', 'lakeside', 'summit', 'harbor']),
    ('quality', 'measurement', ['north', 'lakeside', 'summit', 'harbor'])) v(s, t, tenants)
)
SELECT p.schema_name, p.table_name, p.tenant, p.last_processed_timestamp,
       CASE
         WHEN EXISTS (SELECT 1 FROM selected x WHERE x.schema_name = p.schema_name AND x.table_name = p.table_name)
           THEN 'tenant not loaded'
         WHEN EXISTS (SELECT 1 FROM selected x WHERE lower(x.schema_name) = lower(p.schema_name)
                                                AND lower(x.table_name) = lower(p.table_name))
           THEN 'case differs from a selected table'
         ELSE 'table not selected'
       END AS reason
FROM processing_status p
WHERE NOT EXISTS (SELECT 1 FROM selected x
                  WHERE x.schema_name = p.schema_name AND x.table_name = p.table_name AND x.tenant = p.tenant)
"""


def orphan_checkpoint_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status rows no load will ever read, and why: a table not selected, a tenant not loaded, or a case mismatch.

    Checkpoints match exactly, so such rows are silently ignored and their tables are
    extracted in full; listing them catches a mistyped or stale status row before a
    load re-extracts a whole table.
    """
    specs = clinic_specs(spark, source_dir)
    keys = spark.createDataFrame(
        [(s.schema, s.table, t) for s in specs for t in s.load_tenants] or [("", "", "")],
        "schema_name string, table_name string, tenant string",
    )
    status = read_source(spark, source_dir, "processing_status")
    orphans = status.join(F.broadcast(keys), ["schema_name", "table_name", "tenant"], "left_anti")
    tables = keys.select("schema_name", "table_name").distinct()
    exact = tables.select(F.col("schema_name").alias("_es"), F.col("table_name").alias("_et"), F.lit(True).alias("_exact"))
    folded = tables.select(
        F.lower("schema_name").alias("_fs"), F.lower("table_name").alias("_ft"), F.lit(True).alias("_folded")
    ).distinct()
    o = orphans.join(
        F.broadcast(exact), (orphans["schema_name"] == exact["_es"]) & (orphans["table_name"] == exact["_et"]), "left"
    )
    o = o.join(
        F.broadcast(folded), (F.lower(o["schema_name"]) == folded["_fs"]) & (F.lower(o["table_name"]) == folded["_ft"]), "left"
    )
    reason = (
        F.when(F.col("_exact"), "tenant not loaded")
        .when(F.col("_folded"), "case differs from a selected table")
        .otherwise("table not selected")
    )
    return o.select("schema_name", "table_name", "tenant", ex.STATUS_TS, reason.alias("reason"))
