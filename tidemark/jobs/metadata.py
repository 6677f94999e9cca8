"""Jobs over the mapping and column catalog: what to replicate and how."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import catalog
from tidemark.sources.tables import read_source

SOURCE_DATABASE = "clinicdb"

RESOLVE_TABLE_MAPPING_SQL = """
WITH applying AS (
  SELECT * FROM table_mapping WHERE source_database = 'clinicdb' AND generate_code = 'y'
), candidates AS (
  SELECT source_schema, source_table, target_database, target_schema, target_table,
         load_source_data_clients, dynamic_table_clients, 0 AS priority
  FROM applying WHERE source_table <> '*'
  UNION ALL
  SELECT a.source_schema, c.table_name, a.target_database, a.target_schema, a.target_table,
         a.load_source_data_clients, a.dynamic_table_clients, 1
  FROM applying a JOIN (SELECT DISTINCT table_schema, table_name FROM column_catalog) c
    ON c.table_schema = a.source_schema
  WHERE a.source_table = '*'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_schema, source_table ORDER BY priority) AS rn FROM candidates
)
SELECT source_schema, source_table, target_database, target_schema,
       coalesce(target_table, source_table) AS target_table,
       CASE WHEN coalesce(load_source_data_clients, '') = '' THEN []::VARCHAR[]
            ELSE string_split(load_source_data_clients, '|') END AS load_tenants,
       CASE WHEN coalesce(dynamic_table_clients, '') = '' THEN []::VARCHAR[]
            ELSE string_split(dynamic_table_clients, '|') END AS consolidate_tenants
FROM ranked WHERE rn = 1
"""

INFER_LOAD_METHOD_SQL = """
SELECT table_schema, table_name,
       CASE WHEN bool_or(column_name = 'updated_at') THEN 'merge'
            WHEN bool_or(column_name = 'created_at') THEN 'incremental' ELSE 'full' END AS load_method,
       CASE WHEN bool_or(column_name = 'updated_at') THEN 'updated_at'
            WHEN bool_or(column_name = 'created_at') THEN 'created_at' END AS cursor_column
FROM column_catalog GROUP BY table_schema, table_name
"""

LANDING_COLUMN_TYPES_SQL = """
SELECT table_schema, table_name, column_name, ordinal_position,
       CASE WHEN starts_with(data_type, 'timestamp') THEN 'timestamp'
            WHEN data_type = 'numeric' AND numeric_precision IS NOT NULL
              THEN 'decimal(' || numeric_precision || ',' || coalesce(numeric_scale, 0) || ')'
            WHEN data_type = 'numeric' THEN 'decimal(38,18)'
            ELSE 'string' END AS landing_type,
       lower(udt_name) = '_metric_value' AS as_json,
       column_name = 'dob' AS clamp_date,
       data_type = 'uuid' AS as_binary
FROM column_catalog
"""


def resolve_table_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tables selected for replication from database clinicdb, with targets and tenant lists."""
    return catalog.resolve_table_mapping(
        read_source(spark, source_dir, "table_mapping"), read_source(spark, source_dir, "column_catalog"), SOURCE_DATABASE
    )


def infer_load_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load method and cursor of every catalog table."""
    return catalog.infer_load_method(read_source(spark, source_dir, "column_catalog"))


def landing_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing type and special handling of every catalog column."""
    return catalog.landing_column_types(read_source(spark, source_dir, "column_catalog"))


def clinic_specs(spark: SparkSession, source_dir: str) -> list[catalog.TableSpec]:
    """Resolved specifications of the tables clinicdb replicates."""
    return catalog.table_specs(
        read_source(spark, source_dir, "table_mapping"), read_source(spark, source_dir, "column_catalog"), SOURCE_DATABASE
    )
