"""Resolve mapping rows and catalog metadata into table specifications.

The mapping table says which source tables to replicate, for which tenants, and
where their consolidated tables go. The column catalog (information-schema style)
gives each table's columns, from which the load method and landing types follow.
Both are small configuration tables, so the resolved specifications are collected
to the driver; the row data they describe never is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENABLED = "y"
WILDCARD = "*"
MERGE, INCREMENTAL, FULL = "merge", "incremental", "full"
METRIC_ARRAY_TYPE = "_metric_value"


def _tenant_list(c):
    """Pipe-separated tenant list in written order; empty or NULL gives an empty list."""
    empty = F.array().cast(T.ArrayType(T.StringType()))
    return F.when(c.isNull() | (c == ""), empty).otherwise(F.split(c, r"\|", -1))


def resolve_table_mapping(mapping: DataFrame, catalog: DataFrame, source_database: str) -> DataFrame:
    """One row per selected (source_schema, source_table) with its target and tenant lists.

    A row applies only when its source database matches and ``generate_code`` is
    exactly ``y``. ``*`` selects every table the catalog lists for the schema; a
    table also named by its own row takes that row's fields.
    """
    rows = mapping.where((F.col("source_database") == source_database) & (F.col("generate_code") == ENABLED))
    explicit = rows.where(F.col("source_table") != WILDCARD).withColumn("_priority", F.lit(0))
    tables = catalog.select(F.col("table_schema").alias("source_schema"), F.col("table_name").alias("_table")).distinct()
    wildcard = (
        rows.where(F.col("source_table") == WILDCARD)
        .join(tables, "source_schema")
        .withColumn("source_table", F.col("_table"))
        .drop("_table")
        .withColumn("_priority", F.lit(1))
    )
    candidates = explicit.unionByName(wildcard)
    pick = Window.partitionBy("source_schema", "source_table").orderBy(
        "_priority", "target_database", "target_schema", "load_source_data_clients", "dynamic_table_clients"
    )
    chosen = candidates.withColumn("_rank", F.row_number().over(pick)).where(F.col("_rank") == 1)
    return chosen.select(
        "source_schema",
        "source_table",
        "target_database",
        "target_schema",
        F.coalesce(F.col("target_table"), F.col("source_table")).alias("target_table"),
        _tenant_list(F.col("load_source_data_clients")).alias("load_tenants"),
        _tenant_list(F.col("dynamic_table_clients")).alias("consolidate_tenants"),
    )


def infer_load_method(catalog: DataFrame) -> DataFrame:
    """Load method and cursor per catalog table: merge on updated_at, incremental on created_at, else full."""
    flags = catalog.groupBy("table_schema", "table_name").agg(
        F.max((F.col("column_name") == "updated_at").cast("int")).alias("_upd"),
        F.max((F.col("column_name") == "created_at").cast("int")).alias("_crt"),
    )
    method = F.when(F.col("_upd") == 1, MERGE).when(F.col("_crt") == 1, INCREMENTAL).otherwise(FULL)
    cursor = F.when(F.col("_upd") == 1, "updated_at").when(F.col("_crt") == 1, "created_at")
    return flags.select("table_schema", "table_name", method.alias("load_method"), cursor.alias("cursor_column"))


def landing_type_expr(data_type, precision, scale):
    """Landing type text for a source type: timestamp, decimal(p,s) or string."""
    return (
        F.when(data_type.startswith("timestamp"), F.lit("timestamp"))
        .when(
            (data_type == "numeric") & precision.isNotNull(),
            F.format_string("decimal(%d,%d)", precision, F.coalesce(scale, F.lit(0))),
        )
        .when(data_type == "numeric", F.lit("decimal(38,18)"))
        .otherwise(F.lit("string"))
    )


def landing_column_types(catalog: DataFrame) -> DataFrame:
    """Landing type and special handling of every catalog column."""
    return catalog.select(
        "table_schema",
        "table_name",
        "column_name",
        "ordinal_position",
        landing_type_expr(F.col("data_type"), F.col("numeric_precision"), F.col("numeric_scale")).alias("landing_type"),
        (F.lower(F.col("udt_name")) == METRIC_ARRAY_TYPE).alias("as_json"),
        (F.col("column_name") == "dob").alias("clamp_date"),
        (F.col("data_type") == "uuid").alias("as_binary"),
    )


def load_method_of(column_names: list[str]) -> tuple[str, str | None]:
    """The rule of ``infer_load_method`` for one table's column names."""
    if "updated_at" in column_names:
        return MERGE, "updated_at"
    if "created_at" in column_names:
        return INCREMENTAL, "created_at"
    return FULL, None


@dataclass(frozen=True)
class ColumnSpec:
    """One source column and how it lands."""

    name: str
    data_type: str
    landing_type: str
    as_json: bool = False
    clamp_date: bool = False
    as_binary: bool = False


@dataclass(frozen=True)
class TableSpec:
    """One table to replicate, as resolved from the mapping and the catalog."""

    schema: str
    table: str
    columns: tuple[ColumnSpec, ...]
    load_method: str
    cursor: str | None
    load_tenants: tuple[str, ...] = ()
    consolidate_tenants: tuple[str, ...] = ()
    target_database: str | None = None
    target_schema: str | None = None
    target_table: str | None = None
    merge_keys: tuple[str, ...] = field(default=("id",))

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]


def column_specs(catalog: DataFrame) -> dict[tuple[str, str], tuple[ColumnSpec, ...]]:
    """Collect the catalog's columns per table, in ordinal order."""
    rows = landing_column_types(catalog).join(
        catalog.select("table_schema", "table_name", "column_name", "data_type"),
        ["table_schema", "table_name", "column_name"],
    )
    grouped: dict[tuple[str, str], list] = {}
    for r in rows.collect():
        grouped.setdefault((r.table_schema, r.table_name), []).append(r)
    return {
        key: tuple(
            ColumnSpec(r.column_name, r.data_type, r.landing_type, bool(r.as_json), bool(r.clamp_date), bool(r.as_binary))
            for r in sorted(items, key=lambda r: (r.ordinal_position, r.column_name))
        )
        for key, items in grouped.items()
    }


def table_specs(
    mapping: DataFrame, catalog: DataFrame, source_database: str, merge_keys: Mapping[tuple[str, str], Sequence[str]] | None = None
) -> list[TableSpec]:
    """Resolve the mapping into full table specifications.

    The catalog does not say what identifies a row. ``merge_keys`` names the key columns of
    (schema, table) besides the tenant; a merge-loaded table that it leaves out has the key ``id``.

    Raises when a selected table has no catalog columns, since an unknown table
    must not turn into a load with no columns.
    """
    columns = column_specs(catalog)
    specs = []
    for r in resolve_table_mapping(mapping, catalog, source_database).orderBy("source_schema", "source_table").collect():
        key = (r.source_schema, r.source_table)
        if key not in columns:
            raise ValueError(f"table {r.source_schema}.{r.source_table} is not in the column catalog")
        names = [c.name for c in columns[key]]
        method, cursor = load_method_of(names)
        keys = tuple((merge_keys or {}).get(key, ("id",)))
        if method == MERGE and (not keys or set(keys) - set(names)):
            raise ValueError(f"{r.source_schema}.{r.source_table} needs merge keys among its columns, not {list(keys)}")
        specs.append(
            TableSpec(
                schema=r.source_schema,
                table=r.source_table,
                columns=columns[key],
                load_method=method,
                cursor=cursor,
                load_tenants=tuple(r.load_tenants),
                consolidate_tenants=tuple(r.consolidate_tenants),
                target_database=r.target_database,
                target_schema=r.target_schema,
                target_table=r.target_table,
                merge_keys=keys,
            )
        )
    targets = [(s.target_database, s.target_schema, s.target_table) for s in specs]
    if len(set(targets)) != len(targets):
        raise ValueError("two source tables resolve to the same consolidated table")
    return specs


def spec_for(specs: list[TableSpec], schema: str, table: str) -> TableSpec:
    for s in specs:
        if s.schema == schema and s.table == table:
            return s
    raise KeyError(f"{schema}.{table} is not selected by the mapping")
