"""Checkpoint lookup and delta extraction.

A table's checkpoint per tenant is the ``last_processed_timestamp`` of its status
row, matched exactly on (schema_name, table_name, tenant), case included. Missing
or NULL means no checkpoint, and the extract takes every row of the tenant; with a
checkpoint it takes rows whose cursor is strictly later. Rows with a NULL cursor are
therefore taken only while there is no checkpoint.

The status table is configuration-sized (one row per table and tenant), so the few
checkpoints a load needs are read once and written into the filter as literals. A
literal filter reaches the Parquet scan as a pushed filter and skips row groups; a
join against the status table would not.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import array_to_json, clamp_date, ntz_literal

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
STATUS_KEY = ["schema_name", "table_name", "tenant"]
STATUS_TS = "last_processed_timestamp"


class RepeatedStatusKey(ValueError):
    """The status table holds a key more than once; loading it would multiply rows."""


def validate_checkpoint_keys(status: DataFrame) -> DataFrame:
    """Status keys that occur in more than one row, with their row counts.

    Grouping compares values exactly and treats NULLs as equal.
    """
    return status.groupBy(*STATUS_KEY).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def status_rows(status: DataFrame, schema: str, table: str) -> DataFrame:
    """The status rows of one table, matched exactly."""
    return status.where((F.col("schema_name") == schema) & (F.col("table_name") == table))


def read_checkpoints(
    status: DataFrame, schema: str, table: str, tenants: Iterable[str] | None = None
) -> dict[str, dt.datetime | None]:
    """Checkpoint per tenant of one table; tenants without a row map to None.

    Raises ``RepeatedStatusKey`` when a tenant's key occurs more than once.
    """
    rows = status_rows(status, schema, table)
    if tenants is not None:
        tenants = list(tenants)
        rows = rows.where(F.col("tenant").isin(tenants))
    found: dict[str, dt.datetime | None] = {}
    for r in rows.select("tenant", STATUS_TS).collect():
        if r.tenant in found:
            raise RepeatedStatusKey(f"status key ({schema}, {table}, {r.tenant}) occurs more than once")
        found[r.tenant] = r[STATUS_TS]
    if tenants is None:
        return found
    return {t: found.get(t) for t in tenants}


def delta_predicate(
    cursor: str,
    checkpoints: dict[str, dt.datetime | None],
    tenants: Sequence[str] | None = None,
    tenant_col: str = "tenant",
) -> Column:
    """Rows whose cursor is after their tenant's checkpoint; all rows of tenants without one.

    ``tenants`` limits the extract to the listed tenants; by default every tenant
    is extracted, those absent from ``checkpoints`` in full.
    """
    tenant = F.col(tenant_col)
    dated = {t: ts for t, ts in checkpoints.items() if ts is not None and (tenants is None or t in tenants)}
    pred = ~tenant.isin(list(dated)) if dated else F.lit(True)
    if tenants is not None:
        pred = pred & tenant.isin(list(tenants))
    for t, ts in sorted(dated.items()):
        pred = pred | ((tenant == t) & (F.col(cursor) > ntz_literal(ts)))
    return pred


def extract_delta(
    df: DataFrame,
    cursor: str | None,
    checkpoints: dict[str, dt.datetime | None],
    tenants: Sequence[str] | None = None,
) -> DataFrame:
    """Rows the next load takes; a table without cursor takes every row of its tenants."""
    if cursor is None:
        return df if tenants is None else df.where(F.col("tenant").isin(list(tenants)))
    return df.where(delta_predicate(cursor, checkpoints, tenants))


def extract_full(df: DataFrame) -> DataFrame:
    """Every row, ignoring any checkpoint."""
    return df


def extract_created(df: DataFrame, checkpoints: dict[str, dt.datetime | None]) -> DataFrame:
    """Rows created after each tenant's checkpoint."""
    return extract_delta(df, "created_at", checkpoints)


def extract_updated(df: DataFrame, checkpoints: dict[str, dt.datetime | None]) -> DataFrame:
    """Rows updated after each tenant's checkpoint; no fallback to created_at."""
    return extract_delta(df, "updated_at", checkpoints)


def cursor_of(columns: Sequence[str]) -> str | None:
    """The cursor a table's columns imply: updated_at, else created_at, else none."""
    if "updated_at" in columns:
        return "updated_at"
    if "created_at" in columns:
        return "created_at"
    return None


def extract_auto(df: DataFrame, checkpoints: dict[str, dt.datetime | None]) -> DataFrame:
    """Pick merge, incremental or full extraction from the table's column names."""
    return extract_delta(df, cursor_of(df.columns), checkpoints)


def extract_projection(df: DataFrame, json_columns: Sequence[str] = (), clamp_columns: Sequence[str] = ()) -> DataFrame:
    """Keep every column; metric arrays become JSON text and birth dates are clamped."""
    out = []
    for name in df.columns:
        if name in json_columns:
            out.append(array_to_json(name).alias(name))
        elif name in clamp_columns:
            out.append(clamp_date(name).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def attach_checkpoint(df: DataFrame, status: DataFrame, schema: str, table: str) -> DataFrame:
    """Add each row's tenant checkpoint as column ``checkpoint`` (NULL when none).

    One table has one status row per tenant, so Spark broadcasts them. Raises
    ``RepeatedStatusKey`` if a tenant has more, as they would multiply rows.
    """
    rows = status_rows(status, schema, table)
    repeated = validate_checkpoint_keys(rows).first()
    if repeated is not None:
        raise RepeatedStatusKey(f"status key ({schema}, {table}, {repeated.tenant}) occurs more than once")
    ckpt = rows.select(F.col("tenant").alias("_ckpt_tenant"), F.col(STATUS_TS).alias("checkpoint"))
    return df.join(ckpt, df["tenant"] == ckpt["_ckpt_tenant"], "left").drop("_ckpt_tenant")


def batch_high_water(batch: DataFrame, cursor: str, schema: str, table: str) -> DataFrame:
    """Greatest non-NULL cursor per tenant of an extracted batch, as status updates."""
    return batch.groupBy("tenant").agg(F.max(cursor).alias("_new")).select(
        F.lit(schema).alias("schema_name"), F.lit(table).alias("table_name"), "tenant", "_new"
    )


def advance_checkpoint(status: DataFrame, updates: DataFrame) -> DataFrame:
    """Move each updated key to the greater of its old value and its batch's greatest cursor.

    ``updates`` has the status key and ``_new``. A NULL ``_new`` keeps the old value;
    a key without a status row gets one when its new value is not NULL. Every other
    status row is kept unchanged. The clock is never read.
    """
    s = status.alias("s")
    u = updates.alias("u")
    cond = (
        F.col("s.schema_name").eqNullSafe(F.col("u.schema_name"))
        & F.col("s.table_name").eqNullSafe(F.col("u.table_name"))
        & F.col("s.tenant").eqNullSafe(F.col("u.tenant"))
    )
    joined = s.join(u, cond, "full_outer")
    in_status = F.col("s.schema_name").isNotNull() | F.col("s.table_name").isNotNull() | F.col("s.tenant").isNotNull()
    return joined.where(in_status | F.col("u._new").isNotNull()).select(
        F.coalesce("s.schema_name", "u.schema_name").alias("schema_name"),
        F.coalesce("s.table_name", "u.table_name").alias("table_name"),
        F.coalesce("s.tenant", "u.tenant").alias("tenant"),
        F.greatest(F.col(f"s.{STATUS_TS}"), F.col("u._new")).alias(STATUS_TS),
    )


def extract_view_sql(
    source: str,
    status: str,
    schema: str,
    table: str,
    cursor: str | None,
    columns: Sequence[str],
    json_columns: Sequence[str] = (),
    clamp_columns: Sequence[str] = (),
) -> str:
    """The query of a table's extract view, over the names of its source and of the status table."""
    for ident in (schema, table, *source.split("."), *status.split("."), *columns):
        if not _IDENT.match(ident):
            raise ValueError(f"not a plain identifier: {ident!r}")

    def expr(c: str) -> str:
        if c in json_columns:
            return f"to_json(t.`{c}`, map('ignoreNullFields', 'false')) AS `{c}`"
        if c in clamp_columns:
            return f"CASE WHEN t.`{c}` > DATE'2100-01-01' THEN DATE'1900-01-01' ELSE t.`{c}` END AS `{c}`"
        return f"t.`{c}`"

    select = ", ".join(expr(c) for c in columns)
    if cursor is None:
        return f"SELECT {select} FROM {source} t"
    return (
        f"SELECT {select} FROM {source} t "
        f"LEFT JOIN (SELECT tenant, {STATUS_TS} FROM {status} "
        f"WHERE schema_name = '{schema}' AND table_name = '{table}') s ON t.tenant = s.tenant "
        f"WHERE s.{STATUS_TS} IS NULL OR t.`{cursor}` > s.{STATUS_TS}"
    )


def publish_extract_view(
    spark: SparkSession,
    source_view: str,
    status_view: str,
    schema: str,
    table: str,
    cursor: str | None,
    columns: Sequence[str],
    json_columns: Sequence[str] = (),
    clamp_columns: Sequence[str] = (),
) -> str:
    """Create or replace the session's view ``<schema>_<table>_vw`` over a source view.

    The view is SQL text over the two names, so it resolves the status table at
    each read: after the status table is replaced, the next read of the same view
    returns the delta for the new checkpoints. Returns the view name.
    """
    name = f"{schema}_{table}_vw"
    body = extract_view_sql(source_view, status_view, schema, table, cursor, columns, json_columns, clamp_columns)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {body}")
    return name
