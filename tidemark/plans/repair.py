"""Repairs of landing tables that delta loads cannot make.

Delta extracts only see rows whose cursor moved past the checkpoint. They miss rows that
arrived late or without a cursor, and they never learn of deleted rows. Both repairs compare
a landing table with its whole source. They leave checkpoints alone, and running one again
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.compare import differing_ranges, key_range, rows_beyond
from tidemark.plans.catalog import TableSpec
from tidemark.plans.sync import Warehouse, change_landing, extract_batch, landing_read_schema, refresh_consolidated
from tidemark.session import shared_dir

REPAIR = "repair-"


def add_missing_rows(warehouse: Warehouse, spec: TableSpec, source: DataFrame) -> DataFrame:
    """Append the load tenants' source rows that an incrementally loaded table lacks.

    A row that the source holds n times ends up n times in the landing table. Only rows in ranges
    of keys on which the two differ are compared one by one. The missing rows
    are staged, then appended as a batch of their own. Returns all landing rows, with
    ``backfilled`` true for those that any repair has added.
    """
    rows = extract_batch(source, spec, {}).select("tenant", *spec.column_names)
    stage, landing = warehouse.stage(spec), warehouse.landing(spec)
    shared_dir(warehouse.spark)
    source_rows, landed_rows = differing_ranges(rows, warehouse.read_landing(spec), [F.col("tenant"), *map(key_range, spec.merge_keys)])
    version = stage.write(rows_beyond(source_rows, landed_rows))
    missing = stage.read(version, warehouse.row_schema(spec))
    landing.overwrite_partitions(missing.withColumn("batch", F.lit(f"{REPAIR}{version}")))
    refresh_consolidated(warehouse, spec)
    landed = landing.read(landing_read_schema(spec))
    return landed.select("tenant", *spec.column_names, F.col("batch").startswith(REPAIR).alias("backfilled"))


def remove_deleted_rows(warehouse: Warehouse, spec: TableSpec, source: DataFrame) -> DataFrame | None:
    """Remove the load tenants' keys that the source no longer holds from a merged table.

    Only the buckets that hold such keys are rewritten. The consolidated table is refreshed
    afterwards and returned (None if the table is not consolidated).
    """
    shared_dir(warehouse.spark)
    keys = ["tenant", *spec.merge_keys]
    landed = warehouse.read_landing(spec).where(F.col("tenant").isin(list(spec.load_tenants))).select(*keys)
    deleted = landed.join(source.select(*keys), keys, "left_anti").checkpoint()
    change_landing(warehouse, spec, deleted, 0, lambda current, gone: current.join(gone, keys, "left_anti"))
    return refresh_consolidated(warehouse, spec)
