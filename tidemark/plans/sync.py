"""The replication run: load every selected table per tenant, then consolidate.

For each table the run reads the current checkpoints, extracts one batch covering
all of the table's load tenants in a single scan, lands it, and only then writes the
advanced checkpoints. After every table is loaded, consolidated tables are refreshed:
those of merge-loaded tables from the rows that changed, the others as a whole if their
landing tables changed.

Each table's columns are recorded with its first load. When they change, its landing
tables are created anew and loaded completely, whatever their checkpoints.

Load methods:

* full: the landing table is written as a new committed version in which every
  load tenant's rows are replaced by all its current rows.
* incremental: the batch is appended as one partition per tenant, named after the
  checkpoint it started from; rerunning a batch that did not reach its checkpoint
  write replaces those rows instead of adding them again.
* merge: the batch replaces the tenant's stage partition, then is upserted by key
  into the hash-bucketed landing table; only the buckets it touches are rewritten.

The checkpoint of a table is written after its data, so a stop between the two
leaves a checkpoint that still points before the landed batch; the rerun extracts
the same batch and overwrites it. One writer per table at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import extract as ex
from tidemark.operators.conform import conform_types, landing_schema
from tidemark.operators.consolidate import binary_uuids, consolidate
from tidemark.operators.merge import upsert
from tidemark.plans.catalog import FULL, INCREMENTAL, MERGE, TableSpec
from tidemark.plans.consolidated import HOLDERS, CountedTable
from tidemark.plans.store import BucketedTable, PartitionedTable, VersionedTable, folder_exists
from tidemark.sources.tables import STATUS_SCHEMA

if TYPE_CHECKING:
    from tidemark.plans.names import CatalogNames

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("tenant", T.StringType()),
        T.StructField("source_schema", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("load_method", T.StringType()),
        T.StructField("rows_extracted", T.LongType()),
        T.StructField("rows_landed", T.LongType()),
        T.StructField("checkpoint_before", T.TimestampNTZType()),
        T.StructField("checkpoint_after", T.TimestampNTZType()),
    ]
)


class SyncInterrupted(RuntimeError):
    """Raised when a run is told to stop between a table's data write and its checkpoint write."""


def batch_key(checkpoint: dt.datetime | None) -> str:
    """Name of the append partition of a batch that starts from ``checkpoint``."""
    return "initial" if checkpoint is None else "after-" + checkpoint.strftime("%Y%m%dT%H%M%S%f")


@dataclass(frozen=True)
class LoadResult:
    tenant: str
    schema: str
    table: str
    load_method: str
    rows_extracted: int
    rows_landed: int
    checkpoint_before: dt.datetime | None
    checkpoint_after: dt.datetime | None


class Warehouse:
    """Where a replication keeps its landing, stage, status and consolidated tables."""

    def __init__(self, spark: SparkSession, root: str, source_database: str = "source", merge_buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.source_database = source_database
        # Hash buckets of a new merge landing table (default: sized from its first batch);
        # a merge rewrites only the buckets its batch touches.
        self.merge_buckets = merge_buckets
        self._generations: dict[tuple[str, str], int] = {}

    def _columns(self, spec: TableSpec) -> VersionedTable:
        """The record of a table's landing columns and of how often its landing table was created."""
        return VersionedTable(self.spark, f"{self.root}/columns/{self.source_database}_{spec.schema}/{spec.table}")

    def generation(self, spec: TableSpec) -> int:
        """How often the table's landing table has been created."""
        key = (spec.schema, spec.table)
        if key not in self._generations:
            record = self._columns(spec)
            self._generations[key] = record.read().first().generation if record.exists() else 1
        return self._generations[key]

    def columns_changed(self, spec: TableSpec) -> bool:
        """Whether the landing table was loaded with other columns than ``spec`` has."""
        record = self._columns(spec)
        return record.exists() and record.read().first().columns != _column_list(spec)

    def create_anew(self, spec: TableSpec) -> None:
        """From now on, this object reads and writes a new landing table; others follow with :meth:`record_columns`."""
        key = (spec.schema, spec.table)
        self._generations[key] = self.generation(spec) + 1
        while folder_exists(self.spark, self.landing_path(spec)):
            self._generations[key] += 1

    def record_columns(self, spec: TableSpec) -> None:
        """Record the columns and the landing table that a finished load has left."""
        record, row = self._columns(spec), (self.generation(spec), _column_list(spec))
        if not record.exists() or tuple(record.read().first()) != row:
            record.write(self.spark.createDataFrame([row], "generation int, columns string").coalesce(1))

    def landing_path(self, spec: TableSpec) -> str:
        path = f"{self.root}/landing/{self.source_database}_{spec.schema}/{spec.table}"
        return path if self.generation(spec) == 1 else f"{path}-{self.generation(spec)}"

    def landing(self, spec: TableSpec):
        if spec.load_method == MERGE:
            return BucketedTable(self.spark, self.landing_path(spec), ["tenant", *spec.merge_keys], self.merge_buckets)
        if spec.load_method == FULL:
            return VersionedTable(self.spark, self.landing_path(spec))
        return PartitionedTable(self.spark, self.landing_path(spec), ["tenant", "batch"])

    def stage(self, spec: TableSpec) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/stage/{self.source_database}_{spec.schema}/{spec.table}")

    def row_schema(self, spec: TableSpec) -> T.StructType:
        """The landing columns of a table after its tenant."""
        return T.StructType([T.StructField("tenant", T.StringType()), *landing_schema(spec.columns).fields])

    @property
    def status(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/status/checkpoints")

    def changes(self, spec: TableSpec) -> VersionedTable:
        """For each merge, the landing rows that it added (1) and removed (-1), in column ``HOLDERS``."""
        return VersionedTable(self.spark, f"{self.landing_path(spec)}/_changes")

    def consolidated(self, spec: TableSpec) -> VersionedTable | CountedTable:
        """The consolidated table; that of a merge-loaded table is counted, and separate for each set of settings."""
        path = f"{self.root}/{spec.target_database}/{spec.target_schema}/{spec.target_table}"
        if spec.load_method != MERGE:
            return VersionedTable(self.spark, path)
        schema = binary_uuids(self.spark.createDataFrame([], landing_schema(spec.columns)), _uuid_columns(spec)).schema
        settings = hashlib.sha256(f"{self.landing_path(spec)}\n{_settings(spec)}".encode()).hexdigest()[:12]
        return CountedTable(self.spark, f"{path}/{settings}", spec.merge_keys, schema)

    def read_landing(self, spec: TableSpec) -> DataFrame:
        """All tenants' landing rows of a table: tenant plus the landing columns."""
        cols = ["tenant", *spec.column_names]
        store = self.landing(spec)
        if not store.exists():
            return self.spark.createDataFrame([], self.row_schema(spec))
        if spec.load_method == MERGE:
            return store.read(self.row_schema(spec)).select(*cols)
        if spec.load_method == FULL:
            return store.read().select(*cols)
        return store.read(landing_read_schema(spec)).select(*cols)

    def read_status(self, initial: DataFrame | None) -> DataFrame:
        if self.status.exists():
            return self.status.read()
        if initial is not None:
            return initial
        return self.spark.createDataFrame([], STATUS_SCHEMA)


def _column_list(spec: TableSpec) -> str:
    return json.dumps([[c.name, c.landing_type] for c in spec.columns])


def _uuid_columns(spec: TableSpec) -> list[str]:
    return [c.name for c in spec.columns if c.as_binary]


def _settings(spec: TableSpec) -> str:
    """What a consolidated table depends on besides the landing rows."""
    return json.dumps([_column_list(spec), _uuid_columns(spec), spec.consolidate_tenants])


def extract_batch(source: DataFrame, spec: TableSpec, ckpts: Mapping[str, dt.datetime | None]) -> DataFrame:
    """The rows a load takes from a source table, in landing types."""
    rows = ex.extract_delta(source, spec.cursor, dict(ckpts), spec.load_tenants)
    json_cols = [c.name for c in spec.columns if c.as_json]
    clamp_cols = [c.name for c in spec.columns if c.clamp_date]
    return conform_types(ex.extract_projection(rows, json_cols, clamp_cols), spec.columns)


def _tenant_stats(df: DataFrame, cursor: str | None) -> dict[str, tuple[int, dt.datetime | None]]:
    """Per tenant, in one job: its rows and their greatest cursor."""
    hw = F.max(cursor) if cursor else F.lit(None).cast("timestamp_ntz")
    return {r.tenant: (r.n, r.hw) for r in df.groupBy("tenant").agg(F.count(F.lit(1)).alias("n"), hw.alias("hw")).collect()}


def selected_checkpoints(status: DataFrame, specs: Sequence[TableSpec]) -> dict[tuple[str, str], dict[str, dt.datetime | None]]:
    """Checkpoints of the selected tables by tenant; only these tables' status rows reach the driver.

    Raises ``RepeatedStatusKey`` if any of their keys occurs more than once.
    """
    found: dict[tuple[str, str], dict[str, dt.datetime | None]] = {(s.schema, s.table): {} for s in specs}
    mine = F.lit(False)
    for schema, table in found:
        mine = mine | ((F.col("schema_name") == schema) & (F.col("table_name") == table))
    for r in status.where(mine).select(*ex.STATUS_KEY, ex.STATUS_TS).collect():
        of = found[r.schema_name, r.table_name]
        if r.tenant in of:
            raise ex.RepeatedStatusKey(f"status key ({r.schema_name}, {r.table_name}, {r.tenant}) occurs more than once")
        of[r.tenant] = r[ex.STATUS_TS]
    return found


Counts = dict[str, int]
BatchStats = dict[str, tuple[int, dt.datetime | None]]


def land_table(warehouse: Warehouse, spec: TableSpec, rows: DataFrame) -> None:
    """Recreate the landing tables of ``spec``'s load tenants from ``rows``, in landing types."""
    mine = F.col("tenant").isin(list(spec.load_tenants))
    batch = conform_types(rows.where(mine), spec.columns)
    landing = warehouse.landing(spec)
    if spec.load_method == FULL:
        load_full(warehouse, spec, batch)
    elif spec.load_method == MERGE:
        new = batch.select("tenant", *spec.column_names)
        buckets = landing.bucket_count(new.count())
        landing.upsert_buckets(warehouse.read_landing(spec).where(~mine).unionByName(new), list(range(buckets)), buckets)
    else:
        if landing.exists():
            others = landing.read(landing_read_schema(spec)).where(~mine)
            warehouse.create_anew(spec)
            warehouse.landing(spec).overwrite_partitions(others)
        load_append(warehouse, spec, batch, {t: None for t in spec.load_tenants})
        warehouse.record_columns(spec)


def stage_batch(warehouse: Warehouse, spec: TableSpec, batch: DataFrame) -> DataFrame:
    """Replace the stage table with an extracted batch, in the landing table's columns, and read it back."""
    stage, schema = warehouse.stage(spec), warehouse.row_schema(spec)
    stage.write(batch.select(*schema.fieldNames()))
    return stage.read(schema=schema)


def load_full(warehouse: Warehouse, spec: TableSpec, batch: DataFrame) -> tuple[BatchStats, Counts]:
    """Replace each load tenant's landing rows with all its current rows, as one new committed version.

    A tenant whose source is now empty ends with no rows; other tenants' rows are kept.
    """
    landing = warehouse.landing(spec)
    mine = F.col("tenant").isin(list(spec.load_tenants))
    rows = batch.select("tenant", *spec.column_names)
    if landing.exists():
        rows = rows.unionByName(warehouse.read_landing(spec).where(~mine))
    landing.write(rows, partition_by=["tenant"])
    stats = _tenant_stats(warehouse.read_landing(spec).where(mine), None)
    return stats, {t: n for t, (n, _) in stats.items()}


def load_append(
    warehouse: Warehouse, spec: TableSpec, batch: DataFrame, ckpts: Mapping[str, dt.datetime | None]
) -> tuple[BatchStats, Counts]:
    """Append the batch as one partition per tenant, named after the checkpoint it started from.

    A retried batch (its checkpoint not yet advanced) has the same name and so
    replaces its own rows instead of adding them again.
    """
    landing = warehouse.landing(spec)
    landing.overwrite_partitions(batch.withColumn("batch", _batch_key_column(ckpts)))
    rows = landing.read(landing_read_schema(spec)).where(F.col("tenant").isin(list(spec.load_tenants)))
    # Counting by partition column reads only file footers; the batch's own stats read
    # just the partitions written now.
    landed = {r.tenant: r["count"] for r in rows.groupBy("tenant").count().collect()}
    return _tenant_stats(rows.where(_written_batches(ckpts)), spec.cursor), landed


def change_landing(
    warehouse: Warehouse, spec: TableSpec, changed: DataFrame, new_rows: int, merge: Callable[[DataFrame, DataFrame], DataFrame]
) -> None:
    """Replace the merge landing rows that have a key of ``changed`` by ``merge(these rows, changed)``.

    If the table is consolidated, the rows added and removed are stored first. The landing
    table's new version then names them, so they count exactly if that version does.
    """
    columns = warehouse.row_schema(spec).fieldNames()
    keys = ["tenant", *spec.merge_keys]

    def log(current: DataFrame) -> int:
        held = current.join(changed.select(*keys).distinct(), keys, "left_semi").select(*columns)
        after = merge(held, changed).select(*columns, F.lit(1).alias(HOLDERS))
        both = after.unionByName(held.withColumn(HOLDERS, F.lit(-1)))
        return warehouse.changes(spec).write(both.groupBy(*columns).agg(F.sum(HOLDERS).alias(HOLDERS)).where(F.col(HOLDERS) != 0))

    warehouse.landing(spec).upsert(changed, new_rows, warehouse.row_schema(spec), merge, log if spec.consolidate_tenants else None)


def load_merge(
    warehouse: Warehouse, spec: TableSpec, batch: DataFrame
) -> tuple[BatchStats, Counts]:
    """Stage the batch per tenant, then upsert it by key into the next version of the landing table.

    An empty batch leaves the landing table as it is.
    """
    staged = stage_batch(warehouse, spec, batch)
    extracted = _tenant_stats(staged, spec.cursor)
    if extracted:
        merge = lambda current, new: upsert(current, new, ["tenant", *spec.merge_keys], [spec.cursor])
        change_landing(warehouse, spec, staged, sum(n for n, _ in extracted.values()), merge)
    mine = F.col("tenant").isin(list(spec.load_tenants))
    landed = {t: n for t, (n, _) in _tenant_stats(warehouse.read_landing(spec).where(mine), None).items()}
    return extracted, landed


def load_table(
    warehouse: Warehouse,
    spec: TableSpec,
    source: DataFrame,
    checkpoints: Mapping[str, dt.datetime | None],
    initial_status: DataFrame | None = None,
    stop_before_status: bool = False,
) -> list[LoadResult]:
    """Load one table for all its load tenants and advance their checkpoints; return per-tenant results.

    If the table's columns changed since its last load, new landing tables are loaded from all
    source rows. They take the old ones' place once data and checkpoints are written, so a run
    that stops before starts over. Rows of tenants that are not loaded stay behind.
    """
    tenants = list(spec.load_tenants)
    if not tenants:
        return []
    if warehouse.columns_changed(spec):
        warehouse.create_anew(spec)
        checkpoints = {}
    if spec.load_method == FULL:
        ckpts = {t: None for t in tenants}
    else:
        ckpts = {t: checkpoints.get(t) for t in tenants}
    batch = extract_batch(source, spec, ckpts)
    if spec.load_method == FULL:
        extracted, landed = load_full(warehouse, spec, batch)
    elif spec.load_method == INCREMENTAL:
        extracted, landed = load_append(warehouse, spec, batch, ckpts)
    else:
        extracted, landed = load_merge(warehouse, spec, batch)

    if stop_before_status:
        raise SyncInterrupted(f"stopped after the data write of {spec.schema}.{spec.table}")

    results = []
    high_water = {}
    for t in tenants:
        n, hw = extracted.get(t, (0, None))
        before = ckpts.get(t)
        after = None
        if spec.load_method != FULL:
            after = before if hw is None else (hw if before is None else max(before, hw))
            if hw is not None:
                high_water[t] = hw
        results.append(LoadResult(t, spec.schema, spec.table, spec.load_method, n, landed.get(t, 0), before, after))
    if high_water:
        # the newest status is read again, so that loads of other tables keep what they wrote meanwhile
        moved = [(spec.schema, spec.table, t, ts) for t, ts in high_water.items()]
        updates = warehouse.spark.createDataFrame(moved, STATUS_SCHEMA).withColumnRenamed(ex.STATUS_TS, "_new")
        warehouse.status.write(ex.advance_checkpoint(warehouse.read_status(initial_status), updates))
    warehouse.record_columns(spec)
    return results


def _batch_key_column(ckpts: Mapping[str, dt.datetime | None]):
    expr = None
    for t, ts in sorted(ckpts.items()):
        expr = F.when(F.col("tenant") == t, F.lit(batch_key(ts))) if expr is None else expr.when(F.col("tenant") == t, F.lit(batch_key(ts)))
    return expr


def _written_batches(ckpts: Mapping[str, dt.datetime | None]):
    pred = F.lit(False)
    for t, ts in ckpts.items():
        pred = pred | ((F.col("tenant") == t) & (F.col("batch") == batch_key(ts)))
    return pred


def landing_read_schema(spec: TableSpec) -> T.StructType:
    """The stored columns of an incrementally loaded table, its partition columns last."""
    return T.StructType(
        [*landing_schema(spec.columns).fields, T.StructField("tenant", T.StringType()), T.StructField("batch", T.StringType())]
    )


def _refresh_merged(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Bring a merge-loaded table's consolidated table up to date with its landing table.

    Applies the recorded changes of every landing version since the last refresh, in order. A
    version without such a record (a landing table created in one go) is compared as a whole.
    """
    landing, target = warehouse.landing(spec), warehouse.consolidated(spec)
    mine = F.col("tenant").isin(list(spec.consolidate_tenants))
    form = lambda rows: binary_uuids(rows.where(mine).select(*spec.column_names, HOLDERS), _uuid_columns(spec))
    notes = {v: landing.note(v) for v in landing.manifest.versions_after(target.applied())}
    if None in notes.values():
        rows = form(warehouse.read_landing(spec).withColumn(HOLDERS, F.lit(1)))
        target.apply(rows.unionByName(target.read_counted().select(*target.columns, (-F.col(HOLDERS)).alias(HOLDERS))), max(notes))
    else:
        for version, change in notes.items():
            target.apply(form(warehouse.changes(spec).read(change)), version)
    return target.read()


def refresh_consolidated(warehouse: Warehouse, spec: TableSpec) -> DataFrame | None:
    """Bring one consolidated table up to date with its tenants' landing tables (skipped for an empty list).

    That of a merge-loaded table takes over the rows that changed. Others are rebuilt: each
    version is recorded with a digest of the landing files and settings it was built from, and
    while these stay the same, the table is left as it is. The record follows the data, so a
    stop between the two only means one refresh more.
    """
    if not spec.consolidate_tenants:
        return None
    if spec.load_method == MERGE:
        return _refresh_merged(warehouse, spec)
    table = consolidate(warehouse.read_landing(spec), spec.consolidate_tenants, _uuid_columns(spec), spec.column_names)
    target = warehouse.consolidated(spec)
    source = hashlib.sha256("\n".join([*sorted(warehouse.read_landing(spec).inputFiles()), _settings(spec)]).encode()).hexdigest()
    record = VersionedTable(warehouse.spark, f"{target.path}/_built_from")
    built = record.read().first() if record.exists() else None
    if built is None or (built.version, built.source) != (target.current_version(), source):
        version = target.write(table)
        record.write(warehouse.spark.createDataFrame([(version, source)], "version int, source string").coalesce(1))
    return target.read()


def sync_tables(
    warehouse: Warehouse,
    specs: Sequence[TableSpec],
    sources: Mapping[tuple[str, str], DataFrame],
    initial_status: DataFrame | None = None,
    stop_before_status: tuple[str, str] | None = None,
    names: CatalogNames | None = None,
) -> DataFrame:
    """Load every table of ``specs`` for its load tenants, then refresh consolidated tables.

    ``names`` makes all tables available in the catalog and keeps the names current.

    Returns one summary row per (tenant, schema, table) loaded. Raises on a repeated
    status key, on a source lacking catalog columns, and ``SyncInterrupted`` when
    told to stop before a table's status write.
    """
    checkpoints = selected_checkpoints(warehouse.read_status(initial_status), specs)
    for spec in specs:
        key = (spec.schema, spec.table)
        if key not in sources:
            raise KeyError(f"no source for {spec.schema}.{spec.table}")
        missing = [c for c in ("tenant", *spec.column_names) if c not in sources[key].columns]
        if missing:
            raise ValueError(f"source {spec.schema}.{spec.table} lacks catalog columns {missing}")
    results: list[LoadResult] = []
    for spec in specs:
        key = (spec.schema, spec.table)
        results.extend(load_table(warehouse, spec, sources[key], checkpoints[key], initial_status, stop_before_status == key))
    for spec in specs:
        refresh_consolidated(warehouse, spec)
    if names is not None:
        names.publish(specs, initial_status)
    rows = [
        (r.tenant, r.schema, r.table, r.load_method, r.rows_extracted, r.rows_landed, r.checkpoint_before, r.checkpoint_after)
        for r in results
    ]
    return warehouse.spark.createDataFrame(rows, SUMMARY_SCHEMA)


def with_tenants(spec: TableSpec, load: Sequence[str] | None = None, consolidate_tenants: Sequence[str] | None = None) -> TableSpec:
    """A copy of ``spec`` with other load or consolidation tenants."""
    return replace(
        spec,
        load_tenants=tuple(load) if load is not None else spec.load_tenants,
        consolidate_tenants=tuple(consolidate_tenants) if consolidate_tenants is not None else spec.consolidate_tenants,
    )
