"""Catalog names for everything a replication keeps, so that users can query it by name.

Names are lasting views over the files of the current version. Extract views are defined once:
they read the source and the status table by name, so they follow every checkpoint. All other
names are pointed to the newest version at the end of each sync.

Databases, for source database ``d``, schema ``s``, tenant ``t``, target database and schema ``x``, ``y``:

* ``d_extract``: the extract view ``s_table_vw`` of each table, and ``checkpoints``
* ``d_source``: the source tables that these views read, as ``s_table``
* ``d_s_t``: the tenant's landing tables, named as in the source, and ``stage_table`` for merges
* ``x_y``: consolidated tables
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.extract import STATUS_TS, extract_view_sql
from tidemark.plans.catalog import MERGE, TableSpec
from tidemark.plans.consolidated import CountedTable
from tidemark.plans.store import BucketedTable, PartitionedTable, VersionedTable
from tidemark.plans.sync import Warehouse


@dataclass(frozen=True)
class NamedTable:
    """What a name stands for; ``tenant`` is None for views and consolidated tables."""

    object_type: str
    schema: str
    table: str
    tenant: str | None
    database: str
    name: str


def _view(spark: SparkSession, database: str, name: str, query: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {query}")


def _stored_rows(table: DataFrame, folders: Sequence[str], tenant: str | None = None) -> str:
    """A query over the folders of a stored table, for one tenant if given."""
    there = bool(table.inputFiles())  # an empty table may have no file to read its columns from
    columns = ", ".join(f"CAST({f'`{f.name}`' if there else 'NULL'} AS {f.dataType.simpleString()}) AS `{f.name}`" for f in table.schema if f.name != "tenant")
    if not there:
        return f"SELECT {columns} WHERE false"
    path = folders[0] if len(folders) == 1 else f"{{{','.join(folders)}}}"
    return f"SELECT {columns} FROM parquet.`{path}`" + (f" WHERE tenant = '{tenant}'" if tenant else "")


def _folders(store: BucketedTable | CountedTable | PartitionedTable | VersionedTable) -> list[str]:
    """Where a table's current rows lie."""
    if isinstance(store, CountedTable):
        return store.table.folders()
    if isinstance(store, BucketedTable):
        return store.folders()
    return [store.path if isinstance(store, PartitionedTable) else f"{store.path}/v={store.current_version()}"]


class CatalogNames:
    """Keeps the names of a warehouse's tables; ``sources`` gives the path of each source table."""

    def __init__(self, warehouse: Warehouse, sources: Mapping[tuple[str, str], str]):
        self.warehouse = warehouse
        self.sources = dict(sources)

    def objects(self, specs: Sequence[TableSpec]) -> list[NamedTable]:
        """All names of the given tables."""
        base, found = self.warehouse.source_database, []
        for s in specs:
            found.append(NamedTable("view", s.schema, s.table, None, f"{base}_extract", f"{s.schema}_{s.table}_vw"))
            for t in s.load_tenants:
                found.append(NamedTable("landing", s.schema, s.table, t, f"{base}_{s.schema}_{t}", s.table))
                if s.load_method == MERGE:
                    found.append(NamedTable("stage", s.schema, s.table, t, f"{base}_{s.schema}_{t}", f"stage_{s.table}"))
            if s.consolidate_tenants:
                found.append(NamedTable("consolidated", s.schema, s.table, None, f"{s.target_database}_{s.target_schema}", s.target_table))
        return found

    def _define_extract(self, spec: TableSpec, name: NamedTable) -> None:
        source = f"{spec.schema}_{spec.table}"
        tenants = ", ".join(f"'{t}'" for t in spec.load_tenants) or "NULL"
        _view(self.warehouse.spark, f"{self.warehouse.source_database}_source", source, f"SELECT * FROM parquet.`{self.sources[spec.schema, spec.table]}` WHERE tenant IN ({tenants})")
        query = extract_view_sql(
            f"{self.warehouse.source_database}_source.{source}", f"{name.database}.checkpoints", spec.schema, spec.table, spec.cursor, ["tenant", *spec.column_names],
            [c.name for c in spec.columns if c.as_json], [c.name for c in spec.columns if c.clamp_date],
        )
        _view(self.warehouse.spark, name.database, name.name, query)

    def publish(self, specs: Sequence[TableSpec], initial_status: DataFrame | None = None) -> None:
        """Define missing extract views, and point all other names to the newest versions."""
        spark, of = self.warehouse.spark, {(s.schema, s.table): s for s in specs}
        if not self.warehouse.status.exists():
            self.warehouse.status.write(self.warehouse.read_status(initial_status))
        status = f"{self.warehouse.status.path}/v={self.warehouse.status.current_version()}"
        _view(spark, f"{self.warehouse.source_database}_extract", "checkpoints", f"SELECT schema_name, table_name, tenant, {STATUS_TS} FROM parquet.`{status}`")
        for name in self.objects(specs):
            spec = of[name.schema, name.table]
            if name.object_type == "view":
                if not self._follows(spec, name):
                    self._define_extract(spec, name)
                continue
            if name.object_type == "consolidated":
                store = self.warehouse.consolidated(spec)
                rows = store.read()
            elif name.object_type == "landing":
                store, rows = self.warehouse.landing(spec), self.warehouse.read_landing(spec)
            else:
                store = self.warehouse.stage(spec)
                rows = store.read(schema=self.warehouse.row_schema(spec))
            _view(spark, name.database, name.name, _stored_rows(rows, _folders(store), name.tenant))

    def _follows(self, spec: TableSpec, name: NamedTable) -> bool:
        """Whether the extract view is there and has the table's columns."""
        spark, full = self.warehouse.spark, f"{name.database}.{name.name}"
        return spark.catalog.tableExists(full) and spark.table(full).columns == ["tenant", *spec.column_names]
