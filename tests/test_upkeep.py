"""Consolidated tables follow changes, names follow syncs, and changed columns lead to complete loads."""

import pytest
from pyspark.sql import functions as F
from tidemark.jobs.history import incremental_rounds_missed_rows
from tidemark.jobs.metadata import clinic_specs
from tidemark.operators.consolidate import consolidate
from tidemark.plans import sync as plans
from tidemark.plans.catalog import spec_for
from tidemark.plans.names import CatalogNames
from tidemark.plans.sync import Warehouse, sync_tables
from tidemark.session import table_path
from tidemark.sources.tables import read_source

PHYSICIAN, MEASUREMENT = ("core", "physician"), ("quality", "measurement")


def rows_of(df):
    return sorted(map(str, df.collect()))


def recomputed(warehouse, spec):
    return rows_of(consolidate(warehouse.read_landing(spec), spec.consolidate_tenants, ["id", "facility_id"], spec.column_names))


def test_names_follow_later_syncs(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    specs = clinic_specs(spark, folder)
    warehouse = Warehouse(spark, scratch, "followed")
    names = CatalogNames(warehouse, {(s.schema, s.table): table_path(folder, s.table) for s in specs})
    sources = {(s.schema, s.table): read_source(spark, folder, s.table) for s in specs}
    count = lambda: {(n.object_type, n.table, n.tenant): spark.table(f"{n.database}.{n.name}").count() for n in names.objects(specs)}
    sync_tables(warehouse, specs, {k: v.where("crc32(string(id)) % 2 = 0") for k, v in sources.items()}, names=names)
    first = count()
    sync_tables(warehouse, specs, sources, names=names)
    second = count()
    for s in specs:
        for t in s.load_tenants:
            assert second["landing", s.table, t] == warehouse.read_landing(s).where(F.col("tenant") == t).count()
        assert not s.consolidate_tenants or second["consolidated", s.table, None] == warehouse.consolidated(s).read().count()
    assert second["landing", "facility", "north"] > first["landing", "facility", "north"]
    assert second["view", "measurement", None] <= first["view", "measurement", None]


def test_changed_columns_reload_everything(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    for key in (PHYSICIAN, MEASUREMENT):
        spec = spec_for(clinic_specs(spark, folder), *key)
        fewer = plans.replace(spec, columns=tuple(c for c in spec.columns if c.name not in ("npi", "note")))
        source = read_source(spark, folder, spec.table)
        sync_tables(Warehouse(spark, scratch), [fewer], {key: source})
        with pytest.raises(plans.SyncInterrupted):
            sync_tables(Warehouse(spark, scratch), [spec], {key: source}, stop_before_status=key)
        sync_tables(Warehouse(spark, scratch), [spec], {key: source})
        sync_tables(Warehouse(spark, f"{scratch}/fresh"), [spec], {key: source})
        kept, fresh = Warehouse(spark, scratch), Warehouse(spark, f"{scratch}/fresh")
        assert rows_of(kept.read_landing(spec)) == rows_of(fresh.read_landing(spec))
        assert rows_of(kept.read_status(None)) == rows_of(fresh.read_status(None))
        assert rows_of(kept.consolidated(spec).read()) == rows_of(fresh.consolidated(spec).read())
