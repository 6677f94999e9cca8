"""Loads when nothing is new, when sources change shape, and when tables grow."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tidemark.jobs import extract, sync
from tidemark.jobs.metadata import clinic_specs
from tidemark.operators.extract import RepeatedStatusKey, attach_checkpoint
from tidemark.plans.catalog import spec_for
from tidemark.plans.store import BucketedTable
from tidemark.plans.sync import Warehouse, land_table, sync_tables
from tidemark.sources.tables import STATUS_SCHEMA, read_source


@pytest.fixture
def clinic(data_root, scratch):
    """A copy of the smallest source tables that a test may change."""
    folder = f"{scratch}/clinic"
    os.mkdir(folder)
    for name in ("facility", "physician", "measurement", "processing_status", "table_mapping", "column_catalog"):
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


def rewrite(spark, clinic, name, change):
    """Replace a table of the copy with a changed one."""
    change(spark.read.parquet(f"{clinic}/{name}.parquet")).write.parquet(f"{clinic}/new")
    shutil.move(f"{clinic}/{name}.parquet", f"{clinic}/old")
    shutil.move(f"{clinic}/new", f"{clinic}/{name}.parquet")


@pytest.mark.parametrize("table, column", [("facility", "code"), ("physician", "updated_at"), ("measurement", "created_at")])
def test_a_lost_or_retyped_column_stops_the_run(spark, clinic, table, column):
    rewrite(spark, clinic, table, lambda t: t.drop(column))
    with pytest.raises(ValueError, match=column):
        sync.sync_all_tables(spark, clinic)


def test_status_stays_when_nothing_advances(spark, clinic):
    rewrite(spark, clinic, "processing_status", lambda t: t.where("false").unionByName(everything_done(spark)))
    assert sync.advance_checkpoint(spark, clinic).count() == 8


def everything_done(spark):
    late = dt.datetime(2030, 1, 1)
    keys = [("core", "physician"), ("quality", "measurement")]
    return spark.createDataFrame([(*k, t, late) for k in keys for t in ("north", "lakeside", "summit", "harbor")], STATUS_SCHEMA)


def test_second_round_ignores_given_status_after_an_empty_first(spark, clinic):
    rewrite(spark, clinic, "measurement", lambda t: t.where(F.col("received_at") >= F.lit(sync.ROUND_ONE_CUT)))
    rewrite_status = read_source(spark, clinic, "measurement").where(F.col("tenant").isin("north", "summit"))
    assert sync.refresh_consolidated_two_rounds(spark, clinic).count() == rewrite_status.select("id").distinct().count()


def test_stage_is_replaced_by_each_batch(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    spec = spec_for(clinic_specs(spark, folder), "core", "physician")
    warehouse = Warehouse(spark, scratch)
    rows = read_source(spark, folder, "physician")
    sync_tables(warehouse, [spec], {("core", "physician"): rows})
    assert warehouse.stage(spec).read(schema=warehouse.row_schema(spec)).count() > 0
    sync_tables(warehouse, [spec], {("core", "physician"): rows.where("false")})
    staged = warehouse.stage(spec).read(schema=warehouse.row_schema(spec))
    assert staged.count() == 0 and staged.columns == ["tenant", *spec.column_names]
    assert extract.stage_physician_batch(spark, folder).columns == staged.columns


def test_landed_merge_rows_are_found_again(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    spec = spec_for(clinic_specs(spark, folder), "core", "physician")
    warehouse = Warehouse(spark, scratch)
    rows = read_source(spark, folder, "physician").dropDuplicates(["tenant", "id"])
    for _ in range(2):
        land_table(warehouse, spec, rows)
        assert warehouse.read_landing(spec).count() == rows.where(F.col("tenant").isin(list(spec.load_tenants))).count()


def test_a_sync_without_changes_leaves_consolidated_tables(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    spec = spec_for(clinic_specs(spark, folder), "quality", "measurement")
    warehouse, source = Warehouse(spark, scratch), {("quality", "measurement"): read_source(spark, folder, "measurement").where("created_at is not null")}
    versions = []
    for _ in range(2):
        sync_tables(warehouse, [spec], source)
        versions.append(warehouse.consolidated(spec).current_version())
    assert versions == [1, 1]


def test_a_small_table_grows_into_more_buckets(spark, scratch):
    table = BucketedTable(spark, f"{scratch}/grown", ["k"])
    table.ROWS_PER_BUCKET = 100
    merge = lambda current, new: current.join(new, "k", "left_anti").unionByName(new)
    for low, high in ((0, 50), (40, 2000), (1990, 2010)):
        new = spark.range(low, high).select(F.col("id").alias("k"), F.lit(high).alias("v"))
        table.upsert(new, high - low, new.schema, merge)
    assert table.bucket_count() == 21
    rows = {r.k: r.v for r in table.read(new.schema).collect()}
    assert len(rows) == 2010 and rows[39] == 50 and rows[40] == 2000 and rows[1995] == 2010
    assert table.read(new.schema).count() == 2010


def test_repeated_status_keys_are_rejected(spark):
    status = spark.createDataFrame([("s", "t", "north", None)] * 2, STATUS_SCHEMA)
    with pytest.raises(RepeatedStatusKey):
        attach_checkpoint(spark.createDataFrame([("north",)], "tenant string"), status, "s", "t")
