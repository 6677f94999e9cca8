"""Repairs add exactly the missing rows, remove exactly the deleted keys, and change nothing when run again."""

from collections import Counter

from pyspark.sql import functions as F

from tidemark.jobs.metadata import clinic_specs
from tidemark.operators.compare import rows_beyond
from tidemark.plans.catalog import spec_for
from tidemark.plans.repair import add_missing_rows, remove_deleted_rows
from tidemark.plans.sync import Warehouse, land_table, load_table
from tidemark.sources.tables import read_source


def test_missing_rows_are_added_once(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    spec = spec_for(clinic_specs(spark, folder), "quality", "measurement")
    source = read_source(spark, folder, "measurement").where(F.col("tenant").isin(list(spec.load_tenants)))
    source = source.unionByName(source.where("id % 10 = 0"))
    warehouse = Warehouse(spark, scratch)
    land_table(warehouse, spec, source.where("id % 7 > 0"))
    expected = Counter((str(r.id), r.id % 7 == 0) for r in source.select("id").collect())
    for _ in range(2):
        assert Counter((r.id, r.backfilled) for r in add_missing_rows(warehouse, spec, source).collect()) == expected
    assert not warehouse.status.exists()


def test_deleted_keys_are_removed(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    spec = spec_for(clinic_specs(spark, folder), "core", "physician")
    source = read_source(spark, folder, "physician")
    warehouse = Warehouse(spark, scratch, merge_buckets=4)
    load_table(warehouse, spec, source, {})
    left = source.where(F.crc32("id") % 3 > 0)
    expected = {(r.tenant, r.id) for r in left.where(F.col("tenant").isin(list(spec.load_tenants))).collect()}
    for _ in range(2):
        consolidated = remove_deleted_rows(warehouse, spec, left)
        assert {(r.tenant, r.id) for r in warehouse.read_landing(spec).collect()} == expected
        assert {bytes(r.id).hex() for r in consolidated.collect()} == {i.replace("-", "") for _, i in expected}


def test_rows_beyond_another_table_keep_their_number(spark):
    schema = "id long, note string, at timestamp_ntz"
    left = spark.createDataFrame([(1, "a", None)] * 3 + [(2, None, None)] * 2 + [(None, None, None), (3, "b", None), (4, "", None)], schema)
    right = spark.createDataFrame([(None, 1, "a"), (None, 2, None), (None, 2, None), (None, 3, "c"), (None, 4, None)], "at timestamp_ntz, id long, note string")
    found = rows_beyond(left, right)
    assert Counter(found.collect()) == Counter(left.exceptAll(right.select(*left.columns)).collect())
    assert found.count() == 5
