"""Checkpoint and extraction rules on small hand-made tables."""

import datetime as dt

import pytest

from tidemark.operators import extract as ex
from tidemark.sources.tables import STATUS_SCHEMA

C = dt.datetime(2024, 7, 1)
US = dt.timedelta(microseconds=1)


def status(spark, rows):
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def rows(spark, data):
    return spark.createDataFrame(data, "id int, tenant string, updated_at timestamp_ntz")


def ids(df):
    return sorted(r.id for r in df.collect())


def test_strict_comparison(spark):
    src = rows(spark, [(1, "a", C - US), (2, "a", C), (3, "a", C + US)])
    ckpts = ex.read_checkpoints(status(spark, [("core", "t", "a", C)]), "core", "t")
    assert ids(ex.extract_updated(src, ckpts)) == [3]


def test_null_cursor_only_without_checkpoint(spark):
    src = rows(spark, [(1, "a", None), (2, "b", None), (3, "c", None), (4, "a", C + US)])
    st = status(spark, [("core", "t", "a", C), ("core", "t", "b", None)])
    # a has a checkpoint; b's is NULL; c has no row at all.
    assert ids(ex.extract_updated(src, ex.read_checkpoints(st, "core", "t"))) == [2, 3, 4]


def test_other_tables_and_case_are_ignored(spark):
    src = rows(spark, [(1, "a", C - US)])
    st = status(spark, [("core", "other", "a", C), ("CORE", "T", "a", C), ("core", "t", "zz", C)])
    assert ids(ex.extract_updated(src, ex.read_checkpoints(st, "core", "t"))) == [1]


def test_repeated_status_key_is_rejected(spark):
    st = status(spark, [("core", "t", "a", C), ("core", "t", "a", C)])
    assert ex.validate_checkpoint_keys(st).collect()[0].row_count == 2
    with pytest.raises(ex.RepeatedStatusKey):
        ex.read_checkpoints(st, "core", "t")


def test_attach_checkpoint_never_multiplies(spark):
    src = rows(spark, [(1, "a", C), (1, "a", C), (2, "b", C)])
    st = status(spark, [("core", "t", "a", C), ("core", "x", "a", C)])
    got = sorted((r.id, r.checkpoint) for r in ex.attach_checkpoint(src, st, "core", "t").collect())
    assert got == [(1, C), (1, C), (2, None)]


@pytest.mark.parametrize(
    "columns,expected",
    [(["id", "created_at", "updated_at"], "updated_at"), (["id", "created_at"], "created_at"), (["id"], None)],
)
def test_method_from_column_names(columns, expected):
    assert ex.cursor_of(columns) == expected


def test_advance_checkpoint(spark):
    st = status(spark, [("core", "t", "a", C), ("core", "t", "b", None), ("CORE", "T", "a", C), ("core", "t", "d", C)])
    upd = spark.createDataFrame(
        [("core", "t", "a", C - US), ("core", "t", "b", C), ("core", "t", "c", C), ("core", "t", "e", None)],
        "schema_name string, table_name string, tenant string, _new timestamp_ntz",
    )
    got = {tuple(r)[:3]: r[3] for r in ex.advance_checkpoint(st, upd).collect()}
    assert got == {
        ("core", "t", "a"): C,  # never moves back
        ("core", "t", "b"): C,
        ("core", "t", "c"): C,  # new key
        ("CORE", "T", "a"): C,
        ("core", "t", "d"): C,
    }


def test_view_reads_status_at_each_read(spark):
    src = spark.createDataFrame(
        [(1, "a", C - US), (2, "a", C + US), (3, "b", C - US)], "id int, tenant string, created_at timestamp_ntz"
    )
    src.createOrReplaceTempView("view_test_src")
    status(spark, [("s", "t", "a", C)]).createOrReplaceTempView("view_test_status")
    name = ex.publish_extract_view(spark, "view_test_src", "view_test_status", "s", "t", "created_at", ["id", "tenant", "created_at"])
    assert name == "s_t_vw"
    assert ids(spark.table(name)) == [2, 3]
    status(spark, [("s", "t", "a", C + US), ("s", "t", "b", C)]).createOrReplaceTempView("view_test_status")
    assert ids(spark.table(name)) == []


def test_filter_reaches_the_scan(spark, scratch):
    path = f"{scratch}/src"
    rows(spark, [(1, "a", C)]).write.parquet(path)
    src = spark.read.parquet(path)
    plan = ex.extract_updated(src, {"a": C})._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThan(updated_at" in plan


def test_view_rejects_names_that_are_not_identifiers(spark):
    with pytest.raises(ValueError, match="plain identifier"):
        ex.publish_extract_view(spark, "src", "status", "core'; DROP", "t", "created_at", ["id"])
