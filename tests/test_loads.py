"""Loads, checkpoints, recovery and consolidation on small hand-made tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.jobs.metadata import clinic_specs
from tidemark.jobs.sync import _sources
from tidemark.operators.consolidate import union_tenants
from tidemark.plans.catalog import ColumnSpec, TableSpec, table_specs
from tidemark.plans.sync import SyncInterrupted, Warehouse, sync_tables
from tidemark.sources.tables import CATALOG_SCHEMA, MAPPING_SCHEMA, STATUS_SCHEMA, read_source

T0 = dt.datetime(2024, 1, 1)
U1 = "00000000-0000-0000-0000-000000000001"
U2 = "00000000-0000-0000-0000-000000000002"

COLS = (
    ColumnSpec("id", "uuid", "string", as_binary=True),
    ColumnSpec("v", "text", "string"),
    ColumnSpec("updated_at", "timestamp without time zone", "timestamp"),
)


def spec(method, tenants=("a", "b"), consolidate=("a", "b")):
    cursor = {"merge": "updated_at", "incremental": "updated_at", "full": None}[method]
    return TableSpec("s", "t", COLS, method, cursor, tuple(tenants), tuple(consolidate), "an", "s", "t")


def source(spark, rows):
    return spark.createDataFrame(rows, "id string, tenant string, v string, updated_at timestamp_ntz")


def empty_status(spark):
    return spark.createDataFrame([], STATUS_SCHEMA)


def landed(wh, sp):
    return sorted(tuple(r) for r in wh.read_landing(sp).collect())


def run(spark, wh, sp, rows, **kw):
    return sync_tables(wh, [sp], {("s", "t"): source(spark, rows)}, empty_status(spark), **kw)


def test_merge_latest_wins_and_replay_changes_nothing(spark, scratch):
    wh, sp = Warehouse(spark, scratch), spec("merge")
    rows = [(U1, "a", "old", T0), (U1, "a", "new", T0 + dt.timedelta(1)), (U1, "a", "new", T0 + dt.timedelta(1)), (U2, "b", "x", None)]
    first = {r.tenant: r for r in run(spark, wh, sp, rows).collect()}
    assert landed(wh, sp) == [("a", U1, "new", T0 + dt.timedelta(1)), ("b", U2, "x", None)]
    assert first["a"].rows_extracted == 3 and first["a"].checkpoint_after == T0 + dt.timedelta(1)
    assert first["b"].checkpoint_after is None  # only NULL cursors: no checkpoint written
    status_before = wh.status.current_version()
    second = {r.tenant: r for r in run(spark, wh, sp, rows).collect()}
    assert second["a"].rows_extracted == 0 and second["a"].rows_landed == 1
    assert landed(wh, sp) == [("a", U1, "new", T0 + dt.timedelta(1)), ("b", U2, "x", None)]
    assert wh.status.current_version() == status_before


def test_merge_rejects_null_keys(spark, scratch):
    wh, sp = Warehouse(spark, scratch), spec("merge")
    with pytest.raises(Exception, match="NULL merge key"):
        run(spark, wh, sp, [(None, "a", "x", T0)])


def test_incremental_retry_replaces_its_batch(spark, scratch):
    wh, sp = Warehouse(spark, scratch), spec("incremental", consolidate=())
    rows = [(U1, "a", "x", T0), (U1, "a", "x", T0)]
    with pytest.raises(SyncInterrupted):
        run(spark, wh, sp, rows, stop_before_status=("s", "t"))
    assert not wh.status.exists()  # data written, checkpoint not
    summary = run(spark, wh, sp, rows).collect()
    assert landed(wh, sp) == [("a", U1, "x", T0), ("a", U1, "x", T0)]  # repeats kept, not doubled
    assert summary[0].checkpoint_after == T0


def test_full_load_replaces_and_forgets_deleted_rows(spark, scratch):
    wh, sp = Warehouse(spark, scratch), spec("full", consolidate=())
    run(spark, wh, sp, [(U1, "a", "x", None), (U2, "a", "y", None), (U2, "b", "z", None)])
    run(spark, wh, sp, [(U1, "a", "x", None)])
    assert landed(wh, sp) == [("a", U1, "x", None)]  # b's source is empty now: its rows are gone too
    assert not wh.status.exists()


def test_full_load_keeps_tenants_it_does_not_load(spark, scratch):
    wh = Warehouse(spark, scratch)
    run(spark, wh, spec("full", tenants=("a", "b"), consolidate=()), [(U1, "a", "x", None), (U2, "b", "y", None)])
    run(spark, wh, spec("full", tenants=("a",), consolidate=()), [(U2, "a", "new", None)])
    assert landed(wh, spec("full")) == [("a", U2, "new", None), ("b", U2, "y", None)]


def test_blank_tenant_list_skips_the_step(spark, scratch):
    wh, sp = Warehouse(spark, scratch), spec("incremental", tenants=(), consolidate=())
    assert run(spark, wh, sp, [(U1, "a", "x", T0)]).count() == 0


def test_union_rules(spark):
    a = source(spark, [(U1, "a", "x", T0), (U1, "a", "x", T0), (U2, "a", "p", T0)])
    b = source(spark, [(U1, "b", "x", T0), (U2, "b", "q", T0)])
    single = union_tenants([a], ["id"]).collect()
    assert len(single) == 3  # one tenant: no union, repeats survive
    both = union_tenants([a, b], ["id"]).collect()
    assert sorted((r.id.hex(), r.v) for r in both) == [(U1.replace("-", ""), "x"), (U2.replace("-", ""), "p"), (U2.replace("-", ""), "q")]
    assert union_tenants([b, a], ["id"]).count() == 3  # tenant order does not matter


def test_mapping_rules(spark):
    mapping = spark.createDataFrame(
        [
            ("db", "s", "*", "an", "s", None, "y", "a|b", "a"),
            ("db", "s", "t", "an", "x", "t2", "y", "b", ""),
            ("db", "s", "u", "an", "s", None, "Y", "a", "a"),
            ("db", "s", "u", "an", "s", None, "n", "a", "a"),
            ("other", "s", "*", "an", "s", None, "y", "a", "a"),
        ],
        MAPPING_SCHEMA,
    )
    catalog = spark.createDataFrame(
        [("s", "t", "id", 1, "uuid", None, None, "uuid"), ("s", "t", "created_at", 2, "timestamp", None, None, "timestamp"),
         ("s", "u", "id", 1, "uuid", None, None, "uuid")],
        CATALOG_SCHEMA,
    )
    specs = {(s.schema, s.table): s for s in table_specs(mapping, catalog, "db")}
    assert set(specs) == {("s", "t"), ("s", "u")}
    t = specs[("s", "t")]
    assert (t.load_tenants, t.consolidate_tenants, t.target_schema, t.target_table) == (("b",), (), "x", "t2")
    assert t.load_method == "incremental" and specs[("s", "u")].load_method == "full"
    assert specs[("s", "u")].load_tenants == ("a", "b")  # from the wildcard row: 'Y' and 'n' rows never apply


def test_unknown_table_is_an_error(spark):
    mapping = spark.createDataFrame([("db", "s", "missing", "an", "s", None, "y", "a", "a")], MAPPING_SCHEMA)
    catalog = spark.createDataFrame([("s", "t", "id", 1, "uuid", None, None, "uuid")], CATALOG_SCHEMA)
    with pytest.raises(ValueError, match="not in the column catalog"):
        table_specs(mapping, catalog, "db")


@pytest.mark.parametrize("stop_at", [("core", "facility"), ("core", "physician"), ("quality", "measurement")])
def test_stop_anywhere_then_rerun_equals_one_run(spark, data_root, scratch, stop_at):
    folder = f"{data_root}/sf0.001"
    specs = clinic_specs(spark, folder)
    status = read_source(spark, folder, "processing_status")

    def final_state(wh):
        lands = {(s.schema, s.table): sorted(map(tuple, wh.read_landing(s).collect())) for s in specs}
        st = sorted(map(tuple, wh.status.read().collect()))
        cons = {(s.schema, s.table): sorted(map(tuple, wh.consolidated(s).read().collect())) for s in specs}
        return lands, st, cons

    clean = Warehouse(spark, f"{scratch}/clean")
    sync_tables(clean, specs, _sources(spark, folder, specs), status)
    broken = Warehouse(spark, f"{scratch}/broken")
    with pytest.raises(SyncInterrupted):
        sync_tables(broken, specs, _sources(spark, folder, specs), status, stop_before_status=stop_at)
    sync_tables(broken, specs, _sources(spark, folder, specs), status)
    assert final_state(broken) == final_state(clean)


def test_incremental_rounds_equal_one_load(spark, data_root, scratch):
    """Without late rows, two delta loads land what one load lands."""
    folder = f"{data_root}/sf0.001"
    spec_m = [s for s in clinic_specs(spark, folder) if s.table == "measurement"][0]
    src = read_source(spark, folder, "measurement").where(F.col("created_at").isNotNull())
    cut = dt.datetime(2024, 3, 1)
    once = Warehouse(spark, f"{scratch}/once")
    sync_tables(once, [spec_m], {("quality", "measurement"): src}, empty_status(spark))
    twice = Warehouse(spark, f"{scratch}/twice")
    sync_tables(twice, [spec_m], {("quality", "measurement"): src.where(F.col("created_at") < F.lit(cut))}, empty_status(spark))
    sync_tables(twice, [spec_m], {("quality", "measurement"): src}, empty_status(spark))
    assert sorted(map(tuple, twice.read_landing(spec_m).collect())) == sorted(map(tuple, once.read_landing(spec_m).collect()))


def test_merge_rewrites_only_touched_buckets(spark, scratch):
    import glob

    wh, sp = Warehouse(spark, scratch, merge_buckets=16), spec("merge")
    rows = [(f"00000000-0000-0000-0000-{i:012d}", "a", "v", T0) for i in range(200)]
    run(spark, wh, sp, rows)
    base = wh.landing_path(sp)
    assert len(glob.glob(f"{base}/w=1/_bucket=*")) == 16
    changed = rows + [(rows[0][0], "a", "changed", T0 + dt.timedelta(days=1))]
    run(spark, wh, sp, changed)
    assert len(glob.glob(f"{base}/w=2/_bucket=*")) == 1
    got = {r.id: r.v for r in wh.read_landing(sp).collect()}
    assert len(got) == 200 and got[rows[0][0]] == "changed" and got[rows[1][0]] == "v"


def test_preview_takes_five_distinct_rows_of_the_table(spark, data_root):
    from tidemark.jobs.sync import consolidate_facility, preview_consolidated

    folder = f"{data_root}/sf0.001"
    table = [tuple(r) for r in consolidate_facility(spark, folder).collect()]
    rows = [tuple(r) for r in preview_consolidated(spark, folder).collect()]
    assert len(rows) == min(5, len(table)) and len(set(rows)) == len(rows)
    assert all(r in table for r in rows)


def test_delta_loads_keep_rows_deleted_at_the_source(spark, scratch):
    for method in ("merge", "incremental"):
        wh, sp = Warehouse(spark, f"{scratch}/{method}"), spec(method, consolidate=())
        run(spark, wh, sp, [(U1, "a", "x", T0), (U2, "a", "y", T0)])
        run(spark, wh, sp, [(U1, "a", "x2", T0 + dt.timedelta(days=1))])  # U2 deleted at the source
        assert sorted(r.id for r in wh.read_landing(sp).collect()) == sorted([U1, U2] + ([U1] if method == "incremental" else []))


def test_union_rejects_tenants_with_other_schemas(spark):
    a = source(spark, [(U1, "a", "x", T0)])
    b = spark.createDataFrame([(U1, "b", 1, T0)], "id string, tenant string, v int, updated_at timestamp_ntz")
    with pytest.raises(ValueError, match="differ in columns or types"):
        union_tenants([a, b], ["id"])
