"""Properties of merges, unions and catalog round trips."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.consolidate import union_tenants
from tidemark.operators.latest import latest_per_key
from tidemark.operators.merge import upsert
from tidemark.plans.store import save_catalog_table
from tidemark.sources.tables import scan_table

T0 = dt.datetime(2024, 1, 1)
SCHEMA = "tenant string, id string, v string, updated_at timestamp_ntz"

versions = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(["k1", "k2", "k3"]), st.sampled_from(["x", "y"]), st.integers(0, 20)),
    min_size=1,
    max_size=25,
    unique_by=lambda r: (r[0], r[1], r[3]),  # rows equal in key and time are copies
)


def as_rows(vs):
    return [(t, k, v, T0 + dt.timedelta(hours=h)) for t, k, v, h in vs]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vs=versions, cuts=st.lists(st.integers(0, 20), max_size=3))
def test_merging_batches_in_time_order_equals_one_merge(spark, vs, cuts):
    rows = as_rows(vs)
    everything = spark.createDataFrame(rows, SCHEMA)
    once = latest_per_key(everything, ["tenant", "id"], ["updated_at"])
    bounds = [T0 + dt.timedelta(hours=c) for c in sorted(set(cuts))] + [T0 + dt.timedelta(days=2)]
    target = spark.createDataFrame([], SCHEMA)
    low = None
    for high in bounds:
        batch = [r for r in rows if (low is None or r[3] >= low) and r[3] < high]
        if batch:
            target = upsert(target, spark.createDataFrame(batch, SCHEMA), ["tenant", "id"], ["updated_at"])
        low = high
    assert sorted(map(tuple, target.select(*once.columns).collect())) == sorted(map(tuple, once.collect()))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vs=versions)
def test_union_does_not_depend_on_tenant_order(spark, vs):
    rows = [("00000000-0000-0000-0000-00000000000" + k[-1], t, v, T0) for t, k, v, _ in vs]
    frames = [spark.createDataFrame([r for r in rows if r[1] == t] or [], "id string, tenant string, v string, ts timestamp_ntz") for t in ("a", "b")]
    one = sorted(map(tuple, union_tenants(frames, ["id"]).collect()))
    other = sorted(map(tuple, union_tenants(frames[::-1], ["id"]).collect()))
    assert one == other == sorted(set(one))


def test_catalog_table_round_trip(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS tidemark_test")
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n int")
    save_catalog_table(df, "tidemark_test", "rows", mode="overwrite")
    save_catalog_table(df.select("n", "k"), "tidemark_test", "rows", mode="append")  # append matches by name
    got = sorted(map(tuple, scan_table(spark, "tidemark_test", "rows").collect()))
    assert got == [("a", 1), ("a", 1), ("b", 2), ("b", 2)]
