"""Master records, table comparison and restored types."""

import datetime as dt

import pytest

from tests.test_linkage_and_estimates import T
from tidemark.jobs.restore import restore_measurement
from tidemark.operators.compare import compare_tables, differing_ranges, key_range
from tidemark.session import shared_dir


@pytest.mark.parametrize("few", [0, 1_000_000])
def test_compare_tables(spark, monkeypatch, few):
    shared_dir(spark)
    monkeypatch.setattr("tidemark.operators.compare.BROADCAST_RANGES", few)
    schema = "k string, a string, b string, c array<struct<x: int>>"
    same = [(str(k), "a", None, [(k,)]) for k in range(5000)]
    left = spark.createDataFrame([*same, ("x", "1", None, None), ("-3", "a", None, []), ("7777", "a", "b", None), (None, "n", None, None)], schema)
    right = spark.createDataFrame([*same[::-1], same[9], ("y", "1", None, None), ("-3", None, "a", []), ("7777", "a", "b", None), (None, "n", None, None)], schema)
    found = {tuple(r) for r in compare_tables(left, right, ["k"], [key_range("k")]).collect()}
    assert found == {("9", "repeated", 1, 2), ("x", "missing", 1, 0), ("y", "deleted", 0, 1), ("-3", "changed", 1, 1)}
    moved = differing_ranges(left, right, [key_range("k")])
    assert moved[0].count() < 1100 and moved[0].columns == left.columns
    assert compare_tables(left, left, ["k"], [key_range("k")]).collect() == []


def test_metrics_are_restored(spark, scratch):
    texts = ['[{"name":"a","value":null},{"name":null,"value":3}]', "[]", None, '[{"name":"a"', ""]
    landed = spark.createDataFrame([("north", str(k), t) for k, t in enumerate(texts)], "tenant string, id string, metrics string")
    found = [tuple(r) for r in restore_measurement(landed, f"{scratch}/rejects").orderBy("id").collect()]
    assert found == [("north", 0, [("a", None), (None, 3)], False), ("north", 1, [], False), ("north", 2, None, False), ("north", 3, None, True), ("north", 4, None, True)]
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/rejects").collect()) == [("north", "3", texts[3]), ("north", "4", "")]
