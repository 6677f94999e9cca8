"""Scalar functions and landing types on hand-made edge cases."""

import datetime as dt
import decimal
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import array_to_json, clamp_date, uuid_to_binary
from tidemark.operators.conform import apply_mapping, conform_types
from tidemark.plans.catalog import ColumnSpec

METRICS = T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.LongType())]))


def test_clamp_keeps_boundary_and_null(spark):
    df = spark.createDataFrame(
        [(dt.date(2100, 1, 1),), (dt.date(2100, 1, 2),), (None,), (dt.date(2999, 12, 31),), (dt.date(1950, 5, 5),)],
        "dob date",
    )
    got = [r[0] for r in df.select(clamp_date("dob")).collect()]
    assert got == [dt.date(2100, 1, 1), dt.date(1900, 1, 1), None, dt.date(1900, 1, 1), dt.date(1950, 5, 5)]


def test_uuid_bytes_ignore_case_and_keep_null(spark):
    u = "0038f4b2-4a2e-4ad7-ab6c-bd9f5412bb00"
    df = spark.createDataFrame([(u,), (u.upper(),), (None,)], "u string")
    got = [r[0] for r in df.select(uuid_to_binary("u")).collect()]
    assert got[0] == got[1] == bytes.fromhex(u.replace("-", ""))
    assert len(got[0]) == 16 and got[2] is None


@pytest.mark.parametrize("bad", ["0038f4b2-4a2e", "zz38f4b2-4a2e-4ad7-ab6c-bd9f5412bb00", "0038f4b24a2e4ad7ab6cbd9f5412bb0"])
def test_uuid_rejects_short_or_non_hex(spark, bad):
    df = spark.createDataFrame([(bad,)], "u string")
    with pytest.raises(Exception, match="not a UUID"):
        df.select(uuid_to_binary("u")).collect()


def test_metric_json_keeps_nulls_and_empty(spark):
    rows = [([("a", 1), (None, None)],), ([],), (None,)]
    df = spark.createDataFrame(rows, T.StructType([T.StructField("m", METRICS)]))
    got = [r[0] for r in df.select(array_to_json("m")).collect()]
    assert json.loads(got[0]) == [{"name": "a", "value": 1}, {"name": None, "value": None}]
    assert got[1] == "[]" and got[2] is None


def test_landing_types(spark):
    schema = "i int, b boolean, d date, n decimal(12,2), t timestamp_ntz, s string, big decimal(38,18)"
    row = (7, True, dt.date(2024, 2, 29), decimal.Decimal("1.50"), dt.datetime(2024, 1, 1, 12, 0, 0, 5), " x ", None)
    df = spark.createDataFrame([row, (None,) * 7], schema)
    cols = [
        ColumnSpec("i", "integer", "string"),
        ColumnSpec("b", "boolean", "string"),
        ColumnSpec("d", "date", "string"),
        ColumnSpec("n", "numeric", "decimal(12,2)"),
        ColumnSpec("t", "timestamp without time zone", "timestamp"),
        ColumnSpec("s", "text", "string"),
        ColumnSpec("big", "numeric", "decimal(38,18)"),
    ]
    out = conform_types(df, cols)
    assert [f.dataType for f in out.schema.fields] == [
        T.StringType(), T.StringType(), T.StringType(), T.DecimalType(12, 2), T.TimestampNTZType(), T.StringType(),
        T.DecimalType(38, 18),
    ]
    first, second = out.collect()
    assert tuple(first)[:6] == ("7", "true", "2024-02-29", decimal.Decimal("1.50"), dt.datetime(2024, 1, 1, 12, 0, 0, 5), " x ")
    assert all(v is None for v in second)


def test_zoned_timestamps_land_as_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 12, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = conform_types(df, [ColumnSpec("t", "timestamp with time zone", "timestamp")]).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert out == dt.datetime(2024, 3, 10, 12, 0)


def test_missing_catalog_column_is_an_error(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError, match="lacks catalog columns"):
        conform_types(df, [ColumnSpec("b", "text", "string")])


def test_apply_mapping_renames_casts_and_drops(spark):
    df = spark.createDataFrame([("x", 12, "drop")], "code string, beds int, other string")
    out = apply_mapping(df, [("code", "string", "facility_code", "string"), ("beds", "int", "bed_count", "string")])
    assert out.columns == ["facility_code", "bed_count"]
    assert tuple(out.collect()[0]) == ("x", "12")
