"""Zone-less timestamps give the same results whatever the session time zone.

sf0.01 holds measurements inside the New York daylight-saving gap and overlap.
"""

import datetime as dt

import pytest
from tidemark.functions.columns import micros_to_ntz, ntz_micros, seconds_between


@pytest.fixture
def new_york(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", previous)


def test_micros_round_trip_through_a_gap(new_york):
    times = [dt.datetime(2024, 3, 10, 2, 30, 0, 1), dt.datetime(2023, 11, 5, 1, 30), dt.datetime(1969, 12, 31, 23, 59, 59, 999999)]
    df = new_york.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    out = df.select(micros_to_ntz(ntz_micros("t")).alias("back"), ntz_micros("t").alias("m")).collect()
    epoch = dt.datetime(1970, 1, 1)
    assert [r.back for r in out] == times
    assert [r.m for r in out] == [(t - epoch) // dt.timedelta(microseconds=1) for t in times]
    gap = df.select(seconds_between(df["t"], df["t"]).alias("g")).collect()
    assert all(r.g == 0 for r in gap)
