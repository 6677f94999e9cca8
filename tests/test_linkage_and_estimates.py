"""Record linkage on made-up records; estimates against exact answers."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tests.compare import duck
from tidemark.jobs import analytics

T = dt.datetime(2024, 1, 1)
D = dt.date(1970, 5, 4)


def person(pid, tenant, first, last, npi, dob, updated=T):
    # Made-up physician records for the test.
    return (pid, tenant, None, npi, first, None, last, None, dob, "x", True, T, updated)


def test_distinct_patient_estimates_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    est = {(r.tenant, r.facility_id): r.patients_estimate for r in analytics.approx_distinct_patients_per_facility(spark, folder).collect()}
    exact = dict(
        ((t, f), n)
        for t, f, n in duck(folder).sql(
            "SELECT tenant, facility_id, count(DISTINCT patient_id) FROM measurement WHERE facility_id IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    )
    assert set(est) == set(exact)
    within = sum(abs(est[k] - e) <= max(2, 0.05 * e) for k, e in exact.items())
    assert within >= 0.95 * len(exact)
    assert all(abs(est[k] - e) <= 0.15 * e + 2 for k, e in exact.items())


def test_quantile_estimates_within_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scores = {}
    for code, score in duck(folder).sql(
        "SELECT measure_code, score::DOUBLE FROM (SELECT DISTINCT id, measure_code, score FROM measurement) WHERE score IS NOT NULL"
    ).fetchall():
        scores.setdefault(code, []).append(score)
    for r in analytics.approx_score_quantiles(spark, folder).collect():
        values = scores[r.measure_code]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x < v for x in values) <= (q + 0.01) * n
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert min(values) <= v <= max(values)


def test_sample_size_and_repeatability(spark, data_root):
    folder = f"{data_root}/sf0.01"
    a = analytics.sample_measurements_per_tenant(spark, folder)
    b = analytics.sample_measurements_per_tenant(spark, folder)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    sizes = dict(a.groupBy("tenant").count().collect())
    for tenant, n in duck(folder).sql("SELECT tenant, count(*) FROM measurement GROUP BY 1").fetchall():
        assert abs(sizes.get(tenant, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_anomalies_are_judged_against_the_past(spark):
    rows = [(i, "a", "f", "QM-1", 50 + (i % 3), dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)) for i in range(40)]
    rows.append((99, "a", "f", "qm-1 ", 99, dt.datetime(2024, 1, 3)))  # a spelling variant of the same measure
    rows.append((100, "a", "new", "QM-1", 99, dt.datetime(2024, 1, 3)))  # no history of its own: judged by the tenant's
    rows.append((101, "a", "new", "QM-2", 99, dt.datetime(2024, 1, 3)))  # the tenant has none either
    df = spark.createDataFrame(rows, "id int, tenant string, facility_id string, measure_code string, score int, created_at timestamp_ntz")
    out = analytics.score_anomalies(df.withColumn("score", F.col("score").cast("decimal(12,2)")))
    flagged = {r.id: r.baseline for r in out.where("is_anomaly").collect()}
    assert flagged == {99: "facility", 100: "tenant"}
    assert 101 in {r.id for r in out.where("is_anomaly IS NULL").collect()}
    assert out.count() == len(rows)
