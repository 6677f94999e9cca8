"""Monitoring and analytics over the measurement source.

Most of these work over distinct measurements: rows equal in id are copies, so the
source is first projected to the needed columns and then deduplicated by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import seconds_between
from tidemark.jobs.history import current_physicians
from tidemark.operators.timeseries import previous_in_order, rolling_daily, sessions, trailing_baseline
from tidemark.sources.tables import read_source


def distinct_measurements(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """Measurement rows reduced to ``columns`` (plus id), one row per id.

    Rows equal in id are copies, so a distinct over the projection is a dedup by id;
    it plans as a hash aggregate that drops copies before the shuffle.
    """
    cols = ["id", *[c for c in columns if c != "id"]]
    return read_source(spark, source_dir, "measurement").select(*cols).distinct()


MEASUREMENT_ENRICHED_SQL = """
WITH m AS (SELECT DISTINCT id, tenant, measure_code, score, created_at, physician_id, facility_id FROM measurement),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant, id ORDER BY updated_at DESC NULLS LAST) AS rn FROM physician)
  WHERE rn = 1
), f AS (SELECT DISTINCT tenant, id, code, description FROM facility)
SELECT m.id, m.tenant, m.measure_code, m.score, m.created_at,
       c.last_name AS physician_last_name, c.npi AS physician_npi,
       f.code AS facility_code, f.description AS facility_description
FROM m
LEFT JOIN cur c ON c.tenant = m.tenant AND c.id = m.physician_id
LEFT JOIN f ON f.tenant = m.tenant AND f.id = m.facility_id
"""


def measurement_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct measurement with its current physician's name and its facility's code.

    The facility side is a size-checked broadcast, so the hot facility never meets a
    shuffle; the physician side joins by key and is left to adaptive execution, which
    broadcasts it when small and splits skewed partitions when large.
    """
    m = distinct_measurements(
        spark, source_dir, "tenant", "measure_code", "score", "created_at", "physician_id", "facility_id"
    )
    phys = current_physicians(read_source(spark, source_dir, "physician")).select(
        "tenant", F.col("id").alias("physician_id"), F.col("last_name").alias("physician_last_name"),
        F.col("npi").alias("physician_npi"),
    )
    fac = read_source(spark, source_dir, "facility").select(
        "tenant", F.col("id").alias("facility_id"), F.col("code").alias("facility_code"),
        F.col("description").alias("facility_description"),
    ).distinct()
    joined = m.join(fac, ["tenant", "facility_id"], "left").join(phys, ["tenant", "physician_id"], "left")
    return joined.select(
        "id", "tenant", "measure_code", "score", "created_at", "physician_last_name", "physician_npi",
        "facility_code", "facility_description",
    )


FACILITY_DAILY_MEASURE_STATS_SQL = """
WITH m AS (SELECT DISTINCT id, tenant, facility_id, measure_code, score, created_at FROM measurement
           WHERE created_at IS NOT NULL)
SELECT tenant, facility_id, CAST(created_at AS DATE) AS day, measure_code,
       count(*) AS measurements, count(score) AS scored, avg(score)::DOUBLE AS avg_score,
       min(score) AS min_score, max(score) AS max_score
FROM m GROUP BY tenant, facility_id, CAST(created_at AS DATE), measure_code
"""


def distinct_within_groups(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct rows, deduplicated inside one hash partitioning by the grouping keys.

    A later aggregation on ``keys`` reuses that partitioning, so dedup and aggregation
    share one shuffle. Only for keys fine enough that no single group is large (here
    they include the day).
    """
    return rows.repartition(*keys).distinct()


def facility_daily_measure_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per facility, day and measure code: counts and score statistics."""
    keys = ["tenant", "facility_id", "day", "measure_code"]
    m = (
        read_source(spark, source_dir, "measurement")
        .where(F.col("created_at").isNotNull())
        .select("id", "tenant", "facility_id", "measure_code", "score", F.to_date("created_at").alias("day"))
    )
    return (
        distinct_within_groups(m, keys)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("measurements"),
            F.count("score").alias("scored"),
            F.avg(F.col("score").cast("double")).alias("avg_score"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
    )


METRICS_EXPLODED_SQL = """
WITH m AS (SELECT DISTINCT ON (id) id, metrics FROM measurement)
SELECT id, CAST(pos AS INTEGER) AS position, metrics[pos].name AS name, metrics[pos].value AS value
FROM m, range(1, len(metrics) + 1) r(pos)
WHERE metrics IS NOT NULL AND len(metrics) > 0
"""


def metrics_exploded(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per metric element of each distinct measurement."""
    m = distinct_measurements(spark, source_dir, "metrics")
    e = m.select("id", F.posexplode("metrics").alias("pos", "metric"))
    return e.select("id", (F.col("pos") + 1).cast("int").alias("position"), "metric.name", "metric.value")


METRIC_MONTHLY_SUMMARY_SQL = """
WITH m AS (SELECT DISTINCT ON (id) id, tenant, created_at, metrics FROM measurement),
e AS (SELECT tenant, created_at, unnest(metrics) AS el FROM m WHERE created_at IS NOT NULL)
SELECT tenant, CAST(date_trunc('month', created_at) AS DATE) AS month, el.name AS name,
       count(*) AS elements, count(el.value) AS valued, sum(el.value)::BIGINT AS total, avg(el.value) AS avg_value
FROM e GROUP BY 1, 2, 3
"""


def metric_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tenant, month and metric name: element counts, sums and means."""
    m = distinct_measurements(spark, source_dir, "tenant", "created_at", "metrics").where(F.col("created_at").isNotNull())
    e = m.select("tenant", F.trunc(F.to_date("created_at"), "month").alias("month"), F.explode("metrics").alias("el"))
    return e.groupBy("tenant", "month", F.col("el.name").alias("name")).agg(
        F.count(F.lit(1)).alias("elements"),
        F.count("el.value").alias("valued"),
        F.sum("el.value").alias("total"),
        F.avg("el.value").alias("avg_value"),
    )


TOP_PHYSICIANS_PER_FACILITY_SQL = """
WITH m AS (SELECT DISTINCT id, tenant, facility_id, physician_id FROM measurement
           WHERE facility_id IS NOT NULL AND physician_id IS NOT NULL),
c AS (SELECT tenant, facility_id, physician_id, count(*) AS measurements FROM m GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY tenant, facility_id ORDER BY measurements DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3
"""


def top_physicians_per_facility(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three physicians with most distinct measurements per facility, ties kept."""
    m = distinct_measurements(spark, source_dir, "tenant", "facility_id", "physician_id").where(
        F.col("facility_id").isNotNull() & F.col("physician_id").isNotNull()
    )
    counts = m.groupBy("tenant", "facility_id", "physician_id").agg(F.count(F.lit(1)).alias("measurements"))
    w = Window.partitionBy("tenant", "facility_id").orderBy(F.col("measurements").desc())
    ranked = counts.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= 3)


MEASUREMENT_MONTHLY_VOLUME_SQL = """
SELECT tenant, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS row_count,
       count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (WHERE received_at >= created_at + INTERVAL 1 DAY) AS late_rows
FROM measurement GROUP BY 1, 2
"""


def measurement_monthly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tenant and month of measurement time: rows, distinct ids and late arrivals."""
    m = read_source(spark, source_dir, "measurement")
    late = F.col("received_at") >= F.col("created_at") + F.expr("INTERVAL 1 DAY")
    return m.groupBy("tenant", F.trunc(F.to_date("created_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("id").alias("distinct_ids"),
        F.count(F.when(late, 1)).alias("late_rows"),
    )


PATIENT_MEASUREMENT_SESSIONS_SQL = """
WITH m AS (SELECT DISTINCT id, tenant, patient_id, created_at FROM measurement WHERE created_at IS NOT NULL),
g AS (SELECT *, lag(created_at) OVER (PARTITION BY tenant, patient_id ORDER BY created_at, id) AS prev FROM m),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR created_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY tenant, patient_id ORDER BY created_at, id) AS sn FROM g)
SELECT tenant, patient_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS measurements
FROM s GROUP BY tenant, patient_id, sn
"""


def patient_measurement_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each patient's measurements grouped into sessions split by gaps over 30 minutes."""
    m = (
        read_source(spark, source_dir, "measurement")
        .where(F.col("created_at").isNotNull())
        .select("id", "tenant", "patient_id", "created_at")
    )
    return sessions(m, ["tenant", "patient_id"], "created_at", "id", gap_seconds=30 * 60)


PATIENT_MEASURE_GAPS_SQL = """
WITH m AS (SELECT DISTINCT id, tenant, patient_id, measure_code, created_at FROM measurement WHERE created_at IS NOT NULL),
g AS (SELECT *, lag(created_at) OVER w AS prev_ts, lag(id) OVER w AS previous_id
      FROM m WINDOW w AS (PARTITION BY tenant, patient_id, measure_code ORDER BY created_at, id))
SELECT tenant, patient_id, measure_code, id, created_at, previous_id,
       CAST(floor(epoch_us(created_at - prev_ts) / 1000000) AS BIGINT) AS gap_seconds
FROM g WHERE previous_id IS NOT NULL
"""


def patient_measure_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seconds between consecutive measurements of the same measure for each patient."""
    m = (
        read_source(spark, source_dir, "measurement")
        .where(F.col("created_at").isNotNull())
        .select("id", "tenant", "patient_id", "measure_code", "created_at")
    )
    p = previous_in_order(m, ["tenant", "patient_id", "measure_code"], "created_at", "id")
    return p.where(F.col("_prev_id").isNotNull()).select(
        "tenant", "patient_id", "measure_code", "id", "created_at",
        F.col("_prev_id").alias("previous_id"),
        seconds_between("_prev_ts", "created_at").alias("gap_seconds"),
    )


ROLLING_7DAY_FACILITY_SCORE_SQL = """
WITH m AS (SELECT DISTINCT id, tenant, facility_id, score, created_at FROM measurement
           WHERE created_at IS NOT NULL AND facility_id IS NOT NULL AND score IS NOT NULL),
d AS (SELECT tenant, facility_id, CAST(created_at AS DATE) AS day, count(*) AS n, sum(score) AS s FROM m GROUP BY 1, 2, 3)
SELECT tenant, facility_id, day,
       sum(n) OVER w AS scored_7d, (sum(s) OVER w / sum(n) OVER w)::DOUBLE AS avg_score_7d
FROM d WINDOW w AS (PARTITION BY tenant, facility_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""


def rolling_7day_facility_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-day rolling count and mean score per facility, for days with scored measurements."""
    m = (
        read_source(spark, source_dir, "measurement")
        .where(F.col("created_at").isNotNull() & F.col("facility_id").isNotNull() & F.col("score").isNotNull())
        .select("id", "tenant", "facility_id", "score", F.to_date("created_at").alias("day"))
    )
    m = distinct_within_groups(m, ["tenant", "facility_id", "day"])
    r = rolling_daily(m, ["tenant", "facility_id"], "day", "score", days=7)
    return r.select("tenant", "facility_id", "day", F.col("n").alias("scored_7d"), F.col("mean").alias("avg_score_7d"))


def approx_distinct_patients_per_facility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct patients per tenant and facility (HyperLogLog++, about 1% error)."""
    m = read_source(spark, source_dir, "measurement").where(F.col("facility_id").isNotNull())
    return m.groupBy("tenant", "facility_id").agg(
        F.approx_count_distinct("patient_id", rsd=0.01).cast("long").alias("patients_estimate")
    )


QUANTILE_ACCURACY = 10_000


def approx_score_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of score per measure code (rank error 1e-4)."""
    m = distinct_measurements(spark, source_dir, "measure_code", "score").where(F.col("score").isNotNull())
    q = m.groupBy("measure_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("score").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return q.select("measure_code", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


SAMPLE_SEED = 20240101


def sample_measurements_per_tenant(spark: SparkSession, source_dir: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable 1% Bernoulli sample of measurement rows.

    A row is drawn by a hash of the seed and its place in its file, so the sample does not
    depend on how the files are split over tasks.
    """
    drawn = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1_000_000)) < 10_000
    return read_source(spark, source_dir, "measurement").where(drawn)


ANOMALY_BASELINE_DAYS = 28
ANOMALY_MIN_HISTORY = 10
ANOMALY_Z = 3.0
#: Whose past scores of a measure judge a new one: the facility's, else the whole tenant's.
ANOMALY_BASELINES = {"facility": ["tenant", "facility_id", "measure"], "tenant": ["tenant", "measure"]}


def score_anomalies(m: DataFrame) -> DataFrame:
    """Scores judged against the previous 28 days of the same measure.

    Measure codes are compared after trimming and upper-casing, so spelling variants
    of one measure share a baseline. The baseline is that of the facility if it has at
    least 10 scores, else that of the tenant; ``baseline`` says which. A score is anomalous
    when it lies more than 3 standard deviations from the mean. Without enough scores in
    either, ``baseline`` and ``is_anomaly`` are NULL: the score cannot be judged yet.
    """
    scored = m.where(F.col("score").isNotNull() & F.col("created_at").isNotNull()).withColumn(
        "measure", F.upper(F.trim("measure_code"))
    )
    judged = scored.withColumn("day", F.to_date("created_at"))
    for name, keys in ANOMALY_BASELINES.items():
        past = trailing_baseline(scored, keys, "created_at", "score", ANOMALY_BASELINE_DAYS)
        found = F.struct(F.lit(name).alias("baseline"), "baseline_n", "baseline_mean", "baseline_std")
        enough = past.where(F.col("baseline_n") >= ANOMALY_MIN_HISTORY).select(*keys, "day", found.alias(f"_{name}"))
        judged = judged.join(enough, [*keys, "day"], "left")
    judged = judged.withColumn("_used", F.coalesce(*[f"_{name}" for name in ANOMALY_BASELINES])).select(*m.columns, "_used.*")
    z = (F.col("score").cast("double") - F.col("baseline_mean")) / F.col("baseline_std")
    judged = judged.withColumn("z_score", F.when(F.col("baseline_std") > 0, z))
    flag = F.when(F.col("baseline").isNotNull(), F.coalesce(F.abs("z_score") > ANOMALY_Z, F.lit(False)))
    return judged.withColumn("is_anomaly", flag).select(
        "id", "tenant", "facility_id", "measure_code", "created_at", "score",
        "baseline", "baseline_n", "baseline_mean", "baseline_std", "z_score", "is_anomaly",
    )


def measurement_score_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurements whose score is unusual given the past 28 days, and those that cannot be judged yet (``is_anomaly`` NULL)."""
    m = distinct_measurements(spark, source_dir, "tenant", "facility_id", "measure_code", "score", "created_at")
    return score_anomalies(m).where(F.coalesce("is_anomaly", F.lit(True)))


SPECIALTY_SCORES_AT_TIME_SQL = """
WITH m AS (SELECT DISTINCT id, tenant, physician_id, score, created_at FROM measurement WHERE created_at IS NOT NULL),
v AS (SELECT DISTINCT tenant, id, specialty, updated_at FROM physician),
a AS (SELECT m.*, regexp_replace(trim(lower(v.specialty)), ' +', ' ', 'g') AS specialty,
             row_number() OVER (PARTITION BY m.id ORDER BY v.updated_at DESC NULLS LAST) AS rn
      FROM m LEFT JOIN v ON v.tenant = m.tenant AND v.id = m.physician_id
                        AND (v.updated_at IS NULL OR v.updated_at <= m.created_at))
SELECT tenant, CAST(date_trunc('month', created_at) AS DATE) AS month, specialty, count(*) AS measurements,
       count(DISTINCT physician_id) AS physicians, (sum(score) / count(score))::DOUBLE AS avg_score
FROM a WHERE rn = 1 GROUP BY ALL
"""


def specialty_scores_at_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly scores per specialty, by the specialty each physician had when the measurement was made.

    The versions of a physician are turned into intervals that do not overlap, so the join
    brings each measurement one specialty at most and never multiplies rows.
    """
    specialty = F.regexp_replace(F.trim(F.lower("specialty")), " +", " ")
    versions = read_source(spark, source_dir, "physician").select("tenant", F.col("id").alias("physician_id"), specialty.alias("specialty"), "updated_at")
    following = F.lead("updated_at").over(Window.partitionBy("tenant", "physician_id").orderBy(F.col("updated_at").asc_nulls_first()))
    v = versions.distinct().withColumn("until", following).alias("v")
    m = distinct_measurements(spark, source_dir, "tenant", "physician_id", "score", "created_at").where(F.col("created_at").isNotNull()).alias("m")
    in_force = (
        (F.col("v.updated_at").isNull() | (F.col("v.updated_at") <= F.col("m.created_at")))
        & (F.col("v.until").isNull() | (F.col("m.created_at") < F.col("v.until")))
    )
    same = (F.col("m.tenant") == F.col("v.tenant")) & (F.col("m.physician_id") == F.col("v.physician_id"))
    month = F.trunc(F.to_date("m.created_at"), "month")
    return m.join(v, same & in_force, "left").groupBy("m.tenant", month.alias("month"), "v.specialty").agg(
        F.count(F.lit(1)).alias("measurements"),
        F.count_distinct("m.physician_id").alias("physicians"),
        (F.sum("m.score").cast("double") / F.count("m.score")).alias("avg_score"),
    )
