"""Data-quality checks over the sources, run before loading and consolidating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.history import current_physicians
from tidemark.operators.similar import normalized, similar_texts
from tidemark.sources.tables import read_source

DUPLICATE_MEASUREMENT_ROWS_SQL = """
SELECT id, any_value(tenant) AS tenant, count(*) AS copies FROM measurement GROUP BY id HAVING count(*) > 1
"""


def duplicate_measurement_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurement ids stored more than once, with their number of copies."""
    m = read_source(spark, source_dir, "measurement")
    return m.groupBy("id").agg(F.max("tenant").alias("tenant"), F.count(F.lit(1)).alias("copies")).where(
        F.col("copies") > 1
    )


SHARED_FACILITY_ROWS_SQL = """
SELECT id, list_sort(list(DISTINCT tenant)) AS tenants,
       count(DISTINCT (code, description, facility_type, is_active, bed_count, opened_on)) = 1 AS identical
FROM facility GROUP BY id HAVING count(DISTINCT tenant) >= 2
"""


def _payload(df: DataFrame, exclude: tuple[str, ...]) -> F.Column:
    return F.struct(*[F.col(c) for c in df.columns if c not in exclude])


def shared_facility_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facility ids held by several tenants, and whether their rows are identical."""
    f = read_source(spark, source_dir, "facility").dropDuplicates()
    # One row per distinct (id, payload) first, so each id's set of versions stays small.
    versions = f.groupBy("id", _payload(f, ("id", "tenant")).alias("_row")).agg(F.collect_set("tenant").alias("_t"))
    per_id = versions.groupBy("id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_t")))).alias("tenants"),
        F.count(F.lit(1)).alias("_versions"),
    )
    return per_id.where(F.size("tenants") >= 2).select("id", "tenants", (F.col("_versions") == 1).alias("identical"))


PHYSICIAN_ID_CONFLICTS_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant, id ORDER BY updated_at DESC NULLS LAST) AS rn FROM physician)
  WHERE rn = 1
)
SELECT id, list_sort(list(DISTINCT tenant)) AS tenants,
       count(DISTINCT (ehr_id, npi, first_name, middle_name, last_name, facility_id, dob, specialty, is_active,
                       created_at, updated_at)) AS versions
FROM cur GROUP BY id
HAVING count(DISTINCT tenant) >= 2
   AND count(DISTINCT (ehr_id, npi, first_name, middle_name, last_name, facility_id, dob, specialty, is_active,
                       created_at, updated_at)) > 1
"""


def physician_id_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Physician ids whose current rows differ between tenants."""
    cur = current_physicians(read_source(spark, source_dir, "physician"))
    versions = cur.groupBy("id", _payload(cur, ("id", "tenant")).alias("_row")).agg(
        F.collect_set("tenant").alias("_t")
    )
    per_id = versions.groupBy("id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_t")))).alias("tenants"),
        F.count(F.lit(1)).alias("versions"),
    )
    return per_id.where((F.size("tenants") >= 2) & (F.col("versions") > 1))


NPI_SHARED_BY_PHYSICIANS_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant, id ORDER BY updated_at DESC NULLS LAST) AS rn FROM physician)
  WHERE rn = 1
)
SELECT tenant, npi, list_sort(list(DISTINCT id)) AS physician_ids
FROM cur WHERE npi IS NOT NULL GROUP BY tenant, npi HAVING count(DISTINCT id) >= 2
"""


def npi_shared_by_physicians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provider numbers held by two or more current physicians of one tenant."""
    cur = current_physicians(read_source(spark, source_dir, "physician")).where(F.col("npi").isNotNull())
    grouped = cur.groupBy("tenant", "npi").agg(F.array_sort(F.collect_set("id")).alias("physician_ids"))
    return grouped.where(F.size("physician_ids") >= 2)


FACILITY_CODE_CONFLICTS_SQL = """
SELECT tenant, code, list_sort(list(DISTINCT id)) AS facility_ids
FROM facility WHERE code IS NOT NULL GROUP BY tenant, code HAVING count(DISTINCT id) >= 2
"""


def facility_code_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facility codes used by two or more facility ids within a tenant."""
    f = read_source(spark, source_dir, "facility").where(F.col("code").isNotNull())
    grouped = f.groupBy("tenant", "code").agg(F.array_sort(F.collect_set("id")).alias("facility_ids"))
    return grouped.where(F.size("facility_ids") >= 2)


def facility_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (tenant, id) of facility."""
    return read_source(spark, source_dir, "facility").select("tenant", "id").distinct()


DANGLING_FACILITY_REFS_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant, id ORDER BY updated_at DESC NULLS LAST) AS rn FROM physician)
  WHERE rn = 1
)
SELECT c.tenant, c.id, c.facility_id FROM cur c
WHERE c.facility_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM facility f WHERE f.tenant = c.tenant AND f.id = c.facility_id)
"""


def dangling_facility_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current physicians whose facility reference matches no facility of their tenant."""
    cur = current_physicians(read_source(spark, source_dir, "physician")).where(F.col("facility_id").isNotNull())
    fac = facility_keys(spark, source_dir).withColumnRenamed("id", "facility_id")
    return cur.join(fac, ["tenant", "facility_id"], "left_anti").select("tenant", "id", "facility_id")


FACILITY_ACTIVE_ROSTER_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant, id ORDER BY updated_at DESC NULLS LAST) AS rn FROM physician)
  WHERE rn = 1
), f AS (SELECT DISTINCT tenant, id, code FROM facility)
SELECT f.tenant, f.id AS facility_id, f.code,
       (SELECT count(DISTINCT c.id) FROM cur c
         WHERE c.tenant = f.tenant AND c.facility_id = f.id AND c.is_active) AS active_physicians
FROM f
"""


def facility_active_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per facility, the number of currently active physicians assigned to it."""
    cur = current_physicians(read_source(spark, source_dir, "physician"))
    active = (
        cur.where(F.col("is_active") & F.col("facility_id").isNotNull())
        .groupBy("tenant", "facility_id")
        .agg(F.countDistinct("id").alias("active_physicians"))
    )
    fac = read_source(spark, source_dir, "facility").select("tenant", F.col("id").alias("facility_id"), "code").distinct()
    return fac.join(active, ["tenant", "facility_id"], "left").select(
        "tenant", "facility_id", "code", F.coalesce("active_physicians", F.lit(0)).cast("long").alias("active_physicians")
    )


MATCH_SIMILAR_FACILITIES_SQL = """
WITH described AS (
  SELECT DISTINCT id, trim(regexp_replace(lower(description), '\\s+', ' ', 'g')) AS text FROM facility
), pieces AS (
  SELECT id, text, list_distinct(list_transform(range(1, greatest(length(text) - 2, 1) + 1), lambda k: substring(text, k, 3))) AS grams
  FROM described WHERE text <> ''
)
SELECT a.id AS facility_a, b.id AS facility_b,
       max(len(list_intersect(a.grams, b.grams)) / len(list_distinct(list_concat(a.grams, b.grams)))) AS similarity
FROM pieces a JOIN pieces b ON a.id < b.id GROUP BY ALL HAVING similarity >= 0.7
"""


def match_similar_facilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of facility ids whose descriptions share at least 70 percent of their trigrams.

    Descriptions are compared once each, however many facilities have them.
    """
    facility = read_source(spark, source_dir, "facility")
    described = facility.select("id", normalized(F.col("description")).alias("text")).where("text IS NOT NULL").distinct()
    texts = described.select("text").distinct()
    pairs = similar_texts(texts, "text", 70)
    same = texts.select(F.col("text").alias("a"), F.col("text").alias("b"), F.lit(1.0).alias("similarity"))
    left = described.select(F.col("id").alias("x"), F.col("text").alias("a"))
    right = described.select(F.col("id").alias("y"), F.col("text").alias("b"))
    met = pairs.unionByName(same).join(left, "a").join(right, "b").where(F.col("x") != F.col("y"))
    return met.groupBy(F.least("x", "y").alias("facility_a"), F.greatest("x", "y").alias("facility_b")).agg(F.max("similarity").alias("similarity"))
