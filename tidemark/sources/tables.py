"""Source readers.

Source tables are read with declared schemas so that a source whose files drift
in type fails loudly instead of silently changing the landing form. Reads stay
lazy: filters and projections applied later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.session import table_path

METRIC_ELEMENT = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.LongType())])

FACILITY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("tenant", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("facility_type", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("bed_count", T.IntegerType()),
        T.StructField("opened_on", T.DateType()),
    ]
)

PHYSICIAN_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("tenant", T.StringType()),
        T.StructField("ehr_id", T.StringType()),
        T.StructField("npi", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("middle_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("facility_id", T.StringType()),
        T.StructField("dob", T.DateType()),
        T.StructField("specialty", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

MEASUREMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("tenant", T.StringType()),
        T.StructField("facility_id", T.StringType()),
        T.StructField("physician_id", T.StringType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("measure_code", T.StringType()),
        T.StructField("metrics", T.ArrayType(METRIC_ELEMENT)),
        T.StructField("score", T.DecimalType(12, 2)),
        T.StructField("raw_value", T.DecimalType(38, 18)),
        T.StructField("note", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("schema_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("tenant", T.StringType()),
        T.StructField("last_processed_timestamp", T.TimestampNTZType()),
    ]
)

MAPPING_SCHEMA = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in (
            "source_database",
            "source_schema",
            "source_table",
            "target_database",
            "target_schema",
            "target_table",
            "generate_code",
            "load_source_data_clients",
            "dynamic_table_clients",
        )
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("table_schema", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("ordinal_position", T.IntegerType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("numeric_precision", T.IntegerType()),
        T.StructField("numeric_scale", T.IntegerType()),
        T.StructField("udt_name", T.StringType()),
    ]
)

DECLARED = {
    "facility": FACILITY_SCHEMA,
    "physician": PHYSICIAN_SCHEMA,
    "measurement": MEASUREMENT_SCHEMA,
    "processing_status": STATUS_SCHEMA,
    "table_mapping": MAPPING_SCHEMA,
    "column_catalog": CATALOG_SCHEMA,
}


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema when one is known."""
    reader = spark.read
    schema = DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_checked(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a source table after comparing its files' own columns and types with the declared ones.

    A declared schema alone would turn a column that the source has lost into NULLs.
    """
    own = {f.name: f.dataType for f in spark.read.parquet(table_path(folder, name)).schema}
    wrong = [f"{f.name} ({own[f.name].simpleString() if f.name in own else 'missing'})" for f in DECLARED[name] if own.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"source {name} differs from its declared columns in {', '.join(wrong)}")
    return read_source(spark, folder, name)


def scan_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a whole catalog table (``database.table``)."""
    return spark.read.table(f"{database}.{table}")


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a relational source table, in parallel stripes of an integer column when given.

    Spark issues one query per stripe; the first stripe also takes values below the
    lower bound and NULLs, the last one values above the upper bound, so bounds only
    shape the split and never drop rows.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned JDBC read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
