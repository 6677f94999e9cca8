"""What the catalog does not say about the source tables: merge keys and references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.history import current_physicians
from tidemark.operators.keys import minimal_keys, references
from tidemark.session import shared_dir, table_path
from tidemark.sources.tables import read_source

TABLES = ("facility", "physician", "physician_intake", "measurement")


def _tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    shared_dir(spark)
    return {t: spark.read.parquet(table_path(source_dir, t)) if t == "physician_intake" else read_source(spark, source_dir, t) for t in TABLES}


def find_merge_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every smallest set of columns that identifies a row of a source table within its tenant."""
    tables = _tables(spark, source_dir)
    tables["physician"] = current_physicians(tables["physician"])
    found = [(name, list(key)) for name, rows in tables.items() for key in minimal_keys(rows, "tenant", ignore=["metrics"])]
    return spark.createDataFrame(found, "table_name string, key_columns array<string>")


def find_join_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source columns that refer to rows of another table of the same tenant, and how many of their rows dangle."""
    tables = _tables(spark, source_dir)
    return references(tables, {"physician": current_physicians(tables["physician"])}, "tenant")
