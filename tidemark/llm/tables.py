"""Intermediate tables of corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.store import remove_own_folder


def stored(table: DataFrame, path: str) -> DataFrame:
    """Write a table to the shared folder and read it again.

    Lost executors then repeat only what follows. A grouped table that is stored before it is
    joined by its key also leaves Spark free to split the key's rows over several tasks.
    """
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def discard(spark: SparkSession, folder: str, *names: str) -> None:
    """Delete tables that this run stored in its own folder and that nothing reads any more."""
    for name in names:
        remove_own_folder(spark, f"{folder}/{name}")
