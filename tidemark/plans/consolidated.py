"""Consolidated tables that follow the changes of their landing tables.

Several tenants can hold the same row, so each consolidated row keeps the number of its holders.
A change of a landing table adds and removes holders. A row stays as long as it has one, and only
the buckets of changed rows are rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans.store import BucketedTable

HOLDERS, SINCE = "_holders", "_since"


class CountedTable:
    """Distinct rows, each with its number of holders and the change since which it has been there."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType):
        self.path = path
        self.columns = schema.fieldNames()
        self.schema = T.StructType([*schema.fields, T.StructField(HOLDERS, T.LongType()), T.StructField(SINCE, T.LongType())])
        self.table = BucketedTable(spark, path, list(keys))

    def exists(self) -> bool:
        return self.table.exists()

    def current_version(self) -> int | None:
        return self.table.manifest.current_version()

    def read(self) -> DataFrame:
        return self.read_counted().select(*self.columns)

    def read_counted(self) -> DataFrame:
        """All rows with ``HOLDERS`` and ``SINCE``."""
        return self.table.read(self.schema)

    def applied(self) -> int:
        """The number of the last change that the table includes; 0 if there is none."""
        return self.table.note() or 0

    def apply(self, changes: DataFrame, number: int) -> None:
        """Add the holders that ``changes`` counts for each row in ``HOLDERS`` (negative: removed ones).

        The number is committed together with the rows, so a change is never applied twice.
        """

        def merge(current: DataFrame, new: DataFrame) -> DataFrame:
            rows = current.unionByName(new.select(*self.columns, HOLDERS, F.lit(None).cast("long").alias(SINCE)))
            held = rows.groupBy(*self.columns).agg(F.sum(HOLDERS).alias(HOLDERS), F.max(SINCE).alias(SINCE)).where(F.col(HOLDERS) > 0)
            return held.withColumn(SINCE, F.coalesce(SINCE, F.lit(number).cast("long")))

        self.table.upsert(changes, changes.count(), self.schema, merge, lambda current: number)
