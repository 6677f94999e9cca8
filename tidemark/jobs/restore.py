"""Read landed rows back in the types of their source."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.operators.conform import restore_array
from tidemark.session import run_folder
from tidemark.sources.tables import MEASUREMENT_SCHEMA


def restore_measurement(landed: DataFrame, rejects: str | None = None) -> DataFrame:
    """Landed measurements in the source's types, with ``metrics_unreadable``.

    Metric text that is not valid JSON is kept, with its tenant and id, in a table of its own at
    ``rejects`` (default: a new folder under the shared one).
    """
    marked = restore_array(landed.withColumn("_text", landed["metrics"]), "metrics", MEASUREMENT_SCHEMA["metrics"].dataType.simpleString(), "metrics_unreadable")
    lost = marked.where("metrics_unreadable").select("tenant", "id", marked["_text"].alias("metrics"))
    lost.write.parquet(rejects or run_folder(landed.sparkSession, "unreadable-metrics"))
    names = [c for c in landed.columns if c in MEASUREMENT_SCHEMA.fieldNames()]
    return marked.select(*[marked[c].cast(MEASUREMENT_SCHEMA[c].dataType).alias(c) for c in names], "metrics_unreadable")
