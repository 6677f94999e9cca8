"""Record linkage by shared keys.

Records that share any linking key belong to the same entity, and so do records
connected through a chain of shared keys. A key's records are not paired with each
other: each is linked to the smallest one, so a key brings as many links as it has
records. The entities are the connected components of these links.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.components import connected_components
from tidemark.session import shared_dir


def connected_labels(records: DataFrame, record_id: str, key_columns: Sequence[str]) -> DataFrame:
    """``record_id`` with ``label``: the smallest ``record_id`` reachable through shared non-NULL keys.

    ``records`` has a string ``record_id`` and the key columns. A record may have several rows, each
    with keys of its own. They are stored first, as the keys are needed again once the groups are known.
    """
    shared_dir(records.sparkSession)
    records = records.select(record_id, *key_columns).checkpoint()
    keys = F.array(*[F.struct(F.lit(k).alias("name"), F.col(k).cast("string").alias("value")) for k in key_columns])
    held = records.select(F.col(record_id).alias("_record"), F.inline(keys)).where(F.col("value").isNotNull()).distinct()
    smallest = held.groupBy("name", "value").agg(F.min("_record").alias("_first"))
    links = held.join(smallest, ["name", "value"]).select("_record", "_first")
    components = connected_components(links, "_record", "_first").withColumnRenamed("node", record_id)
    return records.select(record_id).distinct().join(components, record_id, "left").select(record_id, F.coalesce("component", record_id).alias("label"))
