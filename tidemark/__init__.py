"""tidemark: multi-tenant table replication and consolidation on Spark.

The library extracts new and changed rows from per-tenant source tables against a
stored high-water mark (the checkpoint), converts them to landing types, loads each
tenant's landing table by overwrite, append or upsert, and unions the tenants into
deduplicated consolidated tables. Around that core it offers the data-quality,
history and monitoring queries a replication team runs over the same tables.

Every operator is a plain function over DataFrames or Columns; I/O stays at the edges.
"""

__version__ = "0.1.0"
