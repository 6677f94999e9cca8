"""Landing types and column mappings.

Landing tables have three kinds of column: timestamps without zone, decimals, and
text. Integers, booleans and dates become their text form; metric arrays and other
nested values become JSON text; UUIDs stay text until consolidation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import array_to_json, to_utc_ntz
from tidemark.plans.catalog import ColumnSpec


def landing_type(spec: ColumnSpec) -> T.DataType:
    if spec.landing_type == "timestamp":
        return T.TimestampNTZType()
    if spec.landing_type.startswith("decimal"):
        precision, scale = spec.landing_type[len("decimal(") : -1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return T.StringType()


def landing_schema(columns: Sequence[ColumnSpec]) -> T.StructType:
    return T.StructType([T.StructField(c.name, landing_type(c)) for c in columns])


def _conform_column(df: DataFrame, spec: ColumnSpec):
    current = df.schema[spec.name].dataType
    col = F.col(spec.name)
    target = landing_type(spec)
    if isinstance(target, T.TimestampNTZType):
        if isinstance(current, T.TimestampType):
            return to_utc_ntz(col).alias(spec.name)
        return col.cast(target).alias(spec.name)
    if isinstance(target, T.DecimalType):
        return col.cast(target).alias(spec.name)
    if isinstance(current, T.StringType):
        return col.alias(spec.name)
    if spec.as_json or isinstance(current, (T.ArrayType, T.MapType, T.StructType)):
        return array_to_json(col).alias(spec.name)
    return col.cast("string").alias(spec.name)


def conform_types(df: DataFrame, columns: Sequence[ColumnSpec], carry: Sequence[str] = ("tenant",)) -> DataFrame:
    """Convert the catalog's columns to landing types, in catalog order.

    Columns named in ``carry`` (the tenant) are kept first and unchanged. A source
    column missing from ``df`` is an error: the source no longer matches the catalog.
    """
    missing = [c.name for c in columns if c.name not in df.columns]
    if missing:
        raise ValueError(f"source lacks catalog columns {missing}")
    kept = [F.col(c) for c in carry if c in df.columns]
    return df.select(*kept, *[_conform_column(df, c) for c in columns])


def apply_mapping(df: DataFrame, mappings: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Keep only the mapped columns, renamed and cast: (source, source type, target, target type)."""
    out = []
    for src, _src_type, dst, dst_type in mappings:
        col = F.col(src)
        if dst_type:
            col = col.cast(dst_type)
        out.append(col.alias(dst))
    return df.select(*out)


def restore_array(rows: DataFrame, column: str, array_type: str, unreadable: str) -> DataFrame:
    """Read a column's JSON text back into an array; ``unreadable`` tells where the text is not valid JSON.

    Such a value becomes NULL, as NULL text does, but only the former counts as unreadable.
    """
    readable = F.try_parse_json(column).isNotNull()
    value = F.when(readable, F.from_json(column, array_type))
    return rows.withColumn(unreadable, F.col(column).isNotNull() & ~readable).withColumn(column, value)
