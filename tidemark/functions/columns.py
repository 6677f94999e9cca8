"""Scalar column functions.

All of them are built from Spark's own expressions, so they run inside whole-stage
code generation and never cross into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Birth dates after this day are placeholders; they are replaced by the sentinel below.
PLACEHOLDER_DOB_AFTER = "2100-01-01"
SENTINEL_DOB = "1900-01-01"

_HEX32 = "^[0-9A-Fa-f]{32}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def array_to_json(c: Column | str) -> Column:
    """JSON text of an array (or struct), keeping null fields as ``null``.

    An empty array gives ``[]`` and a NULL array gives NULL.
    """
    return F.to_json(_col(c), {"ignoreNullFields": "false"})


def clamp_date(c: Column | str, after: str = PLACEHOLDER_DOB_AFTER, to: str = SENTINEL_DOB) -> Column:
    """Replace dates later than ``after`` by ``to``; ``after`` itself and NULL are kept."""
    c = _col(c)
    return F.when(c > F.lit(after).cast("date"), F.lit(to).cast("date")).otherwise(c)


def uuid_to_binary(c: Column | str) -> Column:
    """The 16 bytes of a UUID text: hyphens removed, 32 hex digits, most significant first.

    Case does not matter. NULL stays NULL. Anything that is not 32 hex digits after
    removing hyphens raises an error instead of being padded or turned into NULL.
    """
    c = _col(c)
    digits = F.regexp_replace(c, "-", "")
    return (
        F.when(c.isNull(), F.lit(None).cast("binary"))
        .when(digits.rlike(_HEX32), F.unhex(digits))
        .otherwise(F.raise_error(F.concat(F.lit("not a UUID: "), c)).cast("binary"))
    )


_EPOCH = "1970-01-01 00:00:00"


def ntz_micros(c: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a timestamp without zone, whatever the session zone.

    Built from zone-less subtraction: casting to a zoned timestamp would move times
    that fall into a daylight-saving gap or overlap of the session zone.
    """
    iv = _col(c) - F.lit(_EPOCH).cast("timestamp_ntz")
    return (
        F.extract(F.lit("DAY"), iv).cast("long") * 86_400_000_000
        + F.extract(F.lit("HOUR"), iv).cast("long") * 3_600_000_000
        + F.extract(F.lit("MINUTE"), iv).cast("long") * 60_000_000
        + (F.extract(F.lit("SECOND"), iv) * 1_000_000).cast("long")
    )


def micros_to_ntz(micros: Column) -> Column:
    """The timestamp without zone that lies ``micros`` microseconds after 1970-01-01 00:00."""
    days = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    rest = (micros - days.cast("long") * 86_400_000_000).cast("decimal(18,0)") / F.lit(1_000_000)
    return (
        F.lit(_EPOCH).cast("timestamp_ntz")
        + F.make_dt_interval(days, F.lit(0), F.lit(0), rest.cast("decimal(18,6)"))
    )


def to_utc_ntz(c: Column | str) -> Column:
    """A zoned timestamp (an instant) as its UTC wall-clock time without zone."""
    return micros_to_ntz(F.unix_micros(_col(c)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (both without zone), rounded down."""
    diff = ntz_micros(end) - ntz_micros(start)
    return F.floor(diff / F.lit(1_000_000)).cast("long")


def ntz_literal(value: dt.datetime | str | None) -> Column:
    """A ``timestamp_ntz`` literal that the optimizer folds and pushes to the scan."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    text = value.isoformat(sep=" ", timespec="microseconds") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def ntz_as_utc_instant(c: Column | str) -> Column:
    """A timestamp without zone read as UTC wall-clock time, as an instant (``timestamp``)."""
    return F.timestamp_micros(ntz_micros(c))
