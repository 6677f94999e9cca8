"""Column-to-Column functions used by the extract, landing and consolidation steps."""

from tidemark.functions.columns import (
    array_to_json,
    clamp_date,
    micros_to_ntz,
    ntz_as_utc_instant,
    ntz_literal,
    ntz_micros,
    seconds_between,
    to_utc_ntz,
    uuid_to_binary,
)

__all__ = [
    "array_to_json",
    "clamp_date",
    "micros_to_ntz",
    "ntz_as_utc_instant",
    "ntz_literal",
    "ntz_micros",
    "seconds_between",
    "to_utc_ntz",
    "uuid_to_binary",
]
