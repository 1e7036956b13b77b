"""Column expressions shared by the warehouse jobs and the queries."""

from starwright.functions.columns import (
    OPEN_END,
    as_hex,
    country_iso3,
    date_key,
    fmt_int,
    line_total,
    lsn_to_version,
    millis_between,
    null_safe_equal,
    region_description,
    round_discount,
    trim_id,
)

__all__ = [
    "OPEN_END",
    "as_hex",
    "country_iso3",
    "date_key",
    "fmt_int",
    "line_total",
    "lsn_to_version",
    "millis_between",
    "null_safe_equal",
    "region_description",
    "round_discount",
    "trim_id",
]
