"""Scalar column expressions. All are built-in Spark functions, so they stay in codegen."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The open end of a Type 2 validity interval.
OPEN_END = dt.date(2099, 12, 31)

# Territory region ids and their names; other ids have no region.
REGION_NAMES = {1: "Eastern", 2: "Western", 3: "Northern", 4: "Southern"}

# Ship countries and their ISO 3166 alpha-3 codes; any other country maps to 'unknown'.
COUNTRY_ISO3 = {
    "Argentina": "ARG",
    "Austria": "AUT",
    "Belgium": "BEL",
    "Brazil": "BRA",
    "Canada": "CAN",
    "Denmark": "DNK",
    "Finland": "FIN",
    "France": "FRA",
    "Germany": "DEU",
    "Ireland": "IRL",
    "Italy": "ITA",
    "Mexico": "MEX",
    "Norway": "NOR",
    "Poland": "POL",
    "Portugal": "PRT",
    "Spain": "ESP",
    "Sweden": "SWE",
    "Switzerland": "CHE",
    "UK": "GBR",
    "USA": "USA",
    "Venezuela": "VEN",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """The columns of ``schema`` in order and of its types.

    A column that ``df`` lacks gets its declared default, an SQL expression under ``default``
    in the field's metadata, or NULL. Values that ``df`` gives stay, NULLs too.
    """
    given = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in given else F.expr(f.metadata.get("default", "NULL"))).cast(f.dataType).alias(f.name) for f in schema.fields
    ])


def trim_id(c) -> Column:
    """Business ids from fixed-width source columns lose their trailing blanks."""
    return F.rtrim(_col(c))


def date_key(c) -> Column:
    """A date as the integer yyyyMMdd; NULL stays NULL."""
    return F.date_format(_col(c), "yyyyMMdd").cast("int")


def round_discount(c) -> Column:
    """The single-precision source discount as an exact decimal(5,4)."""
    return F.round(_col(c).cast("double"), 4).cast("decimal(5,4)")


def line_total(unit_price, quantity, discount) -> Column:
    """unit_price * quantity * (1 - discount), computed in decimal.

    The inputs are decimal(19,4), int and decimal(5,4); the product is exact,
    so sums stay exact until the caller casts to double.
    """
    return _col(unit_price) * _col(quantity).cast("decimal(10,0)") * (F.lit(1).cast("decimal(1,0)") - _col(discount))


def region_description(c) -> Column:
    """Decode a territory region id; unknown ids give NULL."""
    expr = F.lit(None).cast("string")
    for rid in sorted(REGION_NAMES, reverse=True):
        expr = F.when(_col(c) == rid, F.lit(REGION_NAMES[rid])).otherwise(expr)
    return expr


def country_iso3(c) -> Column:
    """Map a country name to its ISO-3 code by exact match, else 'unknown'."""
    pairs = reduce(lambda acc, kv: acc + [F.lit(kv[0]), F.lit(kv[1])], COUNTRY_ISO3.items(), [])
    mapping = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(mapping, _col(c)), F.lit("unknown"))


def fmt_int(c) -> Column:
    """Round and group thousands: 51317 -> '51,317', -123 -> '-123'. Exact for whole numbers of any size."""
    return F.format_number(F.round(_col(c).cast("decimal(38,9)")), 0)


def register_sql_functions(spark: SparkSession) -> None:
    """Offer ``fmt_int`` to SQL statements of this session."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION fmt_int(n DECIMAL(38, 9)) RETURNS STRING RETURN format_number(round(n), 0)"
    )


def as_hex(c) -> Column:
    """A binary log position as lower-case hex; equal-length hex sorts like the bytes."""
    return F.lower(F.hex(_col(c)))


def lsn_to_version(c) -> Column:
    """The first 8 bytes of a hex log position as an unsigned big-endian integer."""
    return F.conv(F.substring(_col(c), 1, 16), 16, 10).cast("decimal(20,0)")


def millis_between(start, end) -> Column:
    """Milliseconds from ``start`` to ``end`` (may be negative), as a double."""
    return (F.unix_micros(_col(end).cast("timestamp")) - F.unix_micros(_col(start).cast("timestamp"))) / F.lit(1000.0)


def millis_between_rounded(start, end, scale: int = 2) -> Column:
    """Milliseconds from ``start`` to ``end`` rounded half-up to ``scale`` decimals, computed exactly."""
    micros = F.unix_micros(_col(end).cast("timestamp")) - F.unix_micros(_col(start).cast("timestamp"))
    return F.round(micros.cast("decimal(20,0)") / F.lit(1000).cast("decimal(4,0)"), scale).cast("double")


def null_safe_equal(left_cols, right_cols) -> Column:
    """Conjunction of null-safe equalities (NULL equals NULL)."""
    return reduce(lambda a, b: a & b, [l.eqNullSafe(r) for l, r in zip(left_cols, right_cols)])
