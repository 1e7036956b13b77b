"""The Type 0 calendar dimension, generated from a date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.columns import date_key

CALENDAR_START = dt.date(1990, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day in [start, end]: key, date, parts, names, ISO weekday and weekend flag.

    Its size is fixed by the range (14,975 rows for the default), so joins may
    broadcast it.
    """
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    iso_weekday = F.weekday("full_date") + 1
    return (
        spark.range(days)
        .select(d.alias("full_date"))
        .select(
            date_key("full_date").alias("date_key"),
            "full_date",
            F.dayofmonth("full_date").alias("day"),
            F.month("full_date").alias("month"),
            F.date_format("full_date", "MMMM").alias("month_name"),
            F.quarter("full_date").alias("quarter"),
            F.year("full_date").alias("year"),
            iso_weekday.alias("day_of_week"),
            F.date_format("full_date", "EEEE").alias("day_name"),
            F.when(iso_weekday >= 6, 1).otherwise(0).alias("is_weekend"),
        )
    )


def in_role(calendar: DataFrame, role: str, *columns: str) -> DataFrame:
    """The calendar for one role of a date: ``<role>_date``, ``<role>_date_key`` and ``columns`` with the role before their names.

    So one calendar can be joined several times, such as for the order date and the shipping date.
    """
    return calendar.select(
        F.col("full_date").alias(f"{role}_date"), F.col("date_key").alias(f"{role}_date_key"), *[F.col(c).alias(f"{role}_{c}") for c in columns])
