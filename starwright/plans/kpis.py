"""Sales, product, customer and sales-team KPIs over flat sales lines.

Every function takes lines (or order headers) that are already restricted to
the reporting range, so the range filter sits in the scan. Sums are exact
decimals until the final cast to double. Running values are computed with an
unpartitioned window only after aggregating to months, so the single-partition
step sees one row per month, never detail rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.columns import country_iso3, line_total



def _running():
    """Frame from the first month through the current one."""
    return Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _whole():
    """Frame over the whole monthly series."""
    return Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.trunc("order_date", "month"))


def _lt() -> F.Column:
    return line_total("unit_price", "quantity", "discount")


def _revenue() -> F.Column:
    return F.sum(_lt())


def _exact_mean(c: str) -> F.Column:
    """Mean of a decimal column: exact sum, one division in double."""
    return F.sum(c).cast("double") / F.count(c)


def _top(df: DataFrame, measure: str, name: str, k: int) -> DataFrame:
    """The k rows with the largest measure; ties by name ascending, NULL last."""
    return df.orderBy(F.desc(measure), F.asc_nulls_last(name)).limit(k)


# -- revenue over time ------------------------------------------------------------


def revenue_by_month(lines: DataFrame) -> DataFrame:
    return (
        _month(lines).groupBy("month").agg(_revenue().cast("double").alias("revenue")).orderBy("month")
    )


def total_revenue(lines: DataFrame) -> DataFrame:
    monthly = _month(lines).groupBy("month").agg(_revenue().alias("rev"))
    return monthly.select("month", F.sum("rev").over(_running()).cast("double").alias("total_revenue")).orderBy("month")


def total_orders(lines: DataFrame) -> DataFrame:
    # An order has a single order date, so monthly distinct counts add up exactly.
    monthly = _month(lines).groupBy("month").agg(F.count_distinct("order_id").alias("n"))
    return monthly.select("month", F.sum("n").over(_running()).cast("long").alias("total_orders")).orderBy("month")


def total_quantity(lines: DataFrame) -> DataFrame:
    monthly = _month(lines).groupBy("month").agg(F.sum("quantity").alias("q"))
    return monthly.select("month", F.sum("q").over(_running()).cast("long").alias("total_quantity")).orderBy("month")


def avg_order_value(lines: DataFrame) -> DataFrame:
    """Running revenue over the distinct orders of the whole range.

    The range-wide distinct count is the sum of the monthly distinct counts
    (orders never span months), taken with a whole-series window instead of a
    scalar subquery joined to every row.
    """
    monthly = _month(lines).groupBy("month").agg(_revenue().alias("rev"), F.count_distinct("order_id").alias("n"))
    return monthly.select(
        "month",
        (F.sum("rev").over(_running()).cast("double") / F.sum("n").over(_whole())).alias("avg_order_value"),
    ).orderBy("month")


def aov_by_month(lines: DataFrame) -> DataFrame:
    monthly = _month(lines).groupBy("month").agg(_revenue().alias("rev"), F.count_distinct("order_id").alias("n"))
    return monthly.select("month", (F.col("rev").cast("double") / F.col("n")).alias("avg_order_value")).orderBy(
        "month"
    )


def total_freight(orders: DataFrame) -> DataFrame:
    """Running freight, once per order (``orders`` holds one row per order with lines)."""
    monthly = _month(orders).groupBy("month").agg(F.sum(F.coalesce(F.col("freight"), F.lit(0))).alias("f"))
    return monthly.select("month", F.sum("f").over(_running()).cast("double").alias("total_freight")).orderBy("month")


def yoy_growth(lines: DataFrame, base_year: int, compared_year: int) -> DataFrame:
    """100 * (rev[compared] - rev[base]) / rev[base], 2 decimals; NULL without base revenue."""
    year = F.year("order_date")
    agg = lines.agg(
        F.sum(F.when(year == base_year, _lt())).alias("base"),
        F.sum(F.when(year == compared_year, _lt()).otherwise(F.lit(0))).alias("cmp"),
    )
    growth = F.try_divide((F.col("cmp") - F.col("base")).cast("double") * 100.0, F.nullif(F.col("base"), F.lit(0)).cast("double"))
    return agg.select(F.round(growth, 2).alias("yoy_growth"))


def revenue_by_year(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy(F.year("order_date").alias("y"))
        .agg(_revenue().cast("double").alias("revenue"))
        .select(F.format_string("CY %04d", F.col("y")).alias("year_label"), "revenue")
        .orderBy("year_label")
    )


def revenue_by_quarter(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy(F.quarter("order_date").alias("q"))
        .agg(_revenue().cast("double").alias("revenue"))
        .select(F.concat(F.lit("Q"), F.col("q").cast("string")).alias("quarter_label"), "revenue")
        .orderBy("quarter_label")
    )


# -- running distinct counts ------------------------------------------------------


def running_distinct(lines: DataFrame, entity: str, out: str, skip_null: bool = False) -> DataFrame:
    """Cumulative count of entities by the month each first appears.

    Each entity's first month comes from a grouped ``min`` (partially aggregated
    before the shuffle); only months with newcomers produce rows.
    """
    firsts = _month(lines).groupBy(entity).agg(F.min("month").alias("month"))
    if skip_null:
        firsts = firsts.filter(F.col(entity).isNotNull())
    monthly = firsts.groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    return monthly.select("month", F.sum("n").over(_running()).cast("long").alias(out)).orderBy("month")


def distinct_products(lines: DataFrame) -> DataFrame:
    return running_distinct(lines, "product_id", "distinct_products")


def distinct_categories(lines: DataFrame) -> DataFrame:
    return running_distinct(lines, "category_name", "distinct_categories", skip_null=True)


def distinct_customers(lines: DataFrame) -> DataFrame:
    return running_distinct(lines, "customer_id", "distinct_customers")


def distinct_employees(lines: DataFrame) -> DataFrame:
    return running_distinct(lines, "employee_id", "distinct_employees")


def _running_per_entity(lines: DataFrame, entity: str, out: str) -> DataFrame:
    """Running revenue over the distinct non-NULL entities of the whole range.

    The divisor is the number of entities with a first month, summed over the
    whole monthly series, so no scalar has to be broadcast into the rows.
    """
    months = _month(lines)
    revenue = months.groupBy("month").agg(_revenue().alias("rev"))
    newcomers = (
        months.filter(F.col(entity).isNotNull())
        .groupBy(entity)
        .agg(F.min("month").alias("month"))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    series = revenue.join(newcomers, "month", "left").fillna(0, subset=["n"])
    return series.select(
        "month",
        F.try_divide(F.sum("rev").over(_running()).cast("double"), F.sum("n").over(_whole()).cast("double")).alias(out),
    ).orderBy("month")


def revenue_per_customer(lines: DataFrame) -> DataFrame:
    return _running_per_entity(lines, "customer_id", "revenue_per_customer")


def revenue_per_employee(lines: DataFrame) -> DataFrame:
    return _running_per_entity(lines, "employee_id", "revenue_per_employee")


# -- rankings ----------------------------------------------------------------------


def revenue_by(lines: DataFrame, name: str) -> DataFrame:
    return lines.groupBy(name).agg(_revenue().cast("double").alias("revenue"))


def top_one(lines: DataFrame, name: str, out: str) -> DataFrame:
    return _top(revenue_by(lines, name), "revenue", name, 1).select(F.col(name).alias(out))


def top_category(lines: DataFrame) -> DataFrame:
    return top_one(lines, "category_name", "top_category")


def top_product(lines: DataFrame) -> DataFrame:
    return top_one(lines, "product_name", "top_product")


def top_customer(lines: DataFrame) -> DataFrame:
    return top_one(lines, "customer_name", "top_customer")


def top_country(lines: DataFrame) -> DataFrame:
    return top_one(lines, "ship_country", "top_country")


def top_performer(lines: DataFrame) -> DataFrame:
    return top_one(lines, "employee_name", "top_performer")


def revenue_by_category(lines: DataFrame) -> DataFrame:
    return revenue_by(lines, "category_name").orderBy(F.desc("revenue"), F.asc_nulls_last("category_name"))


def top_products(lines: DataFrame, k: int = 10) -> DataFrame:
    return _top(revenue_by(lines, "product_name"), "revenue", "product_name", k).orderBy("revenue", "product_name")


def top_customers(lines: DataFrame, k: int = 10) -> DataFrame:
    return _top(revenue_by(lines, "customer_name"), "revenue", "customer_name", k).orderBy("revenue", "customer_name")


def discount_by_category(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy("category_name")
        .agg(_exact_mean("discount").alias("avg_discount"))
        .orderBy(F.desc("avg_discount"), F.asc_nulls_last("category_name"))
    )


def product_comparison(lines: DataFrame, k: int = 10) -> DataFrame:
    per_name = lines.groupBy("product_name").agg(
        _revenue().cast("double").alias("revenue"),
        F.sum("quantity").cast("long").alias("units_sold"),
        _exact_mean("unit_price").alias("avg_unit_price"),
    )
    return _top(per_name, "revenue", "product_name", k)


def revenue_by_country(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy(country_iso3("ship_country").alias("iso3"))
        .agg(_revenue().cast("double").alias("revenue"))
        .orderBy(F.desc("revenue"), "iso3")
    )


def revenue_by_region(lines: DataFrame, k: int = 10) -> DataFrame:
    regions = revenue_by(lines.filter(F.col("ship_region").isNotNull()), "ship_region")
    return _top(regions, "revenue", "ship_region", k)


def customers_by_country(lines: DataFrame, k: int = 10) -> DataFrame:
    per_country = lines.groupBy("ship_country").agg(F.count_distinct("customer_id").alias("customers"))
    return _top(per_country, "customers", "ship_country", k).orderBy("customers", F.asc_nulls_last("ship_country"))


def revenue_by_employee(lines: DataFrame) -> DataFrame:
    return revenue_by(lines, "employee_name").orderBy("revenue", F.asc_nulls_last("employee_name"))


def orders_by_employee(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy("employee_name")
        .agg(F.count_distinct("order_id").alias("orders"))
        .orderBy("orders", F.asc_nulls_last("employee_name"))
    )


def revenue_by_shipper(lines: DataFrame) -> DataFrame:
    return revenue_by(lines, "shipper_name").orderBy("revenue", F.asc_nulls_last("shipper_name"))


# -- shipping (order grain) --------------------------------------------------------


def _days(orders: DataFrame) -> F.Column:
    return F.datediff("shipped_date", "order_date")


def pct_shipped(orders: DataFrame) -> DataFrame:
    monthly = _month(orders).groupBy("month").agg(
        F.count(F.lit(1)).alias("n"), F.count("shipped_date").alias("shipped")
    )
    return monthly.select(
        "month",
        (F.sum("shipped").over(_running()) * 100.0 / F.sum("n").over(_running())).alias("pct_shipped"),
    ).orderBy("month")


def days_to_ship(orders: DataFrame) -> DataFrame:
    shipped = _month(orders.filter(F.col("shipped_date").isNotNull()))
    monthly = shipped.groupBy("month").agg(F.sum(_days(shipped)).alias("d"), F.count(F.lit(1)).alias("n"))
    return monthly.select(
        "month", (F.sum("d").over(_running()).cast("double") / F.sum("n").over(_running())).alias("avg_days_to_ship")
    ).orderBy("month")


def on_time_shipping(orders: DataFrame) -> DataFrame:
    """Per order month: shipped orders, those shipped by their required date, and the share in percent."""
    shipped = _month(orders.filter(F.col("shipped_date").isNotNull()))
    on_time = F.col("required_date").isNotNull() & (F.col("shipped_date") <= F.col("required_date"))
    monthly = shipped.groupBy("month").agg(
        F.count(F.lit(1)).cast("long").alias("shipped"), F.count_if(on_time).cast("long").alias("on_time")
    )
    return monthly.select(
        "month", "shipped", "on_time", (F.col("on_time") * 100.0 / F.col("shipped")).alias("pct_on_time")
    ).orderBy("month")


def shipped_vs_pending(orders: DataFrame) -> DataFrame:
    return orders.agg(
        F.count("shipped_date").cast("long").alias("shipped"),
        F.count_if(F.col("shipped_date").isNull()).cast("long").alias("pending"),
    )


def days_to_ship_by_shipper(orders: DataFrame) -> DataFrame:
    """``orders`` must carry shipper_name; only shipped orders with a shipper count."""
    shipped = orders.filter(F.col("shipped_date").isNotNull() & F.col("ship_via").isNotNull())
    return (
        shipped.groupBy("shipper_name")
        .agg(F.round(F.avg(_days(shipped).cast("double")), 1).alias("avg_days"))
        .orderBy("avg_days", F.asc_nulls_last("shipper_name"))
    )


def last_value(series: DataFrame, value: str, order: str) -> DataFrame:
    """The series' last non-NULL value, the number a KPI tile shows."""
    return series.filter(F.col(value).isNotNull()).agg(F.max_by(value, order).alias(value))
