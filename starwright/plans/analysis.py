"""Questions about orders over time: fulfilment by day, customers who come back, products bought together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.columns import line_total
from starwright.plans.calendar import dim_date, in_role

# The roles in which an order's dates meet the calendar.
DATE_ROLES = {"placed": "order_date", "due": "required_date", "shipped": "shipped_date"}


def _open_by_day(orders: DataFrame, since: Column) -> DataFrame:
    """Changes in the number of unshipped orders by day, each order counting from ``since`` until it is shipped."""
    spans = orders.select(since.alias("from"), F.col("shipped_date").alias("until")).where("from IS NOT NULL AND (until IS NULL OR until > from)")
    step = lambda date, change: F.struct(F.col(date).alias("full_date"), F.lit(change).alias("step"))
    steps = F.inline(F.array(step("from", 1), step("until", -1)))
    return spans.select(steps).where("full_date IS NOT NULL").groupBy("full_date").agg(F.sum("step").alias("step"))


def fulfilment_calendar(orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Orders placed, due and shipped on each day from ``start`` to ``end``, and those still open and overdue that evening.

    The calendar is joined once for each role of a date. Orders are counted by day first, so
    the running totals go over one row a day.
    """
    spark = orders.sparkSession
    days = dim_date(spark, start, end)
    for role, date in DATE_ROLES.items():
        counted = orders.groupBy(date).agg(F.count(F.lit(1)).alias(role))
        days = days.join(counted.select(F.col(date).alias("full_date"), role), "full_date", "left")
    overdue_from = F.when(F.col("order_date").isNotNull() & F.col("required_date").isNotNull(), F.greatest("order_date", F.date_add("required_date", 1)))
    until_now = Window.orderBy("full_date")
    for name, since in (("open_orders", F.col("order_date")), ("overdue_orders", overdue_from)):
        steps = _open_by_day(orders, since).where(F.col("full_date") <= F.lit(end))
        # What happened before the first day counts towards it.
        steps = steps.groupBy(F.greatest("full_date", F.lit(start)).alias("full_date")).agg(F.sum("step").alias(f"_{name}"))
        days = days.join(steps, "full_date", "left").withColumn(name, F.coalesce(F.sum(f"_{name}").over(until_now), F.lit(0)).cast("long"))
    counts = [F.coalesce(F.col(role), F.lit(0)).cast("long").alias(role) for role in DATE_ROLES]
    return days.select(F.col("full_date").alias("day"), "day_name", "is_weekend", *counts, "open_orders", "overdue_orders")


def orders_by_weekdays(orders: DataFrame) -> DataFrame:
    """Orders by the weekday they were placed and the weekday they were shipped, NULL while they are pending."""
    calendar = dim_date(orders.sparkSession)
    dated = orders
    for role in ("order", "shipped"):
        dated = dated.join(F.broadcast(in_role(calendar, role, "day_of_week", "day_name")), f"{role}_date", "left")
    columns = ["order_day_of_week", "order_day_name", "shipped_day_of_week", "shipped_day_name"]
    return dated.groupBy(*columns).agg(F.count(F.lit(1)).alias("orders"))


def customer_retention(lines: DataFrame) -> DataFrame:
    """How many customers of each month's newcomers ordered in every later month, and for how much.

    Lines are added up by customer and month before customers are compared with their first month.
    """
    monthly = (
        lines.where("order_date IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.coalesce(F.sum(line_total("unit_price", "quantity", "discount")), F.lit(0)).alias("revenue"))
    )
    cohorts = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    active = cohorts.groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue"))
    last = F.max(F.add_months("cohort_month", F.col("months_since"))).over(Window.partitionBy())
    newcomers = active.withColumn("last_month", last).where("months_since = 0")
    months = F.sequence(F.lit(0), F.months_between("last_month", "cohort_month").cast("int"))
    grid = newcomers.select("cohort_month", F.col("active_customers").alias("customers"), F.explode(months).alias("months_since"))
    seen = F.coalesce("active_customers", F.lit(0))
    return grid.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "customers", seen.alias("active_customers"), (100.0 * seen / F.col("customers")).alias("retention_pct"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"))


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share orders, and how much more often than by chance (``lift``).

    An order's products are gathered in one row, which gives its pairs without joining the lines to themselves:
    a task then holds its lines once. Pairs are counted before they are shuffled.
    """
    sales = lines.where("product_id IS NOT NULL").select("order_id", "product_id")
    baskets = sales.distinct()
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    products = sales.where("order_id IS NOT NULL").groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    later = F.slice("products", F.col("place") + 2, F.size("products"))
    pairs = (
        products.select("products", F.posexplode("products").alias("place", "product_a"))
        .select("product_a", F.explode(later).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(sold.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    every = baskets.agg(F.count_distinct("order_id")).scalar()
    lift = F.col("orders_together").cast("double") * every / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
