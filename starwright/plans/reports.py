"""Reports beside the dashboards: sales by region and by team, count tiles, gaps in the feed, missing members."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.columns import as_hex, line_total, region_description, round_discount
from starwright.operators.cdc import decoded_changes, latest_per_key
from starwright.plans.changes import HEADER_FIELDS, LINE_FIELDS, table_changes
from starwright.plans.kpis import last_value
from starwright.plans.warehouse import SNAPSHOT_LSN
from starwright.session import scratch_folder
from starwright.sources.tables import Sources


def _revenue() -> Column:
    return F.sum(F.coalesce(line_total("unit_price", "quantity", "discount"), F.lit(0)))


# -- sales regions and teams ---------------------------------------------------------


def employee_sales_regions(sources: Sources, day: dt.date) -> DataFrame:
    """Each known employee with every sales region that their territories of ``day`` lie in, once."""
    known = sources.employees.filter(F.col("extracted_on") <= F.lit(day)).select("employee_id")
    regions = sources.territories.select("territory_id", region_description("region_id").alias("sales_region"))
    pairs = sources.employee_territories.filter(F.col("extracted_on") == F.lit(day)).join(known, "employee_id", "left_semi")
    named = pairs.join(regions.filter(F.col("sales_region").isNotNull()), "territory_id")
    return named.select("employee_id", "sales_region").distinct()


def revenue_by_sales_region(lines: DataFrame, covered: DataFrame) -> DataFrame:
    """Employees, orders and revenue per sales region.

    A sale counts in each region that its employee covers, so regions overlap. Sales of
    employees without a region form a row of their own. Lines are added up per order
    before the regions multiply them.
    """
    orders = lines.groupBy("order_id", "employee_id").agg(_revenue().alias("revenue"))
    return orders.join(covered, "employee_id", "left").groupBy("sales_region").agg(
        F.count_distinct("employee_id").alias("employees"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("revenue").cast("double").alias("revenue"),
    )


def team_members(employees: DataFrame) -> DataFrame:
    """``lead`` and ``member`` for each employee and everyone whose chain of managers reaches them, themselves included.

    The chains covered double in length with each round, until none adds a pair; so chains
    that run in a circle end too. Pairs number the employees times the levels above them.
    """
    spark = employees.sparkSession
    alone = employees.select(F.col("employee_id").alias("lead"), F.col("employee_id").alias("member"))
    direct = employees.select(F.col("reports_to").alias("lead"), F.col("employee_id").alias("member"))
    pairs = direct.join(alone.select("lead"), "lead", "left_semi").unionByName(alone).distinct()
    known = 0
    while True:
        path = scratch_folder(spark, "teams")
        pairs.write.parquet(path)
        pairs = spark.read.parquet(path)
        size = pairs.count()
        if size == known:
            return pairs
        known = size
        upper = pairs.select("lead", F.col("member").alias("via"))
        lower = pairs.select(F.col("lead").alias("via"), "member")
        pairs = upper.join(lower, "via").select("lead", "member").distinct()


def revenue_by_team(lines: DataFrame, employees: DataFrame) -> DataFrame:
    """Each employee's own revenue and that of their whole team; ``employees`` holds one row per employee."""
    own = lines.groupBy(F.col("employee_id").alias("member")).agg(_revenue().alias("revenue"))
    sold = team_members(employees).join(own, "member", "left").withColumn("revenue", F.coalesce("revenue", F.lit(0)))
    teams = sold.groupBy(F.col("lead").alias("employee_id")).agg(
        F.count("member").alias("team_size"),
        F.max(F.when(F.col("lead") == F.col("member"), F.col("revenue"))).cast("double").alias("own_revenue"),
        F.sum("revenue").cast("double").alias("team_revenue"),
    )
    named = employees.select("employee_id", F.concat_ws(" ", "first_name", "last_name").alias("employee_name"))
    return named.join(teams, "employee_id")


# -- count tiles -----------------------------------------------------------------------


def count_tiles(series: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """The latest month's count of each named series, as a number and as text.

    Needs the SQL function ``fmt_int``, see ``register_sql_functions``.
    """
    tiles = [
        last_value(monthly, value, "month").select(
            F.lit(tile).alias("tile"), F.coalesce(F.col(value), F.lit(0)).cast("long").alias("count_value"))
        for tile, (monthly, value) in series.items()
    ]
    return reduce(DataFrame.unionAll, tiles).withColumn("tile_text", F.expr("fmt_int(count_value)"))


# -- completeness of the message feed --------------------------------------------------


def feed_audit(changes: DataFrame, messages: DataFrame) -> DataFrame:
    """Changes that the feed delivered more or less often than the change table captured them.

    ``messages`` holds routed messages. Both sides are counted in one grouping, so
    the two tables are never joined.
    """
    product = F.when(F.col("table_name") == "OrderDetails", F.col("product_id")).alias("product_id")
    source = F.when(F.col("capture_instance") == "dbo_Orders", "Orders").when(F.col("capture_instance") == "dbo_Order_Details", "OrderDetails")
    captured = decoded_changes(changes).withColumns({"table_name": source, "lsn": as_hex("start_lsn")})
    delivered = messages.filter((F.col("status") == "ok") & F.col("table_name").isin("Orders", "OrderDetails"))
    key = ["table_name", "lsn", "op", "order_id", "product_id"]

    def counted(rows: DataFrame, here: int) -> DataFrame:
        return rows.select(*key[:-1], product, F.lit(here).alias("captured"), F.lit(1 - here).alias("delivered"))

    counts = counted(captured, 1).unionAll(counted(delivered, 0)).groupBy(*key).agg(
        F.sum("captured").alias("captured"), F.sum("delivered").alias("delivered"))
    status = F.when(F.col("delivered") < F.col("captured"), "lost").when(F.col("captured") == 0, "unknown").otherwise("repeated")
    return counts.filter(F.col("captured") != F.col("delivered")).withColumn("status", status)


# -- members still missing ---------------------------------------------------------------


def current_lines(sources: Sources) -> DataFrame:
    """Live order lines with their headers: the snapshot with every captured change on top."""

    def latest(snapshot: DataFrame, images: DataFrame, fields: list[str], key: list[str]) -> DataFrame:
        start = snapshot.select(*fields, F.lit("I").alias("op"), F.lit(SNAPSHOT_LSN).alias("lsn"), F.lit("").alias("seq"))
        newest = latest_per_key(start.unionByName(images.drop("arrived_at")), key, ["lsn", "seq"])
        return newest.filter(F.col("op") != "D").select(*fields)

    header_images, line_images = table_changes(sources.cdc_changes)
    details = sources.table("src_order_details").withColumn("discount", round_discount("discount"))
    lines = latest(details, line_images, LINE_FIELDS, ["order_id", "product_id"])
    return lines.join(latest(sources.orders, header_images, HEADER_FIELDS, ["order_id"]), "order_id")


def missing_members(lines: DataFrame, sources: Sources) -> DataFrame:
    """Ids that live lines name but no extract holds, with the sales that hang on them.

    Sales are added up by id before ids are looked up: one shipper alone is on a large part of all lines.
    """
    ids = {
        "product": (sources.products, "product_id", "product_id"),
        "customer": (sources.customers, "customer_id", "customer_id"),
        "employee": (sources.employees, "employee_id", "employee_id"),
        "shipper": (sources.shippers, "shipper_id", "ship_via"),
    }

    def member(dimension: str, column: str) -> list[Column]:
        return [F.lit(dimension).alias("dimension"), F.col(column).cast("string").alias("business_id")]

    known = reduce(DataFrame.unionAll, [table.select(*member(d, key)) for d, (table, key, _) in ids.items()])
    named = F.explode(F.array(*[F.struct(*member(d, column)) for d, (_, _, column) in ids.items()])).alias("named")
    uses = lines.select(named, "order_id", "order_date", "unit_price", "quantity", "discount").select("named.*", "*").drop("named")
    sales = uses.filter(F.col("business_id").isNotNull()).groupBy("dimension", "business_id").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.count_distinct("order_id").alias("orders"),
        _revenue().cast("double").alias("revenue"),
        F.min("order_date").alias("oldest_order_date"),
    )
    return sales.join(known, ["dimension", "business_id"], "left_anti")
