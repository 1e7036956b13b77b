"""Order lines with the attributes the sales queries group by.

``sales_lines`` is the flat sales view at the line grain: each joined snapshot
line carries the names of the members current at ``as_of``, i.e. the attributes
of each id's latest extract dated on or before ``as_of``. That is exactly what
the warehouse's flat view gives for facts loaded on ``as_of`` (a fact takes the
key current at load time), so the same query functions run over either.

Only the dimensions a query names are joined, which keeps the plans small; all
joins are left equi-joins that AQE turns into broadcasts for small sides and
skew-split sort-merge joins for large ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.columns import round_discount
from starwright.sources.tables import Sources, latest_extract

ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "employee_id",
    "order_date",
    "required_date",
    "shipped_date",
    "ship_via",
    "freight",
    "ship_name",
    "ship_city",
    "ship_region",
    "ship_postal_code",
    "ship_country",
]


def order_lines(sources: Sources, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Snapshot lines (exact repeats once) inner-joined to their order headers.

    With a range, only orders whose order_date lies in [start, end] are kept; the
    filter is pushed to the orders scan before the join.
    """
    orders = sources.orders.select(*ORDER_COLUMNS)
    if start is not None:
        orders = orders.filter(F.col("order_date").between(F.lit(start), F.lit(end)))
    details = sources.order_details.select(
        "order_id", "product_id", "unit_price", "quantity", round_discount("discount").alias("discount")
    )
    return details.join(orders, "order_id", "inner")


def orders_with_lines(sources: Sources, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Order headers having at least one line, optionally restricted to an order-date range."""
    orders = sources.orders.select(*ORDER_COLUMNS)
    if start is not None:
        orders = orders.filter(F.col("order_date").between(F.lit(start), F.lit(end)))
    return orders.join(sources.table("src_order_details").select("order_id"), "order_id", "left_semi")


def ordered_products(sources: Sources, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Product ids with their orders and order dates, optionally restricted to an order-date range.

    Repeated lines stay, since they change no distinct count.
    """
    orders = sources.orders.select("order_id", "order_date")
    if start is not None:
        orders = orders.filter(F.col("order_date").between(F.lit(start), F.lit(end)))
    return sources.table("src_order_details").select("order_id", "product_id").join(orders, "order_id")


def _name_or_unknown(id_col: str, matched: str, name, unknown: str):
    """NULL for a NULL id, the member's name when found, ``unknown`` otherwise."""
    return F.when(F.col(id_col).isNull(), F.lit(None).cast("string")).when(
        F.col(matched).isNotNull(), name
    ).otherwise(F.lit(unknown))


def customer_names(sources: Sources, as_of: dt.date) -> DataFrame:
    latest = latest_extract(sources.customers.select("customer_id", "extracted_on", "company_name"), ["customer_id"], as_of)
    return latest.select("customer_id", F.col("company_name").alias("_customer_name"), F.lit(1).alias("_c_hit"))


def employee_names(sources: Sources, as_of: dt.date) -> DataFrame:
    latest = latest_extract(
        sources.employees.select("employee_id", "extracted_on", "first_name", "last_name"), ["employee_id"], as_of
    )
    return latest.select(
        "employee_id",
        F.concat_ws(" ", "first_name", "last_name").alias("_employee_name"),
        F.lit(1).alias("_e_hit"),
    )


def product_names(sources: Sources, as_of: dt.date) -> DataFrame:
    latest = latest_extract(
        sources.products.select("product_id", "extracted_on", "product_name", "category_id"), ["product_id"], as_of
    )
    categories = sources.categories.select("category_id", F.col("category_name").alias("_category_name"))
    return latest.select(
        "product_id", F.col("product_name").alias("_product_name"), "category_id", F.lit(1).alias("_p_hit")
    ).join(categories, "category_id", "left").drop("category_id")


def shipper_names(sources: Sources) -> DataFrame:
    return sources.shippers.select(
        F.col("shipper_id").alias("ship_via"), F.col("company_name").alias("_shipper_name"), F.lit(1).alias("_s_hit")
    )


def with_names(lines: DataFrame, sources: Sources, as_of: dt.date, dims: tuple[str, ...]) -> DataFrame:
    """Add the name columns of the requested dimensions to lines or orders."""
    out = lines
    if "customer" in dims:
        out = out.join(customer_names(sources, as_of), "customer_id", "left").withColumn(
            "customer_name", _name_or_unknown("customer_id", "_c_hit", F.col("_customer_name"), "Unknown")
        )
    if "employee" in dims:
        out = out.join(employee_names(sources, as_of), "employee_id", "left").withColumn(
            "employee_name", _name_or_unknown("employee_id", "_e_hit", F.col("_employee_name"), "Unknown Unknown")
        )
    if "product" in dims:
        out = out.join(product_names(sources, as_of), "product_id", "left").withColumn(
            "product_name", _name_or_unknown("product_id", "_p_hit", F.col("_product_name"), "Unknown")
        ).withColumn("category_name", F.col("_category_name"))
    if "shipper" in dims:
        out = out.join(shipper_names(sources), "ship_via", "left").withColumn(
            "shipper_name", _name_or_unknown("ship_via", "_s_hit", F.col("_shipper_name"), "Unknown")
        )
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def sales_lines(
    sources: Sources,
    as_of: dt.date,
    start: dt.date | None = None,
    end: dt.date | None = None,
    dims: tuple[str, ...] = (),
) -> DataFrame:
    """Flat sales lines in an order-date range with the names of ``dims`` resolved as of ``as_of``."""
    return with_names(order_lines(sources, start, end), sources, as_of, dims)
