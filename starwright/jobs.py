"""Ready-made jobs over a folder of source tables.

Each function takes ``(spark, source_dir)`` and returns a lazy DataFrame, using
the warehouse's standard calendar: dashboards report order dates from
2022-01-01 to 2024-03-31, names are resolved as of the order snapshot day
2024-04-30, and the dimension extracts arrive on 2024-04-29, 2024-04-30 and
2024-05-08. The building blocks take all of these as arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.columns import as_hex, register_sql_functions
from starwright.operators import keys as key_ops
from starwright.operators import scd
from starwright.operators.cdc import decoded_changes, latest_per_key, range_scan
from starwright.plans import analysis, assets, comparison, kpis, live_sales, model, monitoring, operations, rejects, reports, supplier_history
from starwright.plans.assets import CATALOG_SCHEMA, extract_payload, latest_uploads, object_records
from starwright.plans.changes import run_cdc_batch, seed_state, window_reports
from starwright.plans.refresh import refresh
from starwright.plans.sales import order_lines, ordered_products, orders_with_lines, sales_lines, with_names
from starwright.plans.staging import extract_to_staging
from starwright.plans.warehouse import SalesWarehouse, control_totals, order_totals
from starwright.session import configure, scratch_folder
from starwright.sources.objects import read_json_catalog, write_json_catalog, write_objects
from starwright.sources.store import StoredTable, TableStore
from starwright.sources.tables import Sources, extract_of_day, latest_extract
from starwright.streaming.consumer import (
    read_records,
    run_to_end,
    start_event_mirror,
    start_fact_stream,
    start_outcome_log,
    start_router,
)
from starwright.streaming.messages import mirrored_events, outcomes, parse_messages, routed
from starwright.streaming.publish import change_messages, read_published, start_publisher, supplier_messages

REPORT_START = dt.date(2022, 1, 1)
REPORT_END = dt.date(2024, 3, 31)
SNAPSHOT_DAY = dt.date(2024, 4, 30)
EXTRACT_DAYS = (dt.date(2024, 4, 29), dt.date(2024, 4, 30), dt.date(2024, 5, 8))
YOY_BASE_YEAR = 2022
YOY_COMPARED_YEAR = 2023


def _sources(spark: SparkSession, source_dir: str) -> Sources:
    configure(spark)
    return Sources(spark, source_dir)


def _lines(spark: SparkSession, source_dir: str, *dims: str) -> DataFrame:
    return sales_lines(_sources(spark, source_dir), SNAPSHOT_DAY, REPORT_START, REPORT_END, dims)


def _orders(spark: SparkSession, source_dir: str, *dims: str) -> DataFrame:
    sources = _sources(spark, source_dir)
    return with_names(orders_with_lines(sources, REPORT_START, REPORT_END), sources, SNAPSHOT_DAY, dims)


# -- sales over time -------------------------------------------------------------------


def kpi_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.revenue_by_month(_lines(spark, source_dir))


def kpi_total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.total_revenue(_lines(spark, source_dir))


def kpi_total_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.total_orders(_orders(spark, source_dir))


def kpi_total_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.total_quantity(_lines(spark, source_dir))


def kpi_avg_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.avg_order_value(_lines(spark, source_dir))


def kpi_aov_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.aov_by_month(_lines(spark, source_dir))


def kpi_total_freight(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.total_freight(_orders(spark, source_dir))


def kpi_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    first, last = sorted((YOY_BASE_YEAR, YOY_COMPARED_YEAR))
    lines = sales_lines(_sources(spark, source_dir), SNAPSHOT_DAY, dt.date(first, 1, 1), dt.date(last, 12, 31))
    return kpis.yoy_growth(lines, YOY_BASE_YEAR, YOY_COMPARED_YEAR)


def kpi_revenue_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.revenue_by_year(_lines(spark, source_dir))


def kpi_revenue_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.revenue_by_quarter(_lines(spark, source_dir))


# -- products --------------------------------------------------------------------------


def kpi_distinct_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.distinct_products(ordered_products(_sources(spark, source_dir), REPORT_START, REPORT_END))


def kpi_distinct_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.distinct_categories(_lines(spark, source_dir, "product"))


def kpi_top_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.top_category(_lines(spark, source_dir, "product"))


def kpi_top_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.top_product(_lines(spark, source_dir, "product"))


def kpi_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.revenue_by_category(_lines(spark, source_dir, "product"))


def kpi_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.top_products(_lines(spark, source_dir, "product"))


def kpi_discount_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.discount_by_category(_lines(spark, source_dir, "product"))


def kpi_product_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.product_comparison(_lines(spark, source_dir, "product"))


# -- customers and countries -------------------------------------------------------------


def kpi_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.distinct_customers(_orders(spark, source_dir))


def kpi_revenue_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.revenue_per_customer(_lines(spark, source_dir))


def kpi_top_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.top_customer(_lines(spark, source_dir, "customer"))


def kpi_top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.top_customers(_lines(spark, source_dir, "customer"))


def kpi_top_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.top_country(_lines(spark, source_dir))


def kpi_revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.revenue_by_country(_lines(spark, source_dir))


def kpi_revenue_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.revenue_by_region(_lines(spark, source_dir))


def kpi_customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.customers_by_country(_orders(spark, source_dir))


# -- sales team and shipping ---------------------------------------------------------------


def kpi_distinct_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.distinct_employees(_orders(spark, source_dir))


def kpi_top_performer(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.top_performer(_lines(spark, source_dir, "employee"))


def kpi_revenue_per_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.revenue_per_employee(_lines(spark, source_dir))


def kpi_revenue_by_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.revenue_by_employee(_lines(spark, source_dir, "employee"))


def kpi_orders_by_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.orders_by_employee(_orders(spark, source_dir, "employee"))


def kpi_revenue_by_shipper(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.revenue_by_shipper(_lines(spark, source_dir, "shipper"))


def kpi_pct_shipped(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.pct_shipped(_orders(spark, source_dir))


def kpi_days_to_ship(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.days_to_ship(_orders(spark, source_dir))


def kpi_on_time_shipping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of shipped orders that left by their required date, per order month."""
    return kpis.on_time_shipping(_orders(spark, source_dir))


def kpi_shipped_vs_pending(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.shipped_vs_pending(_orders(spark, source_dir))


def kpi_days_to_ship_by_shipper(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = _orders(spark, source_dir, "shipper")
    return kpis.days_to_ship_by_shipper(orders)


# -- reports ---------------------------------------------------------------------------------


def revenue_by_sales_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per sales region, through the territories that each order's employee covers."""
    sources = _sources(spark, source_dir)
    return reports.revenue_by_sales_region(order_lines(sources), reports.employee_sales_regions(sources, SNAPSHOT_DAY))


def revenue_by_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of each employee and of everyone below them."""
    sources = _sources(spark, source_dir)
    staff = sources.employees.select("employee_id", "extracted_on", "first_name", "last_name", "reports_to")
    return reports.revenue_by_team(order_lines(sources), latest_extract(staff, ["employee_id"], SNAPSHOT_DAY))


def kpi_tile_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboards' count tiles as text with thousands separators."""
    register_sql_functions(spark)
    return reports.count_tiles({
        "Total Orders": (kpi_total_orders(spark, source_dir), "total_orders"),
        "Total Quantity": (kpi_total_quantity(spark, source_dir), "total_quantity"),
        "Distinct Products Sold": (kpi_distinct_products(spark, source_dir), "distinct_products"),
        "Categories Count": (kpi_distinct_categories(spark, source_dir), "distinct_categories"),
        "Distinct Customers": (kpi_distinct_customers(spark, source_dir), "distinct_customers"),
        "Distinct Employees": (kpi_distinct_employees(spark, source_dir), "distinct_employees"),
    })


def feed_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes that the message feed lost, repeated or never got from the change table."""
    sources = _sources(spark, source_dir)
    return reports.feed_audit(sources.cdc_changes, routed(parse_messages(sources.change_messages)))


def inferred_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members that live order lines name but no extract holds yet, with their sales."""
    sources = _sources(spark, source_dir)
    return reports.missing_members(reports.current_lines(sources), sources)


# -- orders over time ------------------------------------------------------------------------

CALENDAR_START = dt.date(2021, 1, 1)


def fulfilment_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders placed, due and shipped on each day, and the backlog left open that evening."""
    return analysis.fulfilment_calendar(orders_with_lines(_sources(spark, source_dir)), CALENDAR_START, SNAPSHOT_DAY)


def orders_by_weekdays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders by the weekday they were placed and the weekday they were shipped."""
    return analysis.orders_by_weekdays(orders_with_lines(_sources(spark, source_dir)))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's new customers, and how many of them ordered again in every later month."""
    return analysis.customer_retention(order_lines(_sources(spark, source_dir)))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that are ordered together, and how much more often than by chance."""
    return analysis.bought_together(ordered_products(_sources(spark, source_dir)))


def dimension_change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the last night's extracts changed in suppliers, customers, products and employees."""
    return comparison.dimension_changes(_sources(spark, source_dir), EXTRACT_DAYS[2])


# -- warehouse loads -------------------------------------------------------------------------

INITIAL_LOAD_TIME = dt.datetime(2024, 4, 30, 23, 0, 0, tzinfo=dt.timezone.utc)


def open_warehouse(spark: SparkSession, source_dir: str, purpose: str):
    """A new, empty warehouse for ``source_dir`` under the session's checkpoint root."""
    sources = _sources(spark, source_dir)
    return SalesWarehouse(spark, sources, scratch_folder(spark, purpose), SNAPSHOT_DAY)


def build_dimensions(wh, days=EXTRACT_DAYS, tables=None):
    for day in days:
        wh.load_day(day, tables)
    return wh


def build_initial_fact(spark: SparkSession, source_dir: str, purpose: str):
    """Dimensions of the first two extract days, then the fact from the order snapshot."""
    wh = open_warehouse(spark, source_dir, purpose)
    build_dimensions(wh, EXTRACT_DAYS[:2])
    wh.load_initial_fact(INITIAL_LOAD_TIME)
    return wh


def dim_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = build_dimensions(open_warehouse(spark, source_dir, "dim-geography"), tables=("geography",))
    return model.GEOGRAPHY.conform(wh.visible(model.GEOGRAPHY))


def dim_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = build_dimensions(open_warehouse(spark, source_dir, "dim-suppliers"), tables=("geography", "suppliers"))
    return model.SUPPLIERS.conform(wh.visible(model.SUPPLIERS))


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = build_dimensions(open_warehouse(spark, source_dir, "dim-customer"), tables=("geography", "customers"))
    return model.CUSTOMERS.conform(wh.visible(model.CUSTOMERS))


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = build_dimensions(
        open_warehouse(spark, source_dir, "dim-products"), tables=("geography", "suppliers", "products")
    )
    return model.PRODUCTS.conform(wh.visible(model.PRODUCTS))


def dim_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = build_dimensions(open_warehouse(spark, source_dir, "dim-employees"), tables=("geography", "employees"))
    return model.EMPLOYEES.conform(wh.visible(model.EMPLOYEES))


def dim_territories(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = build_dimensions(open_warehouse(spark, source_dir, "dim-territories"), EXTRACT_DAYS[:1], ("territories",))
    return model.TERRITORIES.conform(wh.visible(model.TERRITORIES))


def dim_shippers(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = build_dimensions(open_warehouse(spark, source_dir, "dim-shippers"), EXTRACT_DAYS[:1], ("shippers",))
    return model.SHIPPERS.conform(wh.visible(model.SHIPPERS))


def bridge_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = build_dimensions(
        open_warehouse(spark, source_dir, "bridge"), tables=("geography", "employees", "territories", "bridge")
    )
    return wh.bridge_view()


def fact_initial_load(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = build_initial_fact(spark, source_dir, "fact-initial")
    return wh.fact().drop("inserted_at")


def star_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_initial_fact(spark, source_dir, "star-flatten").star_flatten()


def reconcile_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Control totals of the source snapshot next to those of the loaded fact."""

    wh = build_initial_fact(spark, source_dir, "reconcile-totals")
    source_orders = order_totals(wh.snapshot_lines(), "customer_id", "employee_id")
    source = control_totals(source_orders, ordered_products(wh.sources)).withColumnRenamed("value", "source_value")

    live = wh.fact().filter(F.col("is_deleted") == 0)
    cust = wh.visible(model.CUSTOMERS).select("customer_key", "customer_id")
    emp = wh.visible(model.EMPLOYEES).select("employee_key", "employee_id")
    # Members are looked up for each order, not for each of its lines.
    fact_orders = order_totals(live, "customer_key", "employee_key").join(cust, "customer_key", "left").join(emp, "employee_key", "left")
    loaded = control_totals(fact_orders, live).withColumnRenamed("value", "warehouse_value")

    both = source.join(loaded, "measure")
    close = F.when(
        F.col("measure") == "revenue",
        F.abs(F.col("source_value") - F.col("warehouse_value"))
        <= F.lit(1e-9) * F.greatest(F.abs("source_value"), F.abs("warehouse_value")),
    ).otherwise(F.col("source_value") == F.col("warehouse_value"))
    return both.select("measure", "source_value", "warehouse_value", F.coalesce(close, F.lit(False)).alias("matches"))


def reconcile_inferred(spark: SparkSession, source_dir: str) -> DataFrame:
    """Placeholders made by the initial fact load that the third extract day heals."""

    wh = build_initial_fact(spark, source_dir, "reconcile-inferred")
    heal_load = wh.load_day(EXTRACT_DAYS[2])
    out = None
    for dim, spec, bk in (("customer", model.CUSTOMERS, "customer_id"), ("product", model.PRODUCTS, "product_id")):
        rows = wh.visible(spec)
        placeholders = rows.filter((F.col("is_inferred") == 1) & (F.col("is_current") == 0)).select(
            F.col(bk).alias("_id"), F.col(spec.key).alias("placeholder_key")
        )
        healed = wh.store.history(spec.name, spec.schema).filter(
            (F.col("version") == heal_load) & (F.col("is_current") == 1) & (F.col("is_inferred") == 0)
        ).select(F.col(bk).alias("_id"), F.col(spec.key).alias("real_key"))
        part = placeholders.join(healed, "_id").select(
            F.lit(dim).alias("dimension"), F.col("_id").cast("string").alias("business_id"), "placeholder_key", "real_key"
        )
        out = part if out is None else out.unionByName(part)
    return out


# -- change data capture ------------------------------------------------------------------------

CDC_LOAD_TIME = dt.datetime(2024, 5, 8, 0, 0, 0, tzinfo=dt.timezone.utc)


def build_cdc_ready(spark: SparkSession, source_dir: str, purpose: str):
    """The initial fact plus the header and line state the change loads start from."""
    wh = build_initial_fact(spark, source_dir, purpose)
    v = wh.begin_load()
    seed_state(wh, v, INITIAL_LOAD_TIME)
    wh.finish_load(v)
    return wh


def cdc_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact after one incremental load of every change after the snapshot cursor."""
    wh = build_cdc_ready(spark, source_dir, "cdc-incremental")
    run_cdc_batch(wh, wh.sources.cdc_changes, CDC_LOAD_TIME)
    return wh.fact().drop("inserted_at")


def nightly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flat table of live order lines after the third extract day and every captured change."""
    wh = build_cdc_ready(spark, source_dir, "nightly-refresh")
    return refresh(wh, EXTRACT_DAYS[2], CDC_LOAD_TIME)


# Log positions that end the reported windows; a last window takes the rest.
WINDOW_ENDS = (
    "00042180000000000000",
    "00057300000000000000",
    "0006c480000000000000",
    "00081600000000000000",
    "00096780000000000000",
    "000ab900000000000000",
)


def cdc_window_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines upserted and deleted by each of seven consecutive change windows."""
    wh = build_cdc_ready(spark, source_dir, "cdc-windows")
    for number, end in enumerate([*WINDOW_ENDS, None], 1):
        run_cdc_batch(wh, wh.sources.cdc_changes, CDC_LOAD_TIME, end, window_no=number)
    return window_reports(wh)


FOLDED_WINDOWS = 50


def window_ends(changes: DataFrame, windows: int) -> list[str]:
    """Log positions that cut ``changes`` into ``windows`` parts, or into one for each position if there are fewer."""
    positions = key_ops.assign_surrogate_keys(changes.select(as_hex("start_lsn").alias("lsn")).distinct(), ["lsn"], "place")
    part = F.ceil(F.col("place") * min(windows, positions.count()) / F.lit(positions.count()))
    return [r[0] for r in positions.groupBy(part.alias("part")).agg(F.max("lsn").alias("lsn")).select("lsn").orderBy("lsn").collect()]


def compact_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines by month from a fact that took its changes in many small loads and was compacted twice."""
    wh = build_cdc_ready(spark, source_dir, "compact-fact")
    ends = window_ends(wh.sources.cdc_changes, FOLDED_WINDOWS)
    for number, end in enumerate(ends, 1):
        run_cdc_batch(wh, wh.sources.cdc_changes, CDC_LOAD_TIME, end)
        if number in (len(ends) // 2, len(ends)):
            wh.store.compact()
    return operations.lines_by_month(wh.fact())


def load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines and changes that no load could take, from the table that keeps them, with the reason."""
    sources = _sources(spark, source_dir)
    store = TableStore(spark, scratch_folder(spark, "rejects"), model.TABLES)
    v = store.begin()
    store.write(model.REJECTS, rejects.rejected_rows(sources.order_details, sources.orders, sources.cdc_changes), v)
    store.commit(v)
    return store.history(model.REJECTS, model.REJECT_SCHEMA).drop("version")


def supplier_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state of each supplier since its latest extract, from the captured changes."""
    sources = _sources(spark, source_dir)
    store = TableStore(spark, scratch_folder(spark, "supplier-history"), supplier_history.TABLES)
    supplier_history.start_history(store, latest_extract(sources.suppliers, ["supplier_id"]))
    supplier_history.load_changes(store, sources.table("cdc_supplier_changes"))
    return supplier_history.history(store)


SUPPLIER_LOADS = StoredTable(
    model.schema(
        "start_lsn binary, seqval binary, operation int, supplier_id long, company_name string, contact_name string, "
        "is_current int = 1, start_date date = DATE'1970-01-01', end_date date = DATE'2099-12-31'"),
    ("start_lsn", "seqval", "operation"))


def apply_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """New and deleted suppliers in one table: columns that a load leaves out hold the table's declared defaults."""
    changes = _sources(spark, source_dir).table("cdc_supplier_changes")
    store = TableStore(spark, scratch_folder(spark, "supplier-loads"), {"supplier_loads": SUPPLIER_LOADS})
    given = ["start_lsn", "seqval", "operation", "supplier_id", "company_name", "contact_name"]
    unknown_end = {"is_current": F.lit(0), "end_date": F.lit(None)}
    for rows in (changes.where("operation = 2").select(*given), changes.where("operation = 1").select(*given).withColumns(unknown_end)):
        v = store.begin()
        store.write("supplier_loads", rows, v)
        store.commit(v)
    return store.history("supplier_loads", SUPPLIER_LOADS.schema).drop("version")


def cdc_range_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    return range_scan(_sources(spark, source_dir).cdc_changes, CDC_SCAN_LO, CDC_SCAN_HI)


CDC_SCAN_LO = bytes.fromhex("00042180000000000000")
CDC_SCAN_HI = bytes.fromhex("0006c480000000000000")


def cdc_decode_op(spark: SparkSession, source_dir: str) -> DataFrame:
    changes = decoded_changes(_sources(spark, source_dir).cdc_changes)
    return changes.select("capture_instance", "start_lsn", "seqval", "order_id", "product_id", "op")


def cdc_net_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last change per header and per line over the whole change table."""

    changes = decoded_changes(_sources(spark, source_dir).cdc_changes).select(
        "capture_instance",
        "order_id",
        F.when(F.col("capture_instance") == "dbo_Order_Details", F.col("product_id")).alias("product_id"),
        "op",
        as_hex("start_lsn").alias("_lsn"),
        as_hex("seqval").alias("_seq"),
        "start_lsn",
        "seqval",
    )
    net = latest_per_key(changes, ["capture_instance", "order_id", "product_id"], ["_lsn", "_seq"])
    return net.select(
        "capture_instance",
        "order_id",
        "product_id",
        "op",
        "start_lsn",
        "seqval",
        F.when(F.col("op") == "D", "delete").otherwise("upsert").alias("kind"),
    )


# -- operator showcases over the customer extracts ---------------------------------------------------


def latest_version_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest extracted row of each customer (id without trailing blanks)."""
    return latest_extract(_sources(spark, source_dir).customers.distinct(), ["customer_id"])


def assign_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense keys 1, 2, ... for every distinct customer id, ascending by code point."""
    ids = _sources(spark, source_dir).customers.select("customer_id").distinct()
    return key_ops.assign_surrogate_keys(ids, ["customer_id"], "customer_key", 0)


CHANGE_DETECT_OLD = dt.date(2024, 4, 29)
CHANGE_DETECT_NEW = dt.date(2024, 4, 30)
CHANGE_DETECT_TRACKED = [
    "company_name",
    "contact_name",
    "contact_title",
    "phone",
    "country",
    "region",
    "city",
    "postal_code",
]


def change_detect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of one extract against the previous one: new, missing, changed or unchanged."""
    customers = _sources(spark, source_dir).customers
    old = extract_of_day(customers, CHANGE_DETECT_OLD)
    new = extract_of_day(customers, CHANGE_DETECT_NEW)
    return scd.change_detect(old, new, ["customer_id"], CHANGE_DETECT_TRACKED)


def infer_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Placeholder customers for ids that orders name but no extract up to the snapshot day holds."""

    sources = _sources(spark, source_dir)
    known = sources.customers.filter(F.col("extracted_on") <= F.lit(SNAPSHOT_DAY)).select("customer_id").distinct()
    members = known.select(
        F.lit(0).cast("long").alias("customer_key"), "customer_id", F.lit(1).alias("is_current"), F.lit(0).alias("is_inferred")
    )
    members = model.CUSTOMERS.conform(members)
    rows = scd.infer_members(model.CUSTOMERS, sources.orders.select("customer_id"), members, SNAPSHOT_DAY, 0)
    return rows.drop("customer_key")


# -- streaming ------------------------------------------------------------------------------------


OUTCOME_LOG = "outcome_log"


def _stream_folder(spark: SparkSession, purpose: str) -> str:
    return scratch_folder(spark, purpose)


def publish_to_folder(spark: SparkSession, source_dir: str, table: str, messages) -> str:
    """Publish a change table as messages to a new folder and return it."""
    sources = _sources(spark, source_dir)
    root = _stream_folder(spark, "publish")
    folder, glob = sources.stream_location(table)
    store = TableStore(spark, f"{root}/meta")
    run_to_end(
        start_publisher(
            spark, folder, sources.table(table).schema, f"{root}/messages", f"{root}/checkpoint", store, file_glob=glob, messages=messages
        )
    )
    return f"{root}/messages"


def stream_publish_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order and line change as a message on its topic."""
    return read_published(spark, publish_to_folder(spark, source_dir, "cdc_changes", change_messages))


def stream_publish_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every supplier change as a message on the supplier topic, keyed by supplier."""
    published = read_published(spark, publish_to_folder(spark, source_dir, "cdc_supplier_changes", supplier_messages))
    supplier = F.get_json_object("after", "$.SupplierID").cast("long").alias("supplier_id")
    return published.select("topic", "msg_key", "op", "table_name", "lsn", "seq", supplier)


def _projection_stream(spark: SparkSession, source_dir: str, purpose: str, starter) -> DataFrame:
    sources = _sources(spark, source_dir)
    root = _stream_folder(spark, purpose)
    folder, glob = sources.stream_location("change_messages")
    records = read_records(spark, folder, file_glob=glob)
    run_to_end(starter(records, f"{root}/table", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table")


def stream_parse_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each record's routing decision; the outcome log beside it keeps failed records with their payload."""

    def start(records: DataFrame, path: str, checkpoint: str):
        run_to_end(start_outcome_log(records, f"{path}_{OUTCOME_LOG}", f"{checkpoint}_{OUTCOME_LOG}"))
        return start_router(records, path, checkpoint)

    return _projection_stream(spark, source_dir, "route", start)


def stream_outcome_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return _projection_stream(spark, source_dir, "outcomes", start_outcome_log).drop("processed_date")


def stream_event_mirror(spark: SparkSession, source_dir: str) -> DataFrame:
    return _projection_stream(spark, source_dir, "mirror", start_event_mirror)


def build_streamed_fact(spark: SparkSession, source_dir: str, purpose: str):
    """The initial fact kept current by the message stream (run to the end of the topics)."""
    wh = build_cdc_ready(spark, source_dir, purpose)
    folder, glob = wh.sources.stream_location("change_messages")
    records = read_records(spark, folder, file_glob=glob)
    logged = start_outcome_log(records, f"{wh.store.root}/{OUTCOME_LOG}", f"{wh.store.root}/_outcome_checkpoint")
    run_to_end(start_fact_stream(wh, records, f"{wh.store.root}/_stream_checkpoint"))
    run_to_end(logged)
    return wh


def stream_fact_apply(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_streamed_fact(spark, source_dir, "stream-fact").fact()


def live_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales, kept current while every captured change is published as a message and applied to the fact."""
    wh = build_cdc_ready(spark, source_dir, "live-sales")
    live_sales.start_monthly_sales(wh)
    messages = publish_to_folder(spark, source_dir, "cdc_changes", change_messages)
    follow_messages(wh, messages)
    return live_sales.monthly_sales(wh)


def follow_messages(wh: SalesWarehouse, folder: str) -> None:
    """Apply the published messages in ``folder`` that the warehouse has not seen to its fact and monthly sales."""
    records = read_records(wh.spark, folder, options={"recursiveFileLookup": "true"})
    run_to_end(start_fact_stream(
        wh, records, f"{wh.store.root}/_stream_checkpoint", apply_suppliers=False, followers=[live_sales.update_monthly_sales]))


def stream_dim_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suppliers expired by delete messages, starting from the first two extract days."""

    wh = build_dimensions(open_warehouse(spark, source_dir, "stream-suppliers"), EXTRACT_DAYS[:2], ("geography", "suppliers"))
    folder, glob = wh.sources.stream_location("change_messages")
    records = read_records(spark, folder, file_glob=glob).filter(F.col("topic") == "cdc.suppliers")
    before = wh.store.last_committed()
    run_to_end(start_fact_stream(wh, records, f"{wh.store.root}/_stream_checkpoint", apply_facts=False))
    spec = model.SUPPLIERS
    written = wh.store.history(spec.name, spec.schema).filter(F.col("version") > before)
    return written.select("supplier_id", "supplier_key", "start_date", "end_date", "is_current")


# -- operations and monitoring panels ---------------------------------------------------------------

OPS_AS_OF = dt.datetime(2024, 5, 8, 0, 0, 0, tzinfo=dt.timezone.utc)


def _live(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_streamed_fact(spark, source_dir, "ops").fact().filter(F.col("is_deleted") == 0)


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rows the event mirror writes, derived in batch from the same records."""
    return mirrored_events(parse_messages(_sources(spark, source_dir).change_messages))


def _outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    return outcomes(parse_messages(_sources(spark, source_dir).change_messages))


def ops_live_line_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.live_line_count(_live(spark, source_dir))


def ops_rows_last_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.rows_since(_live(spark, source_dir), OPS_AS_OF, dt.timedelta(hours=1))


def ops_rows_last_5min(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.rows_since(_live(spark, source_dir), OPS_AS_OF, dt.timedelta(minutes=5))


def ops_last_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.last_ingest(_live(spark, source_dir))


def ops_rows_per_minute(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.rows_per_minute(_live(spark, source_dir), OPS_AS_OF)


def ops_latest_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = build_streamed_fact(spark, source_dir, "ops")
    return operations.latest_lines(wh.star_flatten())


def ops_avg_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.avg_latency(_events(spark, source_dir), OPS_AS_OF, "1 minute")


def ops_events_by_op(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.events_by_op(_events(spark, source_dir), OPS_AS_OF)


def mon_events_per_minute(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.events_per_minute(_events(spark, source_dir), OPS_AS_OF)


def mon_events_by_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.events_by_table(_events(spark, source_dir), OPS_AS_OF)


def mon_latency_over_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.latency_over_time(_events(spark, source_dir), OPS_AS_OF)


def mon_error_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.error_count(_outcomes(spark, source_dir), OPS_AS_OF)


def mon_recent_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.recent_events(_events(spark, source_dir), OPS_AS_OF)


# -- staging and assets -----------------------------------------------------------------------------

ASSET_PREFIX = "EMP"
ASSET_EXTENSION = ".bmp"
ASSET_BASE_URL = "http://assets.example/employees/"
ASSET_CONTENT_TYPE = "image/bmp"


def staging_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the eleven staging tables with the snapshot day's extracts and log each load."""
    audit = extract_to_staging(_sources(spark, source_dir), SNAPSHOT_DAY, scratch_folder(spark, "staging"))
    return audit.select("table_name", "load_type", "rows_loaded", "status")


def blob_extract_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each employee's latest photo, unwrapped and labelled real or fallback."""
    photos = _sources(spark, source_dir).employees.select("employee_id", "extracted_on", "photo")
    payloads = extract_payload(latest_extract(photos, ["employee_id"]).select("employee_id", "photo"))
    return payloads.select("employee_id", "kind", "payload", "size_bytes")


def build_object_catalog(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Write each real photo as an object under ``root/objects`` and the catalog as JSON under ``root/catalog``."""

    payloads = blob_extract_payload(spark, source_dir)
    records = object_records(payloads, ASSET_PREFIX, ASSET_EXTENSION, ASSET_BASE_URL, ASSET_CONTENT_TYPE).cache()
    uploads = write_objects(records, f"{root}/objects").select("object_key", "uploaded_at")
    catalog = latest_uploads(records.drop("payload").join(uploads, "object_key"))
    write_json_catalog(catalog.select(*CATALOG_SCHEMA.names), f"{root}/catalog")
    records.unpersist()
    return read_json_catalog(spark, f"{root}/catalog", CATALOG_SCHEMA).withColumn("size_bytes", F.col("size_bytes").cast("int"))


def object_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    catalog = build_object_catalog(spark, source_dir, scratch_folder(spark, "assets"))
    return catalog.drop("uploaded_at")


def build_linked_employees(spark: SparkSession, source_dir: str):
    """Employees after all extract days, with photo links from the object catalog."""
    wh = build_dimensions(open_warehouse(spark, source_dir, "link-assets"), tables=("geography", "employees"))
    catalog = build_object_catalog(spark, source_dir, f"{wh.store.root}/_assets")
    v = wh.begin_load()
    wh.store.write(model.EMPLOYEES.name, assets.link_assets(wh.visible(model.EMPLOYEES, v), catalog), v)
    wh.finish_load(v)
    return wh, v


def link_assets(spark: SparkSession, source_dir: str) -> DataFrame:

    wh, v = build_linked_employees(spark, source_dir)
    written = wh.store.history(model.EMPLOYEES.name, model.EMPLOYEES.schema).filter(F.col("version") == v)
    return written.select("employee_key", "employee_id", "photo_object_key", "photo_url")


def kpi_employee_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current employees with full name, title and photo link, by id."""

    wh, _ = build_linked_employees(spark, source_dir)
    current = wh.current(model.EMPLOYEES)
    return current.select(
        "employee_id",
        F.concat_ws(" ", "first_name", "last_name").alias("employee_name"),
        "title",
        "photo_url",
        "photo_object_key",
    ).orderBy("employee_id")
