"""The sales warehouse: daily dimension loads, the initial fact load, the bridge and the flat view.

Every load gets one load number (``version``). A table's merge reads its own
rows of earlier loads only, so a retried load rewrites the same partition; a
dependency written earlier in the same load (geography before suppliers,
suppliers before products, employees and territories before the bridge) is
read including the current load. Loads are ordered and single-writer.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.columns import date_key, line_total, region_description, round_discount
from starwright.operators.lookup import with_member_key
from starwright.operators.scd import (
    DimensionSpec,
    infer_members,
    insert_only_merge,
    missing_members,
    reject_duplicate_keys,
    scd1_merge,
    scd2_merge,
)
from starwright.plans import model
from starwright.plans.calendar import dim_date
from starwright.plans.sales import ORDER_COLUMNS
from starwright.session import checkpoint_root, run_together
from starwright.sources.store import TableStore
from starwright.sources.tables import Sources, extract_of_day, latest_extract

GEO_FROM_ADDRESS = {"country": "country", "region": "region", "city": "city", "postal_code": "postal_code"}
GEO_FROM_SHIP_TO = {
    "ship_country": "country",
    "ship_region": "region",
    "ship_city": "city",
    "ship_postal_code": "postal_code",
}

# Columns of order lines and headers that name members, by dimension, with the members' own names for them.
MEMBER_IDS = {
    model.CUSTOMERS.name: {"customer_id": "customer_id"},
    model.PRODUCTS.name: {"product_id": "product_id"},
    model.EMPLOYEES.name: {"employee_id": "employee_id"},
    model.SHIPPERS.name: {"ship_via": "shipper_id"},
    model.GEOGRAPHY.name: GEO_FROM_SHIP_TO,
}
HEADER_MEMBERS = (model.CUSTOMERS, model.EMPLOYEES, model.SHIPPERS, model.GEOGRAPHY)

# Larger snapshots are stored in more buckets, so that a task holds about as many lines as with smaller ones.
LINES_PER_BUCKET = 1_500_000

# The position before every captured change: the order snapshot's log position.
SNAPSHOT_LSN = "00000000000000000000"


class SalesWarehouse:
    """The star schema of one source system, stored as versioned Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, sources: Sources, root: str, order_snapshot_day: dt.date):
        self.spark = spark
        self.sources = sources
        self.store = TableStore(spark, root, model.TABLES)
        self.order_snapshot_day = order_snapshot_day
        self.last_load = self.store.last_committed()

    # -- reading ----------------------------------------------------------------------

    def visible(self, spec: DimensionSpec, before: int | None = None) -> DataFrame:
        """Visible row of every surrogate key (current or expired)."""
        return self.store.latest(spec.name, spec.schema, [spec.key], before)

    def current(self, spec: DimensionSpec, before: int | None = None) -> DataFrame:
        rows = self.visible(spec, before)
        return rows.filter(F.col("is_current") == 1) if spec.has_history else rows

    def fact(self, before: int | None = None, among: DataFrame | None = None) -> DataFrame:
        return self.store.latest(model.FACT, model.FACT_SCHEMA, model.FACT_KEY, before, among)

    def bridge(self, before: int | None = None) -> DataFrame:
        return self.store.latest(model.BRIDGE, model.BRIDGE_SCHEMA, ["employee_key", "territory_key"], before)

    def begin_load(self) -> int:
        """The number of a new load. A failed load leaves nothing behind that the next one would see."""
        self.last_load = self.store.begin()
        return self.last_load

    def finish_load(self, version: int) -> None:
        self.store.commit(version)

    def _write(self, spec_or_name, delta: DataFrame, version: int) -> None:
        name = spec_or_name.name if isinstance(spec_or_name, DimensionSpec) else spec_or_name
        self.store.write(name, delta, version)

    # -- daily dimension load -----------------------------------------------------------

    def load_day(self, day: dt.date, tables: tuple[str, ...] | None = None) -> int:
        """Load one day's extracts into every dimension and the bridge, in dependency order."""
        v = self.begin_load()
        steps = [
            ("geography", self._load_geography),
            ("suppliers", self._load_suppliers),
            ("customers", self._load_customers),
            ("products", self._load_products),
            ("employees", self._load_employees),
            ("territories", self._load_territories),
            ("shippers", self._load_shippers),
            ("bridge", self._load_bridge),
        ]
        for name, step in steps:
            if tables is None or name in tables:
                step(day, v)
        self.finish_load(v)
        return v

    def _geo_key(self, df: DataFrame, mapping: dict[str, str], v: int) -> DataFrame:
        geo = self.current(model.GEOGRAPHY, v + 1)
        return with_member_key(df, geo, mapping, "geography_key")

    def geography_tuples(self, day: dt.date) -> DataFrame:
        """Distinct address tuples of the day's extracts (and the order snapshot on its day), city not NULL."""
        cols = ["country", "region", "city", "postal_code"]
        parts = [
            extract_of_day(self.sources.customers, day).select(*cols),
            extract_of_day(self.sources.suppliers, day).select(*cols),
            extract_of_day(self.sources.employees, day).select(*cols),
        ]
        if day == self.order_snapshot_day:
            parts.append(self.sources.orders.select(*[F.col(s).alias(t) for s, t in GEO_FROM_SHIP_TO.items()]))
        tuples = parts[0]
        for p in parts[1:]:
            tuples = tuples.unionByName(p)
        return tuples.filter(F.col("city").isNotNull()).distinct()

    def _load_geography(self, day: dt.date, v: int) -> None:
        spec = model.GEOGRAPHY
        visible = self.visible(spec, v)
        self._write(spec, insert_only_merge(spec, self.geography_tuples(day), visible, day), v)

    @staticmethod
    def _members(spec: DimensionSpec, extracts: DataFrame, day: dt.date) -> DataFrame:
        """One day's extract of a dimension's members; two different rows for one id fail the load.

        The whole rows are compared, not only the columns that the dimension keeps.
        """
        return reject_duplicate_keys(extract_of_day(extracts, day), list(spec.business_key), spec.name)

    def _load_suppliers(self, day: dt.date, v: int) -> None:
        spec = model.SUPPLIERS
        src = self._geo_key(self._members(spec, self.sources.suppliers, day), GEO_FROM_ADDRESS, v)
        self._write(spec, scd2_merge(spec, src.select(*spec.business_key, *spec.tracked), self.visible(spec, v), day), v)

    def _load_customers(self, day: dt.date, v: int) -> None:
        spec = model.CUSTOMERS
        src = self._geo_key(self._members(spec, self.sources.customers, day), GEO_FROM_ADDRESS, v)
        self._write(spec, scd2_merge(spec, src.select(*spec.business_key, *spec.tracked), self.visible(spec, v), day), v)

    def _load_products(self, day: dt.date, v: int) -> None:
        spec = model.PRODUCTS
        src = self._members(spec, self.sources.products, day)
        src = with_member_key(src, self.current(model.SUPPLIERS, v + 1), {"supplier_id": "supplier_id"}, "supplier_key")
        categories = self.sources.categories.select("category_id", "category_name")
        src = src.join(categories, "category_id", "left").withColumn(
            "discontinued", F.col("discontinued").cast("int")
        )
        self._write(spec, scd2_merge(spec, src.select(*spec.business_key, *spec.tracked), self.visible(spec, v), day), v)

    def _load_employees(self, day: dt.date, v: int) -> None:
        """Pass 1: Type 2 on the tracked attributes. Pass 2: every current row points at its
        manager's current key, rewritten under the same key without new history. Both
        passes leave one delta row per key."""
        spec = model.EMPLOYEES
        extract = self._members(spec, self.sources.employees, day)
        src = self._geo_key(extract, GEO_FROM_ADDRESS, v).select(*spec.business_key, *spec.tracked)
        before = self.visible(spec, v)
        delta1 = scd2_merge(spec, src, before, day).cache()

        merged = before.withColumn("_from_delta", F.lit(0)).unionByName(delta1.withColumn("_from_delta", F.lit(1)))
        newest = Window.partitionBy(spec.key).orderBy(F.col("_from_delta").desc())
        after1 = merged.withColumn("_r", F.row_number().over(newest)).filter("_r = 1").drop("_r")
        current1 = after1.filter(F.col("is_current") == 1)

        reports = latest_extract(
            self.sources.employees.select("employee_id", "extracted_on", "reports_to"), ["employee_id"], day
        ).select("employee_id", "reports_to")
        managers = current1.select(F.col("employee_id").alias("_mgr_id"), F.col("employee_key").alias("_mgr_key"))
        resolved = current1.join(reports, "employee_id", "left").join(
            managers, F.col("reports_to") == F.col("_mgr_id"), "left"
        )
        moved = ~F.col("manager_key").eqNullSafe(F.col("_mgr_key"))
        current_rows = (
            resolved.filter((F.col("_from_delta") == 1) | moved)
            .withColumn("manager_key", F.col("_mgr_key"))
        )
        expired_rows = after1.filter((F.col("_from_delta") == 1) & (F.col("is_current") == 0))
        delta = spec.conform(expired_rows).unionByName(spec.conform(current_rows))
        self._write(spec, delta, v)
        delta1.unpersist()

    def _load_territories(self, day: dt.date, v: int) -> None:
        spec = model.TERRITORIES
        src = (
            self.sources.territories.filter(F.col("region_id").between(1, 4))
            .select(
                "territory_id",
                region_description("region_id").alias("region_description"),
                F.rtrim("territory_description").alias("territory_description"),
            )
        )
        src = reject_duplicate_keys(src, list(spec.business_key), spec.name)
        self._write(spec, scd2_merge(spec, src, self.visible(spec, v), day), v)

    def _load_shippers(self, day: dt.date, v: int) -> None:
        spec = model.SHIPPERS
        src = reject_duplicate_keys(self.sources.shippers.select("shipper_id", "company_name", "phone"), ["shipper_id"], spec.name)
        self._write(spec, scd1_merge(spec, src, self.visible(spec, v)), v)

    def resolved_pairs(self, day: dt.date, v: int) -> DataFrame:
        """The day's employee-territory pairs resolved to current keys; unresolved pairs drop out."""
        pairs = extract_of_day(self.sources.employee_territories, day).select("employee_id", "territory_id")
        emp = self.current(model.EMPLOYEES, v + 1).select("employee_id", "employee_key")
        ter = self.current(model.TERRITORIES, v + 1).select("territory_id", "territory_key")
        return pairs.join(emp, "employee_id").join(ter, "territory_id").select("employee_key", "territory_key").distinct()

    def _load_bridge(self, day: dt.date, v: int) -> None:
        """Resolved pairs become active; active pairs no longer resolved become tombstones."""
        resolved = self.resolved_pairs(day, v)
        state = self.bridge(v)
        keys = ["employee_key", "territory_key"]
        activate = resolved.join(state.filter(F.col("is_deleted") == 0).select(*keys), keys, "left_anti")
        tombstone = state.filter(F.col("is_deleted") == 0).select(*keys).join(resolved, keys, "left_anti")
        delta = activate.withColumn("is_deleted", F.lit(0)).unionByName(tombstone.withColumn("is_deleted", F.lit(1)))
        self._write(model.BRIDGE, delta, v)

    # -- facts ------------------------------------------------------------------------

    def add_placeholders(self, rows: DataFrame, specs: tuple[DimensionSpec, ...], day: dt.date, v: int) -> None:
        """Write placeholders (load ``v``) for the ids that ``rows`` name and no current member of ``specs`` holds.

        The ids of all dimensions are gathered in one pass over ``rows``, and one more finds the dimensions that lack any.
        They are checkpointed, since Spark would gather persisted ones again for each dimension but the first.
        """
        checkpoint_root(self.spark)
        columns = [c for spec in specs for c in MEMBER_IDS[spec.name]]
        sets = [list(MEMBER_IDS[spec.name]) for spec in specs]
        named = rows.groupingSets(sets, *columns).agg(F.grouping_id().alias("_set")).checkpoint()
        missing = {}
        for spec, ids in zip(specs, sets):
            which = int("".join("0" if c in ids else "1" for c in columns), 2)
            own = named.where(F.col("_set") == which).select(*[F.col(c).alias(t) for c, t in MEMBER_IDS[spec.name].items()])
            missing[spec.name] = missing_members(spec, own, self.visible(spec, v))
        lacking = reduce(DataFrame.unionAll, [ids.select(F.lit(name).alias("name")) for name, ids in missing.items()])
        found = {r[0] for r in lacking.distinct().collect()}
        for spec in specs:
            if spec.name in found:
                self._write(spec, infer_members(spec, missing[spec.name], self.visible(spec, v), day), v)

    def lookup_keys(self, rows: DataFrame, specs: tuple[DimensionSpec, ...], v: int) -> DataFrame:
        """Add the keys of the current members of ``specs`` (including load ``v``) that ``rows`` name; NULL ids give 0.

        An order names its members once, so they are looked up before it meets its lines: with many
        members each lookup shuffles the rows that it is for.
        """
        for spec in specs:
            without_id = None if spec is model.GEOGRAPHY else 0
            rows = with_member_key(rows, self.current(spec, v + 1), MEMBER_IDS[spec.name], spec.key, without_id)
        return rows

    @staticmethod
    def fact_rows(keyed: DataFrame, inserted_at, is_deleted=None) -> DataFrame:
        """Project keyed lines onto the fact's columns."""
        cols = {
            "order_id": F.col("order_id"),
            "product_id": F.col("product_id"),
            "product_key": F.col("product_key"),
            "customer_key": F.col("customer_key"),
            "employee_key": F.col("employee_key"),
            "shipper_key": F.col("shipper_key"),
            "geography_key": F.col("geography_key"),
            "ship_name": F.col("ship_name"),
            "order_date_key": date_key("order_date"),
            "required_date_key": date_key("required_date"),
            "shipped_date_key": date_key("shipped_date"),
            "unit_price": F.col("unit_price"),
            "quantity": F.col("quantity"),
            "discount": F.col("discount"),
            "freight": F.col("freight"),
            "is_deleted": F.lit(0) if is_deleted is None else is_deleted,
            "inserted_at": inserted_at if not isinstance(inserted_at, (dt.datetime, dt.date)) else F.lit(inserted_at),
        }
        return keyed.select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in model.FACT_SCHEMA.fields])

    def snapshot_orders(self) -> DataFrame:
        return self.sources.orders.select(*ORDER_COLUMNS)

    def snapshot_details(self) -> DataFrame:
        """Snapshot lines without their headers, exact repeats once."""
        return self.sources.order_details.select(
            "order_id", "product_id", "unit_price", "quantity", round_discount("discount").alias("discount")
        )

    def snapshot_lines(self) -> DataFrame:
        """Snapshot lines (exact repeats once) joined to their headers; no header, no line."""
        return self.snapshot_details().join(self.snapshot_orders(), "order_id", "inner")

    def load_initial_fact(self, load_time: dt.datetime, snapshot_lsn: str = SNAPSHOT_LSN) -> int:
        """Load the fact from the order snapshot; placeholders first, the cursor last."""
        v = self.begin_load()
        # A repeated line names the same members, so the lines need not be told apart here.
        named = self.sources.table("src_order_details").select("order_id", "product_id")
        self.store.buckets = max(self.store.buckets, named.count() // LINES_PER_BUCKET)
        ordered, sold = self.snapshot_orders().join(named, "order_id", "left_semi"), named.join(self.snapshot_orders(), "order_id", "left_semi")
        run_together(
            self.spark,
            lambda: self.add_placeholders(ordered, HEADER_MEMBERS, self.order_snapshot_day, v),
            lambda: self.add_placeholders(sold, (model.PRODUCTS,), self.order_snapshot_day, v),
        )
        orders = self.lookup_keys(self.snapshot_orders(), HEADER_MEMBERS, v)
        lines = self.lookup_keys(self.snapshot_details(), (model.PRODUCTS,), v).join(orders, "order_id")
        self._write(model.FACT, self.fact_rows(lines, load_time), v)
        self.seed_cursor("batch", snapshot_lsn, load_time, v)
        self.finish_load(v)
        return v

    def seed_cursor(self, reader: str, lsn: str, at: dt.datetime, v: int) -> None:
        row = self.spark.createDataFrame([(reader, lsn, at)], model.CURSOR_SCHEMA)
        self._write(model.CURSOR, row, v)

    def cursor(self, reader: str) -> str | None:
        rows = self.store.latest(model.CURSOR, model.CURSOR_SCHEMA, ["reader"]).filter(
            F.col("reader") == reader
        )
        first = rows.select("last_lsn").first()
        return first[0] if first else None

    # -- views ------------------------------------------------------------------------

    def lines_with_members(self, fact: DataFrame | None = None) -> DataFrame:
        """Live fact lines joined to the members their keys point at, current or not, and the calendar.

        Lines of an order mostly share all members but the product, so those are looked up once for each
        combination that an order has, not for each line.
        """
        fact = self.fact() if fact is None else fact
        live = fact.filter(F.col("is_deleted") == 0)
        shared = ["order_id", "customer_key", "employee_key", "shipper_key", "geography_key", "order_date_key"]
        prod = self.visible(model.PRODUCTS).select("product_key", "product_name", "category_name")
        cust = self.visible(model.CUSTOMERS).select(
            "customer_key", F.col("customer_id").alias("customer_id"), F.col("company_name").alias("customer_name")
        )
        emp = self.visible(model.EMPLOYEES).select(
            "employee_key", "employee_id", F.concat_ws(" ", "first_name", "last_name").alias("employee_name")
        )
        ship = self.visible(model.SHIPPERS).select("shipper_key", "shipper_id", F.col("company_name").alias("shipper_name"))
        geo = self.visible(model.GEOGRAPHY).select(
            "geography_key",
            F.col("country").alias("ship_country"),
            F.col("city").alias("ship_city"),
            F.col("region").alias("ship_region"),
        )
        cal = F.broadcast(
            dim_date(self.spark).select(
                F.col("date_key").alias("order_date_key"),
                F.col("full_date").alias("order_date"),
                F.col("year").alias("order_year"),
                F.col("quarter").alias("order_quarter"),
                F.col("month_name").alias("order_month_name"),
            )
        )
        orders = (
            live.select(*shared)
            .distinct()
            .join(cust, "customer_key", "left")
            .join(emp, "employee_key", "left")
            .join(ship, "shipper_key", "left")
            .join(geo, "geography_key", "left")
            .join(cal, "order_date_key", "left")
        ).withColumnsRenamed({c: f"_{c}" for c in shared})
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in shared])
        return live.join(prod, "product_key", "left").join(orders, same).drop(*[f"_{c}" for c in shared])

    def star_flatten(self, fact: DataFrame | None = None) -> DataFrame:
        """The flat view of live order lines."""
        return self.lines_with_members(fact).select(
            "order_id",
            "order_date_key",
            "order_date",
            "order_year",
            "order_quarter",
            "order_month_name",
            "product_id",
            "product_name",
            "category_name",
            "customer_id",
            "customer_name",
            "employee_id",
            "employee_name",
            "shipper_id",
            "shipper_name",
            "ship_name",
            "ship_country",
            "ship_city",
            "ship_region",
            "unit_price",
            "quantity",
            "discount",
            "freight",
            line_total("unit_price", "quantity", "discount").cast("double").alias("line_total"),
            "inserted_at",
        )

    def bridge_view(self) -> DataFrame:
        """The bridge's latest state with the business ids its keys resolve to."""
        emp = self.visible(model.EMPLOYEES).select("employee_key", "employee_id")
        ter = self.visible(model.TERRITORIES).select("territory_key", "territory_id")
        return self.bridge().join(emp, "employee_key", "left").join(ter, "territory_key", "left").select(
            "employee_key", "territory_key", "employee_id", "territory_id", "is_deleted"
        )


def order_totals(lines: DataFrame, *members: str) -> DataFrame:
    """Revenue and number of lines of each order, by the ``members`` that they name.

    Lines of an order mostly name the same ones. Otherwise only one of its rows carries its freight and counts as an order.
    """
    totals = lines.groupBy("order_id", *members).agg(
        F.sum(line_total("unit_price", "quantity", "discount")).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.max("freight").alias("freight"),
    )
    first = F.row_number().over(Window.partitionBy("order_id").orderBy(F.desc_nulls_last("freight"), *members)) == 1
    return totals.withColumn("_first", first).select(
        "order_id", *members, "revenue", "lines", F.when(F.col("_first"), F.coalesce("freight", F.lit(0))).alias("freight"),
        F.when(F.col("_first"), 1).otherwise(0).alias("orders"))


def control_totals(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, freight once per order, orders, lines and distinct products, customers, employees.

    ``orders`` holds ``order_totals`` with customer_id and employee_id, ``products`` the product_id of every line.
    """
    order_measures = orders.agg(
        F.sum("revenue").cast("double").alias("revenue"),
        F.sum("freight").cast("double").alias("freight"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("double").alias("orders"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("double").alias("lines"),
        F.count_distinct("customer_id").cast("double").alias("customers"),
        F.count_distinct("employee_id").cast("double").alias("employees"),
    )
    sold = products.agg(F.count_distinct("product_id").cast("double").alias("products"))
    measures = ["revenue", "freight", "orders", "lines", "products", "customers", "employees"]
    both = order_measures.unionByName(sold, allowMissingColumns=True).agg(*[F.max(m).alias(m) for m in measures])
    stacked = F.stack(F.lit(len(measures)), *[x for m in measures for x in (F.lit(m), F.col(m))])
    return both.select(stacked.alias("measure", "value"))
