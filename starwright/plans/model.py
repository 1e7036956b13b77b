"""Table definitions of the sales star schema (snake_case, long business keys)."""

from __future__ import annotations

from pyspark.sql import types as T

from starwright.operators.scd import DimensionSpec
from starwright.sources.store import StoredTable

_TYPES = {
    "long": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "binary": T.BinaryType(),
    "money": T.DecimalType(19, 4),
    "discount": T.DecimalType(5, 4),
    "double": T.DoubleType(),
    "amount": T.DecimalType(38, 8),
}


def schema(spec: str) -> T.StructType:
    """Build a schema from ``"name type, name type = default, ..."`` using the aliases above; a default is an SQL expression."""
    fields = []
    for part in spec.split(","):
        column, _, default = part.partition("=")
        name, kind = column.split()
        fields.append(T.StructField(name, _TYPES[kind], True, {"default": default.strip()} if default else None))
    return T.StructType(fields)


_HISTORY = "is_current int = 1, start_date date = DATE'1970-01-01', end_date date = DATE'2099-12-31'"

GEOGRAPHY = DimensionSpec(
    name="dim_geography",
    key="geography_key",
    business_key=("country", "region", "city", "postal_code"),
    tracked=(),
    schema=schema(f"geography_key long, city string, region string, country string, postal_code string, {_HISTORY}, is_inferred int"),
    scd_type=0,
    nullable=frozenset({"region", "postal_code", "city", "country"}),
)

SUPPLIERS = DimensionSpec(
    name="dim_suppliers",
    key="supplier_key",
    business_key=("supplier_id",),
    tracked=("company_name", "contact_name", "contact_title", "address", "phone", "geography_key"),
    schema=schema(
        "supplier_key long, supplier_id long, company_name string, contact_name string, contact_title string, "
        f"address string, phone string, geography_key long, {_HISTORY}"
    ),
    nullable=frozenset({"contact_name", "contact_title", "address", "phone"}),
)

CUSTOMERS = DimensionSpec(
    name="dim_customer",
    key="customer_key",
    business_key=("customer_id",),
    tracked=("company_name", "contact_name", "contact_title", "phone", "geography_key"),
    schema=schema(
        "customer_key long, customer_id string, company_name string, contact_name string, contact_title string, "
        f"phone string, geography_key long, {_HISTORY}, is_inferred int"
    ),
    nullable=frozenset({"contact_name", "contact_title", "phone"}),
)

PRODUCTS = DimensionSpec(
    name="dim_products",
    key="product_key",
    business_key=("product_id",),
    tracked=(
        "product_name",
        "supplier_key",
        "category_id",
        "category_name",
        "quantity_per_unit",
        "unit_price",
        "discontinued",
    ),
    schema=schema(
        "product_key long, product_id long, product_name string, supplier_key long, category_id long, "
        f"category_name string, quantity_per_unit string, unit_price money, discontinued int, {_HISTORY}, is_inferred int"
    ),
    nullable=frozenset({"category_id", "category_name", "quantity_per_unit"}),
)

EMPLOYEES = DimensionSpec(
    name="dim_employees",
    key="employee_key",
    business_key=("employee_id",),
    tracked=("last_name", "first_name", "title", "title_of_courtesy", "birth_date", "hire_date", "geography_key"),
    schema=schema(
        "employee_key long, employee_id long, last_name string, first_name string, title string, "
        "title_of_courtesy string, birth_date date, hire_date date, geography_key long, manager_key long, "
        f"{_HISTORY}, is_inferred int, photo_object_key string, photo_url string"
    ),
    nullable=frozenset(
        {"title", "title_of_courtesy", "birth_date", "hire_date", "manager_key", "photo_object_key", "photo_url"}
    ),
)

TERRITORIES = DimensionSpec(
    name="dim_territories",
    key="territory_key",
    business_key=("territory_id",),
    tracked=("region_description", "territory_description"),
    schema=schema(
        f"territory_key long, territory_id string, region_description string, territory_description string, {_HISTORY}"
    ),
    nullable=frozenset({"region_description"}),
)

SHIPPERS = DimensionSpec(
    name="dim_shippers",
    key="shipper_key",
    business_key=("shipper_id",),
    tracked=("company_name", "phone"),
    schema=schema("shipper_key long, shipper_id long, company_name string, phone string, is_inferred int"),
    scd_type=1,
    nullable=frozenset({"phone"}),
)

DIMENSIONS = (GEOGRAPHY, SUPPLIERS, CUSTOMERS, PRODUCTS, EMPLOYEES, TERRITORIES, SHIPPERS)

BRIDGE = "fact_employee_territories"
BRIDGE_SCHEMA = schema("employee_key long, territory_key long, is_deleted int")

FACT = "fact_orders"
FACT_KEY = ["order_id", "product_id"]
FACT_SCHEMA = schema(
    "order_id long, product_id long, product_key long, customer_key long, employee_key long, shipper_key long, "
    "geography_key long, ship_name string, order_date_key int, required_date_key int, shipped_date_key int, "
    "unit_price money, quantity int, discount discount, freight money, is_deleted int, inserted_at timestamp"
)

CURSOR = "cdc_cursor"
CURSOR_SCHEMA = schema("reader string, last_lsn string, advanced_at timestamp")

# The latest state of the source's order headers and lines, tombstones included, from which changed fact lines are worked out.
HEADERS = "cdc_order_headers"
LINES = "cdc_order_lines"
HEADER_SCHEMA = schema(
    "order_id long, customer_id string, employee_id long, order_date date, required_date date, "
    "shipped_date date, ship_via long, freight money, ship_name string, ship_address string, ship_city string, "
    "ship_region string, ship_postal_code string, ship_country string, "
    "lsn string, seq string, h_deleted int, h_arrived_at timestamp"
)
LINE_SCHEMA = schema(
    "order_id long, product_id long, unit_price money, quantity int, discount discount, "
    "lsn string, seq string, l_deleted int, l_arrived_at timestamp"
)

WINDOW_REPORTS = "window_reports"
WINDOW_REPORT_SCHEMA = schema("window_no int, to_lsn string, upserted long, deleted long")

REJECTS = "load_rejects"
REJECT_SCHEMA = schema("source string, order_id long, product_id long, lsn string, seq string, operation int, reason string")

FLAT_LINES = "flat_lines"
FLAT_SCHEMA = schema(
    "order_id long, product_id long, product_name string, category_name string, customer_id string, customer_name string, "
    "employee_id long, employee_name string, shipper_id long, shipper_name string, order_date date, shipped_date date, "
    "ship_country string, ship_region string, ship_city string, "
    "unit_price money, quantity int, discount discount, freight money, line_total double"
)

MONTHLY_SALES = "monthly_sales"
MONTHLY_SALES_SCHEMA = schema("month date, orders long, quantity long, revenue amount, freight amount")

# Every stored table. Facts and the order state are bucketed by order, since changes come by order.
TABLES = {spec.name: StoredTable(spec.schema, (spec.key,)) for spec in DIMENSIONS} | {
    BRIDGE: StoredTable(BRIDGE_SCHEMA, ("employee_key", "territory_key")),
    FACT: StoredTable(FACT_SCHEMA, tuple(FACT_KEY), "order_id"),
    HEADERS: StoredTable(HEADER_SCHEMA, ("order_id",), "order_id"),
    LINES: StoredTable(LINE_SCHEMA, ("order_id", "product_id"), "order_id"),
    CURSOR: StoredTable(CURSOR_SCHEMA, ("reader",)),
    WINDOW_REPORTS: StoredTable(WINDOW_REPORT_SCHEMA, ("window_no",)),
    REJECTS: StoredTable(REJECT_SCHEMA, tuple(REJECT_SCHEMA.names)),
    FLAT_LINES: StoredTable(FLAT_SCHEMA),
    MONTHLY_SALES: StoredTable(MONTHLY_SALES_SCHEMA, ("month",)),
}

CALENDAR_SCHEMA = schema(
    "date_key int, full_date date, day int, month int, month_name string, quarter int, year int, "
    "day_of_week int, day_name string, is_weekend int"
)
