"""Generic operators on small hand-made rows, including odd ones (NULLs, repeats, hot keys)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starwright.functions.columns import country_iso3, date_key, fmt_int, line_total, lsn_to_version, region_description
from starwright.operators import keys as keymod
from starwright.operators.cdc import decoded_changes, latest_per_key, range_scan
from starwright.operators.scd import change_detect, infer_members, insert_only_merge, scd1_merge, scd2_merge
from starwright.plans import model

DAY1, DAY2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def test_keys_do_not_depend_on_partitioning(spark):
    ids = [f"C{i:05d}" for i in range(3000)] + ["", "Z", "a", "é"]
    want = {v: i + 1 for i, v in enumerate(sorted(ids))}
    for parts in (1, 7):
        df = spark.createDataFrame([(v,) for v in ids], "customer_id string").repartition(parts)
        got = {r.customer_id: r.customer_key for r in keymod.assign_surrogate_keys(df, ["customer_id"], "customer_key", 0).collect()}
        assert got == want


def test_keys_continue_after_existing_maximum(spark):
    existing = spark.createDataFrame([(41,), (7,)], "k long")
    rows = spark.createDataFrame([("b",), ("a",)], "id string")
    got = sorted(tuple(r) for r in keymod.assign_surrogate_keys(rows, ["id"], "k", existing=existing).collect())
    assert got == [("a", 42), ("b", 43)]


def _customers(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, company_name string, contact_name string, contact_title string, phone string, geography_key long")


def test_type2_new_changed_unchanged_vanished(spark):
    spec = model.CUSTOMERS
    empty = spark.createDataFrame([], spec.schema)
    first = _customers(spark, [("A", "a", None, None, None, 1), ("B", "b", None, None, None, 1), ("C", "c", None, None, None, 1)])
    d1 = scd2_merge(spec, first, empty, DAY1).collect()
    assert sorted((r.customer_id, r.customer_key) for r in d1) == [("A", 1), ("B", 2), ("C", 3)]
    state = spark.createDataFrame(d1, spec.schema)
    # A unchanged, B changed (NULL to a value), C vanished, D new.
    second = _customers(spark, [("A", "a", None, None, None, 1), ("B", "b", "x", None, None, 1), ("D", "d", None, None, None, 2)])
    d2 = sorted(scd2_merge(spec, second, state, DAY2).collect(), key=lambda r: r.customer_key)
    assert [(r.customer_id, r.customer_key, r.is_current, r.start_date, r.end_date) for r in d2] == [
        ("B", 2, 0, DAY1, DAY2),
        ("B", 4, 1, DAY2, dt.date(2099, 12, 31)),
        ("D", 5, 1, DAY2, dt.date(2099, 12, 31)),
    ]


def test_null_never_equals_the_text_null(spark):
    spec = model.CUSTOMERS
    empty = spark.createDataFrame([], spec.schema)
    state = spark.createDataFrame(scd2_merge(spec, _customers(spark, [("A", "a", None, None, None, 1)]), empty, DAY1).collect(), spec.schema)
    changed = scd2_merge(spec, _customers(spark, [("A", "a", "NULL", None, None, 1)]), state, DAY2).collect()
    assert len(changed) == 2


def test_type1_overwrites_under_the_same_key(spark):
    spec = model.SHIPPERS
    empty = spark.createDataFrame([], spec.schema)
    src = spark.createDataFrame([(1, "S", "111"), (2, "S", None)], "shipper_id long, company_name string, phone string")
    state = spark.createDataFrame(scd1_merge(spec, src, empty).collect(), spec.schema)
    assert state.count() == 2
    src2 = spark.createDataFrame([(1, "S", "222"), (2, "S", None)], "shipper_id long, company_name string, phone string")
    delta = scd1_merge(spec, src2, state).collect()
    assert [(r.shipper_key, r.phone) for r in delta] == [(1, "222")]


def test_geography_null_equals_null_and_members_never_change(spark):
    spec = model.GEOGRAPHY
    empty = spark.createDataFrame([], spec.schema)
    tuples = spark.createDataFrame([("X", None, "c", None), ("X", None, "c", None)], "country string, region string, city string, postal_code string")
    d1 = insert_only_merge(spec, tuples, empty, DAY1).collect()
    assert len(d1) == 1
    state = spark.createDataFrame(d1, spec.schema)
    assert insert_only_merge(spec, tuples, state, DAY2).count() == 0


def test_placeholders_once_and_healed_by_the_real_record(spark):
    spec = model.PRODUCTS
    empty = spark.createDataFrame([], spec.schema)
    ids = spark.createDataFrame([(7,), (7,), (None,)], "product_id long")
    made = infer_members(spec, ids, empty, DAY1).collect()
    assert [(r.product_id, r.product_name, r.is_inferred, r.supplier_key) for r in made] == [(7, "Unknown", 1, 0)]
    state = spark.createDataFrame(made, spec.schema)
    assert infer_members(spec, ids, state, DAY1).count() == 0
    real = spark.createDataFrame(
        [(7, "Tea", 3, None, None, None, Decimal("1.0000"), 0)],
        "product_id long, product_name string, supplier_key long, category_id long, category_name string, quantity_per_unit string, unit_price decimal(19,4), discontinued int",
    )
    healed = sorted(scd2_merge(spec, real, state, DAY2).collect(), key=lambda r: r.product_key)
    assert [(r.product_key, r.is_current, r.is_inferred, r.product_name) for r in healed] == [(1, 0, 1, "Unknown"), (2, 1, 0, "Tea")]


def test_change_detect_statuses(spark):
    old = spark.createDataFrame([("A", "x"), ("B", "y"), ("C", None)], "id string, v string")
    new = spark.createDataFrame([("A", "x"), ("B", "Y"), ("D", "z"), ("C", None)], "id string, v string")
    got = {r.id: r.status for r in change_detect(old, new, ["id"], ["v"]).collect()}
    assert got == {"A": "unchanged", "B": "changed", "C": "unchanged", "D": "new"}
    got = {r.id: r.status for r in change_detect(new, old, ["id"], ["v"]).collect()}
    assert got["D"] == "missing"


def test_netting_keeps_the_highest_position_even_for_a_hot_key(spark):
    rows = [("k", f"{i:020x}", f"{j:020x}", i * 10 + j) for i in range(50) for j in range(3)] + [("other", "00", "00", -1)]
    df = spark.createDataFrame(rows, "key string, lsn string, seq string, value int")
    got = {r.key: r.value for r in latest_per_key(df, ["key"], ["lsn", "seq"]).collect()}
    assert got == {"k": 492, "other": -1}


def test_range_scan_compares_bytes_unsigned(spark):
    rows = [(bytes([b, 0]), 2) for b in (0x00, 0x7F, 0x80, 0xFF)]
    df = spark.createDataFrame(rows, "start_lsn binary, operation int")
    got = sorted(r.start_lsn[0] for r in range_scan(df, bytes([0x7F, 0]), bytes([0xFF, 0])).collect())
    assert got == [0x7F, 0x80, 0xFF]


def test_decoding_drops_before_images(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,), (9,)], "operation int")
    assert [r.op for r in decoded_changes(df).orderBy("operation").collect()] == ["D", "I", "U", "U"]


def test_scalar_functions(spark):
    row = spark.createDataFrame(
        [(dt.date(2024, 3, 5), Decimal("14.0000"), 12, Decimal("0.0500"), 51317, -123, 3, "UK", "Narnia")],
        "d date, p decimal(19,4), q int, disc decimal(5,4), a int, b int, r int, c1 string, c2 string",
    ).select(
        date_key("d").alias("k"),
        line_total("p", "q", "disc").alias("lt"),
        fmt_int("a").alias("fa"),
        fmt_int("b").alias("fb"),
        region_description("r").alias("region"),
        country_iso3("c1").alias("i1"),
        country_iso3("c2").alias("i2"),
        lsn_to_version(F.lit("0000002d000000000001")).alias("ver"),
    ).first()
    assert row.k == 20240305
    assert row.lt == Decimal("159.6")
    assert (row.fa, row.fb) == ("51,317", "-123")
    assert row.region == "Northern"
    assert (row.i1, row.i2) == ("GBR", "unknown")
    assert row.ver == Decimal(45 * 2**32)


def test_freight_counts_once_per_order(spark):
    from starwright.plans import kpis

    # An order of three lines, made up for the test.
    orders = spark.createDataFrame(
        [(7, dt.date(2022, 2, 3), None, None, Decimal("12.5000"))],
        "order_id long, order_date date, shipped_date date, ship_via long, freight decimal(19,4)",
    )
    assert kpis.total_freight(orders).first().total_freight == pytest.approx(12.5)
    lines = spark.createDataFrame(
        [(7, dt.date(2022, 2, 3), Decimal(p), q, Decimal("0.0000")) for p, q in (("3.00", 4), ("2.50", 6), ("8.00", 1))],
        "order_id long, order_date date, unit_price decimal(19,4), quantity int, discount decimal(5,4)",
    )
    assert kpis.revenue_by_month(lines).first().revenue == pytest.approx(35.0)


def test_last_value_reduce(spark):
    from starwright.plans.kpis import last_value

    series = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 1.0), (dt.date(2024, 2, 1), 5.0), (dt.date(2024, 3, 1), None)], "month date, v double"
    )
    assert last_value(series, "v", "month").first()[0] == 5.0
