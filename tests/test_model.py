"""The sales model end to end: flat view, bridge, healing, assets and publishing."""

import datetime as dt
import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starwright import jobs
from starwright.plans import model
from starwright.plans.sales import sales_lines

from tests import brute_force
from tests.conftest import data_root, rows_equal

FLAT = ["order_id", "product_id", "product_name", "category_name", "customer_id", "customer_name", "employee_id",
        "employee_name", "shipper_name", "ship_country", "ship_city", "ship_region", "order_date", "quantity", "line_total"]


def test_flat_view_equals_the_as_of_sales_lines(spark, odd):
    wh = jobs.build_initial_fact(spark, odd, "flat-check")
    flat = wh.star_flatten()
    lines = sales_lines(wh.sources, jobs.SNAPSHOT_DAY, dims=("customer", "employee", "product", "shipper")).withColumn(
        "line_total", (F.col("unit_price") * F.col("quantity") * (1 - F.col("discount"))).cast("double")
    )
    assert rows_equal([tuple(r) for r in flat.select(*FLAT).collect()], [tuple(r) for r in lines.select(*FLAT).collect()])


def test_bridge_follows_each_day(spark, sf001):
    got = {(r.employee_id, r.territory_id): r.is_deleted for r in jobs.bridge_sync(spark, sf001).collect()}
    territories = {r["territory_id"] for r in brute_force.table(sf001, "src_territories") if r["region_id"] in (1, 2, 3, 4)}
    pairs = brute_force.table(sf001, "src_employee_territories")
    employees = brute_force.table(sf001, "src_employees")
    state = {}
    for day in brute_force.DAYS:
        known = {r["employee_id"] for r in employees if r["extracted_on"] <= day}
        today = {(p["employee_id"], p["territory_id"]) for p in pairs if p["extracted_on"] == day}
        resolved = {p for p in today if p[0] in known and p[1] in territories}
        for p in resolved:
            state[p] = 0
        for p, deleted in list(state.items()):
            if deleted == 0 and p not in resolved:
                state[p] = 1
    live_got = {p for p, d in got.items() if d == 0}
    live_want = {p for p, d in state.items() if d == 0}
    assert live_got == live_want


def test_placeholders_heal_when_the_real_record_arrives(spark, sf001):
    healed = jobs.reconcile_inferred(spark, sf001).collect()
    orders = brute_force.table(sf001, "src_orders")
    details = {d["order_id"] for d in brute_force.table(sf001, "src_order_details")}
    customers = brute_force.table(sf001, "src_customers")
    early = {c["customer_id"].rstrip(" ") for c in customers if c["extracted_on"] <= dt.date(2024, 4, 30)}
    late = {c["customer_id"].rstrip(" ") for c in customers if c["extracted_on"] == dt.date(2024, 5, 8)}
    named = {o["customer_id"] for o in orders if o["order_id"] in details and o["customer_id"] is not None}
    want = {cid.rstrip(" ") for cid in named} - early & late
    assert {r.business_id for r in healed if r.dimension == "customer"} == want
    assert all(r.real_key > r.placeholder_key for r in healed)


def test_payload_extraction_matches_a_byte_scan(spark, odd):
    got = {r.employee_id: (r.kind, r.payload, r.size_bytes) for r in jobs.blob_extract_payload(spark, odd).collect()}
    latest = {}
    for r in sorted(brute_force.table(odd, "src_employees"), key=lambda r: r["extracted_on"]):
        latest[r["employee_id"]] = r["photo"]
    for eid, photo in latest.items():
        kind, payload = "fallback_avatar", None
        if photo is not None and b"BM" in photo:
            tail = photo[photo.index(b"BM"):]
            size = int.from_bytes(tail[2:6], "little") if len(tail) >= 6 else -1
            if 54 <= size <= len(tail):
                kind, payload = "real_photo", tail
        assert got[eid][0] == kind, eid
        assert got[eid][1] == payload, eid


def test_objects_and_catalog_round_trip(spark, sf001, tmp_path):
    from starwright.sources.objects import read_objects

    root = str(tmp_path / "assets")
    catalog = {r.employee_code: r for r in jobs.build_object_catalog(spark, sf001, root).collect()}
    payloads = {r.employee_id: r.payload for r in jobs.blob_extract_payload(spark, sf001).collect() if r.kind == "real_photo"}
    stored = {r.object_key: r.content for r in read_objects(spark, f"{root}/objects").collect()}
    assert set(catalog) == {f"EMP{e}" for e in payloads}
    for eid, payload in payloads.items():
        row = catalog[f"EMP{eid}"]
        assert stored[row.object_key] == payload
        assert row.size_bytes == len(payload)
        assert row.url == f"http://assets.example/employees/EMP{eid}.bmp"


def test_link_assets_then_rerun_writes_nothing(spark, sf001):
    from starwright.plans.assets import link_assets

    wh, v = jobs.build_linked_employees(spark, sf001)
    written = wh.store.history(model.EMPLOYEES.name, model.EMPLOYEES.schema).filter(F.col("version") == v)
    assert written.filter(F.col("is_current") != 1).count() == 0
    catalog = jobs.build_object_catalog(spark, sf001, f"{wh.store.root}/_again")
    again = link_assets(wh.visible(model.EMPLOYEES), catalog)
    assert again.count() == 0


def test_published_messages_carry_every_change(spark, sf001):
    from starwright.streaming.messages import header_images, line_images, parse_messages

    published = jobs.stream_publish_changes(spark, sf001)
    records = published.select(
        "topic", F.lit(0).alias("kafka_partition"), F.lit(0).cast("long").alias("kafka_offset"),
        F.current_timestamp().alias("kafka_ts"), "msg_key",
        F.format_string('{"op":"%s","table":"%s","lsn":"%s","ts":"2024-05-01T00:00:00Z","after":%s}', "op", "table_name", "lsn", "after").alias("msg_value"),
    )
    parsed = parse_messages(records)
    assert parsed.filter(~F.col("valid")).count() == 0
    changes = [c for c in brute_force.table(sf001, "cdc_changes") if c["operation"] != 3]
    lines = sorted((r.order_id, r.product_id, r.quantity) for r in line_images(parsed).collect())
    want = sorted((c["order_id"], c["product_id"], c["quantity"]) for c in changes if c["capture_instance"] == "dbo_Order_Details")
    assert lines == want
    assert header_images(parsed).count() == sum(1 for c in changes if c["capture_instance"] == "dbo_Orders")


def test_supplier_deletes_expire_current_members(spark, sf001):
    got = {r.supplier_id: r for r in jobs.stream_dim_delete(spark, sf001).collect()}
    msgs = pq.read_table(f"{sf001}/change_messages.parquet").to_pylist()
    ends = {}
    for m in msgs:
        try:
            v = json.loads(m["msg_value"])
        except (TypeError, ValueError):
            continue
        if isinstance(v, dict) and v.get("table") == "Suppliers" and v.get("op") == "D" and isinstance(v.get("after"), dict):
            sid = v["after"].get("SupplierID")
            day = dt.date.fromisoformat(v["ts"][:10])
            ends[sid] = min(ends.get(sid, day), day)
    known = {r["supplier_id"] for r in brute_force.table(sf001, "src_suppliers") if r["extracted_on"] <= dt.date(2024, 4, 30)}
    assert set(got) == {s for s in ends if s in known}
    for sid, row in got.items():
        assert row.end_date == ends[sid] and row.is_current == 0
