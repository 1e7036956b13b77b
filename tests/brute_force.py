"""A plain-Python replay of the warehouse rules, used as an independent check on small tables.

It walks the extract days in order and applies the merge rules row by row with
dictionaries; nothing here is shared with the Spark implementation.
"""

from __future__ import annotations

import datetime as dt
import math

import pyarrow.parquet as pq

DAYS = [dt.date(2024, 4, 29), dt.date(2024, 4, 30), dt.date(2024, 5, 8)]
SNAPSHOT = dt.date(2024, 4, 30)
OPEN = dt.date(2099, 12, 31)
GEO = ("country", "region", "city", "postal_code")


def clean(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def table(folder: str, name: str) -> list[dict]:
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    return [{k: clean(v) for k, v in r.items()} for r in rows]


def distinct(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        key = tuple(sorted((k, repr(v)) for k, v in r.items()))
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out


def day_rows(rows: list[dict], day: dt.date, trim_customer: bool = False) -> list[dict]:
    out = []
    for r in rows:
        if r["extracted_on"] == day:
            r = dict(r)
            del r["extracted_on"]
            if trim_customer:
                r["customer_id"] = r["customer_id"].rstrip(" ")
            out.append(r)
    return distinct(out)


def sort_key(values):
    return tuple((v is not None, v) for v in values)


class Dim:
    """Versions keyed by surrogate key; ``current`` maps a business key to its current key."""

    def __init__(self, key: str, bk: tuple[str, ...], tracked: tuple[str, ...], history: bool = True, inferred: bool = True):
        self.key, self.bk, self.tracked, self.history, self.inferred = key, bk, tracked, history, inferred
        self.rows: dict[int, dict] = {}
        self.current: dict[tuple, int] = {}

    def max_key(self) -> int:
        return max(self.rows, default=0)

    def add(self, rows: list[dict], day: dt.date | None, inferred: int = 0):
        for r in sorted(rows, key=lambda r: sort_key([r[c] for c in self.bk])):
            k = self.max_key() + 1
            row = dict(r)
            row[self.key] = k
            if self.history:
                row.update(is_current=1, start_date=day, end_date=OPEN)
            if self.inferred:
                row["is_inferred"] = inferred
            self.rows[k] = row
            self.current[tuple(r[c] for c in self.bk)] = k

    def scd2(self, src: list[dict], day: dt.date):
        inserts = []
        for r in src:
            b = tuple(r[c] for c in self.bk)
            if b not in self.current:
                inserts.append(r)
                continue
            cur = self.rows[self.current[b]]
            if any(cur[t] != r[t] for t in self.tracked) or cur.get("is_inferred") == 1:
                cur["is_current"], cur["end_date"] = 0, day
                del self.current[b]
                carry = {c: cur[c] for c in cur if c not in r and c not in (self.key, "is_current", "start_date", "end_date", "is_inferred")}
                inserts.append({**carry, **r})
        self.add(inserts, day)

    def scd1(self, src: list[dict]):
        inserts = []
        for r in src:
            b = tuple(r[c] for c in self.bk)
            if b not in self.current:
                inserts.append(r)
                continue
            cur = self.rows[self.current[b]]
            if any(cur[t] != r[t] for t in self.tracked) or cur.get("is_inferred") == 1:
                cur.update(r)
                cur["is_inferred"] = 0
        self.add(inserts, None)

    def lookup(self, values: tuple):
        return self.current.get(values)


def build(folder: str, days=DAYS, with_fact: bool = False):
    """Replay the daily loads (and optionally the initial fact load) over a table folder."""
    cust_src = table(folder, "src_customers")
    supp_src = table(folder, "src_suppliers")
    prod_src = table(folder, "src_products")
    emp_src = table(folder, "src_employees")
    orders = table(folder, "src_orders")
    for o in orders:
        o["customer_id"] = o["customer_id"].rstrip(" ") if o["customer_id"] is not None else None
    categories = {r["category_id"]: r["category_name"] for r in table(folder, "src_categories")}

    geo = Dim("geography_key", GEO, ())
    supp = Dim("supplier_key", ("supplier_id",), ("company_name", "contact_name", "contact_title", "address", "phone", "geography_key"), inferred=False)
    cust = Dim("customer_key", ("customer_id",), ("company_name", "contact_name", "contact_title", "phone", "geography_key"))
    prod = Dim("product_key", ("product_id",), ("product_name", "supplier_key", "category_id", "category_name", "quantity_per_unit", "unit_price", "discontinued"))
    emp = Dim("employee_key", ("employee_id",), ("last_name", "first_name", "title", "title_of_courtesy", "birth_date", "hire_date", "geography_key"))

    def geo_key(r, names=GEO):
        return geo.lookup(tuple(r[n] for n in names))

    for day in days:
        c_day = day_rows(cust_src, day, trim_customer=True)
        s_day = day_rows(supp_src, day)
        e_day = day_rows(emp_src, day)
        tuples = {tuple(r[g] for g in GEO) for r in c_day + s_day + e_day}
        if day == SNAPSHOT:
            tuples |= {(o["ship_country"], o["ship_region"], o["ship_city"], o["ship_postal_code"]) for o in orders}
        new = [dict(zip(GEO, t)) for t in tuples if t[2] is not None and t not in geo.current]
        geo.add(new, day)
        supp.scd2([{"supplier_id": r["supplier_id"], **{t: r[t] for t in supp.tracked if t != "geography_key"}, "geography_key": geo_key(r)} for r in s_day], day)
        cust.scd2([{"customer_id": r["customer_id"], **{t: r[t] for t in cust.tracked if t != "geography_key"}, "geography_key": geo_key(r)} for r in c_day], day)
        p_day = day_rows(prod_src, day)
        prod.scd2(
            [
                {
                    "product_id": r["product_id"],
                    "product_name": r["product_name"],
                    "supplier_key": supp.lookup((r["supplier_id"],)),
                    "category_id": r["category_id"],
                    "category_name": categories.get(r["category_id"]),
                    "quantity_per_unit": r["quantity_per_unit"],
                    "unit_price": r["unit_price"],
                    "discontinued": int(r["discontinued"]),
                }
                for r in p_day
            ],
            day,
        )
        emp.scd2([{"employee_id": r["employee_id"], **{t: r[t] for t in emp.tracked if t != "geography_key"}, "geography_key": geo_key(r)} for r in e_day], day)
        latest = {}
        for r in sorted((r for r in emp_src if r["extracted_on"] <= day), key=lambda r: r["extracted_on"]):
            latest[r["employee_id"]] = r["reports_to"]
        for b, k in emp.current.items():
            row = emp.rows[k]
            mgr = latest.get(b[0])
            row["manager_key"] = emp.lookup((mgr,)) if mgr is not None else None
    return {"geography": geo, "suppliers": supp, "customers": cust, "products": prod, "employees": emp}


def rows_of(dim: Dim, columns: list[str]) -> list[tuple]:
    return [tuple(r.get(c) for c in columns) for r in dim.rows.values()]


def replay_changes(folder: str) -> dict[tuple, dict]:
    """Apply the change table row by row in (start_lsn, seqval) order over the order snapshot.

    Returns the business view of the fact: one entry per (order_id, product_id)
    whose line and header both exist, with the latest values and is_deleted.
    """
    from decimal import Decimal

    def disc(x):
        return None if x is None else Decimal(repr(round(float(x), 4))).quantize(Decimal("0.0001"))

    header_cols = ["customer_id", "employee_id", "order_date", "required_date", "shipped_date", "ship_via",
                   "freight", "ship_name", "ship_city", "ship_region", "ship_postal_code", "ship_country"]
    headers = {}
    for o in table(folder, "src_orders"):
        o = dict(o)
        o["customer_id"] = o["customer_id"].rstrip(" ") if o["customer_id"] is not None else None
        headers[o["order_id"]] = {**{c: o[c] for c in header_cols}, "deleted": 0}
    lines = {}
    for d in distinct(table(folder, "src_order_details")):
        lines[(d["order_id"], d["product_id"])] = {
            "unit_price": d["unit_price"], "quantity": d["quantity"], "discount": disc(d["discount"]), "deleted": 0
        }
    changes = [c for c in table(folder, "cdc_changes") if c["operation"] in (1, 2, 4, 5)]
    changes.sort(key=lambda c: (c["start_lsn"], c["seqval"]))
    for c in changes:
        deleted = 1 if c["operation"] == 1 else 0
        if c["capture_instance"] == "dbo_Orders":
            h = {col: c[col] for col in header_cols}
            h["customer_id"] = h["customer_id"].rstrip(" ") if h["customer_id"] is not None else None
            headers[c["order_id"]] = {**h, "deleted": deleted}
        elif c["capture_instance"] == "dbo_Order_Details" and c["product_id"] is not None:
            lines[(c["order_id"], c["product_id"])] = {
                "unit_price": c["unit_price"], "quantity": c["quantity"], "discount": disc(c["discount"]), "deleted": deleted
            }
    out = {}
    for (oid, pid), line in lines.items():
        h = headers.get(oid)
        if h is None:
            continue
        out[(oid, pid)] = {
            "unit_price": line["unit_price"],
            "quantity": line["quantity"],
            "discount": line["discount"],
            "freight": h["freight"],
            "ship_name": h["ship_name"],
            "order_date_key": int(h["order_date"].strftime("%Y%m%d")) if h["order_date"] else None,
            "shipped_date_key": int(h["shipped_date"].strftime("%Y%m%d")) if h["shipped_date"] else None,
            "is_deleted": 1 if (line["deleted"] or h["deleted"]) else 0,
        }
    return out


def replay_windows(folder: str, ends: list[str]) -> list[tuple]:
    """Per change window: its number, last position, lines it changed that are live after it, and lines that it ended."""
    headers = {o["order_id"]: True for o in table(folder, "src_orders")}
    lines = {(d["order_id"], d["product_id"]): True for d in table(folder, "src_order_details")}
    changes = [c for c in table(folder, "cdc_changes") if c["operation"] != 3]
    changes = [c for c in changes if c["capture_instance"] == "dbo_Orders" or c["product_id"] is not None]
    changes.sort(key=lambda c: (c["start_lsn"], c["seqval"]))
    bounds = [b"", *map(bytes.fromhex, ends), b"\xff" * 10]
    live = lambda: {k for k, alive in lines.items() if alive and headers.get(k[0])}
    out = []
    for number, (low, high) in enumerate(zip(bounds, bounds[1:]), 1):
        window, before, touched = [c for c in changes if low < c["start_lsn"] <= high], live(), set()
        for c in window:
            key = c["order_id"] if c["capture_instance"] == "dbo_Orders" else (c["order_id"], c["product_id"])
            (headers if c["capture_instance"] == "dbo_Orders" else lines)[key] = c["operation"] != 1
            touched.add(key)
        if window:
            after = live()
            changed = sum(k in touched or k[0] in touched for k in after)
            out.append((number, window[-1]["start_lsn"].hex(), changed, len(before - after)))
    return out
