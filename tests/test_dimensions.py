"""Dimension loads against the plain-Python replay, on the standard and the odd tables."""

import pytest

from starwright import jobs
from starwright.plans import model

from tests import brute_force
from tests.conftest import data_root, rows_equal

CASES = {
    "dim_suppliers": ("suppliers", model.SUPPLIERS),
    "dim_customer": ("customers", model.CUSTOMERS),
    "dim_products": ("products", model.PRODUCTS),
    "dim_employees": ("employees", model.EMPLOYEES),
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", sorted(CASES))
def test_dimension_matches_replay(spark, which, job):
    folder = f"{data_root()}/{which}"
    name, spec = CASES[job]
    want_dim = brute_force.build(folder)[name]
    columns = [c for c in spec.columns if c not in ("photo_object_key", "photo_url")]
    got = [tuple(r[c] for c in columns) for r in getattr(jobs, job)(spark, folder).collect()]
    want = brute_force.rows_of(want_dim, columns)
    assert rows_equal(got, want), (sorted(got)[:3], sorted(want)[:3], len(got), len(want))


def test_one_current_row_per_business_key_and_no_overlap(spark, sf001):
    rows = jobs.dim_customer(spark, sf001).collect()
    current = [r.customer_id for r in rows if r.is_current == 1]
    assert len(current) == len(set(current))
    by_id = {}
    for r in rows:
        by_id.setdefault(r.customer_id, []).append((r.start_date, r.end_date))
    for spans in by_id.values():
        spans.sort()
        for (s1, e1), (s2, e2) in zip(spans, spans[1:]):
            assert e1 <= s2


def test_rerun_of_a_load_writes_nothing(spark, sf001):
    from pyspark.sql import functions as F

    wh = jobs.open_warehouse(spark, sf001, "rerun")
    day = jobs.EXTRACT_DAYS[0]
    wh.load_day(day)
    again = wh.load_day(day)
    for spec in model.DIMENSIONS:
        written = wh.store.history(spec.name, spec.schema).filter(F.col("version") == again).count()
        assert written == 0, spec.name
    assert wh.store.history(model.BRIDGE, model.BRIDGE_SCHEMA).filter(F.col("version") == again).count() == 0


def test_readers_skip_an_unfinished_load(spark, sf001):
    from starwright.plans import model as m

    wh = jobs.open_warehouse(spark, sf001, "unfinished")
    wh.load_day(jobs.EXTRACT_DAYS[0], ("geography",))
    seen = wh.visible(m.GEOGRAPHY).count()
    v = wh.begin_load()
    wh._load_geography(jobs.EXTRACT_DAYS[1], v)
    assert wh.visible(m.GEOGRAPHY).count() == seen
    assert wh.visible(m.GEOGRAPHY, v + 1).count() > seen
    wh.finish_load(v)
    assert wh.visible(m.GEOGRAPHY).count() > seen


def test_rows_that_differ_only_in_a_column_not_kept_are_a_conflict(spark):
    import datetime as dt

    from starwright.plans.warehouse import SalesWarehouse

    day = dt.date(2024, 4, 29)
    rows = [(day, "A", "Acme", "1"), (day, "A", "Acme", "1"), (day, "B", "Bolt", "2")]
    extract = spark.createDataFrame(rows, "extracted_on date, customer_id string, company_name string, fax string")
    assert SalesWarehouse._members(model.CUSTOMERS, extract, day).count() == 2
    other_fax = spark.createDataFrame([(day, "A", "Acme", "9")], extract.schema)
    with pytest.raises(Exception, match="two different rows"):
        SalesWarehouse._members(model.CUSTOMERS, extract.union(other_fax), day).collect()
