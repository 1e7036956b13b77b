"""The supplier history against a plain replay of the changes, loaded at once and in parts."""

import pytest
from pyspark.sql import functions as F

from starwright import jobs
from starwright.plans import supplier_history as plan
from starwright.sources.store import TableStore
from starwright.sources.tables import Sources, latest_extract

from tests import brute_force
from tests.conftest import data_root


def replayed(folder):
    versions, latest = [], {}
    for row in sorted(brute_force.table(folder, "src_suppliers"), key=lambda r: r["extracted_on"]):
        latest[row["supplier_id"]] = row
    opened = {k: [k, None, None, *(r[c] for c in plan.TRACKED)] for k, r in latest.items()}
    versions += opened.values()
    winners = {}
    for c in brute_force.table(folder, "cdc_supplier_changes"):
        key = (c["start_lsn"], c["seqval"], c["supplier_id"])
        if c["operation"] in (1, 2, 4, 5) and (key not in winners or c["operation"] > winners[key]["operation"]):
            winners[key] = c
    for (lsn, seq, supplier), c in sorted(winners.items(), key=lambda x: x[0][:2]):
        at, values, current = lsn.hex() + seq.hex(), [c[t] for t in plan.TRACKED], opened.get(supplier)
        if current and (c["operation"] == 1 or current[3:] != values):
            current[2] = at
            opened.pop(supplier)
        if c["operation"] != 1 and supplier not in opened:
            opened[supplier] = [supplier, at, None, *values]
            versions.append(opened[supplier])
    return sorted(map(tuple, versions), key=str)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_history_matches_replay(spark, which):
    folder = f"{data_root()}/{which}"
    assert sorted(map(tuple, jobs.supplier_versions(spark, folder).collect()), key=str) == replayed(folder)


def test_parts_give_the_same_history_and_repeats_write_nothing(spark, sf001, tmp_path):
    sources = Sources(spark, sf001)
    store = TableStore(spark, str(tmp_path / "store"), plan.TABLES)
    plan.start_history(store, latest_extract(sources.suppliers, ["supplier_id"]))
    changes = sources.table("cdc_supplier_changes")
    ends = jobs.window_ends(changes, 3)
    assert len(ends) == 3
    for end in ends:
        until = F.unhex(F.lit(end))
        assert plan.load_changes(store, changes, until) and not plan.load_changes(store, changes, until)
        store.compact()
    assert sorted(map(tuple, plan.history(store).collect()), key=str) == replayed(sf001)
