"""Message fields of the wrong JSON type, made up for these tests, are errors and never reach the fact."""

import datetime as dt
import json

import pytest

from starwright.streaming.messages import RECORD_SCHEMA, header_images, line_images, outcomes, parse_messages, routed

GOOD = {"op": "U", "table": "Orders", "lsn": "00042180000000000001", "ts": "2024-05-01T00:00:00Z", "after": {"OrderID": 1}}
CASES = [
    (GOOD, "ok", 1),
    (GOOD | {"table": "Invoices"}, "ignored", 0),
    (GOOD | {"table": 5}, "error", 0),
    (GOOD | {"table": None}, "error", 0),
    (GOOD | {"table": {"Orders": 1}}, "error", 0),
    (GOOD | {"lsn": 7}, "error", 0),
    (GOOD | {"lsn": {"a": 1}}, "error", 0),
    (GOOD | {"lsn": ["00042180000000000001"]}, "error", 0),
    (GOOD | {"op": True}, "error", 0),
    (GOOD | {"ts": 20240501}, "error", 0),
    (GOOD | {"ts": "2024-05-01"}, "error", 0),
    (GOOD | {"after": "{}"}, "error", 0),
    (GOOD | {"after": None}, "error", 0),
    (GOOD | {"after": {}}, "ok", 0),
    ([GOOD], "error", 0),
    (GOOD | {"lsn": "zz"}, "ok", 0),
    (GOOD | {"lsn": "00042180000000000001ff"}, "ok", 0),
]


def parsed(spark, values):
    at = dt.datetime(2024, 5, 1)
    return parse_messages(spark.createDataFrame([("cdc.orders", 0, i, at, "1", v) for i, v in enumerate(values)], RECORD_SCHEMA))


def test_fields_are_checked_by_json_type(spark):
    messages = parsed(spark, [json.dumps(c[0]) for c in CASES])
    status = {r["kafka_offset"]: r["status"] for r in routed(messages).collect()}
    log = {r["kafka_offset"]: r for r in outcomes(messages).collect()}
    applied = {int(r["seq"]) for r in header_images(messages).collect()}
    for i, (value, want, used) in enumerate(CASES):
        assert (status[i], log[i]["status"], int(i in applied)) == (want, "error" if want == "error" else "success", used), value
        assert (log[i]["error"] is None) == (want != "error")


@pytest.mark.parametrize("value", [None, "", "nonsense", '{"op": "U"', "5", '"text"', "null"])
def test_values_that_are_no_objects(spark, value):
    messages = parsed(spark, [value])
    assert routed(messages).first()["status"] == "error" and line_images(messages).isEmpty()
