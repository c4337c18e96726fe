"""Decoding of request bodies made up for the test, and batches that hold bad requests."""

import pytest

from pillbox.catalog import REQUESTS_SCHEMA, read_tables
from pillbox.operators import people
from pillbox.sources import requests as rq

SALE = '{"sold_at":"2024-12-01 10:00:00","shift_id":%s,"person_id":"","pack_ids":%s}'


def log(spark, kind, bodies):
    rows = [(i, None, kind, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, REQUESTS_SCHEMA)


@pytest.fixture
def tables(spark, sf001):
    return read_tables(spark, sf001)


def test_sale_bodies(spark):
    cases = [
        (SALE % ("9223372036854775807", '["1",2]'), None, 9223372036854775807, [1, 2]),
        (SALE % ('"9223372036854775807"', "[]"), None, 9223372036854775807, []),
        (SALE % ('"9223372036854775808"', "[]"), "bad_field", None, None),
        (SALE % ('"-5"', "[1]"), "bad_field", None, None),
        (SALE % ("5", '"[1]"'), "bad_field", None, None),
        (SALE % ("5", '["x"]'), "bad_field", None, None),
        (SALE % ("-5", '[-5,"6"]'), None, -5, [-5, 6]),
        (SALE % ("5", '[1,"-5"]'), "bad_field", None, None),
        *[(SALE % ("5", "[1]") + rest, "invalid_json", None, None) for rest in ("]", "],[", "],[{}", "}", ',"x":{}', "x")],
        (SALE % ("5", "[1]") + "\n", None, 5, [1]),
        (SALE % ("5", "[1]") + SALE % ("5", "[1]"), "invalid_json", None, None),
        (SALE % ("5", "[1]") + "," + SALE % ("5", "[1]"), "invalid_json", None, None),
        ("[1]", "invalid_json", None, None), ("{", "invalid_json", None, None), (None, "null_body", None, None),
        ("{}", None, None, None),
    ]
    found = rq.parse_sale_requests(log(spark, "sale", [c[0] for c in cases])).orderBy("request_id").collect()
    assert [(r.reason, r.shift_id, r.pack_ids) for r in found] == [c[1:] for c in cases]


def test_overlong_elapsed_times_are_rejected_alone(spark, tables):
    shift = tables["shifts"].first()
    bodies = ['{"shift_id":%d,"elapsed":"%s"}' % (shift.shift_id, e)
              for e in ("12000000:00:00:00", "9" * 20 + ":00:00:00", "01:00:00:00")]
    found = people.close_shifts(log(spark, "shift_close", bodies), tables).outcomes.orderBy("request_id").collect()
    assert [r.error_code for r in found] == ["22P02", "22P02", None]
    assert (found[2].ended_at - shift.started_at).days == 1
