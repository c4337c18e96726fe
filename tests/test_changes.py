"""Batch change jobs equal applying their requests one by one (sequential models)."""

import pytest

import models
from pillbox.catalog import read_tables
from pillbox.operators import people

ROOTS = ["sf001", "odd"]


def _rows(df, key="request_id"):
    return {r[key]: r for r in df.collect()}


@pytest.mark.parametrize("root_name", ROOTS)
def test_create_buyers_matches_sequential_model(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    tables = read_tables(spark, root)
    change = people.create_buyers(tables["api_requests"], tables)
    got = _rows(change.outcomes)
    want = models.create_buyers(root)
    assert {k: (r["status"], r["error_code"]) for k, r in got.items()} == want
    top = tables["persons"].agg({"person_id": "max"}).first()[0]
    new = sorted((k, r["person_id"], r["buyer_id"]) for k, r in got.items() if r["status"] == "accepted")
    assert all(p > top for _, p, _ in new)
    assert [p for _, p, _ in new] == sorted(p for _, p, _ in new)
    assert change.appends["persons"].count() == len(new) == change.appends["buyers"].count()


@pytest.mark.parametrize("root_name", ROOTS)
def test_remove_buyers_matches_sequential_model(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    tables = read_tables(spark, root)
    got = _rows(people.remove_buyers(tables["api_requests"], tables).outcomes)
    want = models.remove_buyers(root)
    assert {k: (r["status"], r["error_code"], r["person_removed"]) for k, r in got.items()} == want


@pytest.mark.parametrize("root_name", ROOTS)
def test_create_staff_matches_sequential_model(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    tables = read_tables(spark, root)
    change = people.create_staff(tables["api_requests"], tables)
    got = _rows(change.outcomes)
    want = models.create_staff(root)
    assert {k: (r["status"], r["error_code"], r["title"], r["access_level"]) for k, r in got.items()} == want
    accepted = sum(1 for s, *_ in want.values() if s == "accepted")
    assert change.appends["staff"].count() == change.appends["documents"].count() == accepted
