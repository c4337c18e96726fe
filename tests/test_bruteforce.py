"""Jobs without reference SQL, checked against brute-force Python versions."""

import datetime as dt
import json
import math
import re
from collections import defaultdict
from decimal import ROUND_FLOOR, Decimal

import pandas as pd
import pytest

import models
from pillbox.catalog import read_tables
from pillbox.plans import analytics, audits, lists
from pillbox.operators import checks, people

ROOTS = ["sf001", "odd"]


def py_normalize(s):
    if s is None:
        return None
    v = s if s.startswith("+7") else "+7"
    if len(s) > 12:
        v = s[:12]
    r = re.sub(r"[^0-9+]", "", v)
    return "+7" + r[2:]


@pytest.mark.parametrize("root_name", ROOTS)
def test_normalize_phone(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    got = {r.person_id: (r.phone, r.normalized, r.valid) for r in lists.normalize_phone_job(spark, root).collect()}
    for pid, phone in zip(*[models.load(root, "persons")[c] for c in ("person_id", "phone")]):
        phone = models.none(phone)
        norm = py_normalize(phone)
        valid = None if norm is None else bool(models.PHONE_RE.fullmatch(norm))
        assert got[pid] == (phone, norm, valid), pid


def fold(s):
    s = "" if s is None else s
    return " ".join(s.split()).casefold()


@pytest.mark.parametrize("root_name", ROOTS)
def test_duplicate_persons(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    persons = models.load(root, "persons")
    groups = defaultdict(list)
    for rec in persons.to_dict("records"):
        if models.none(rec["birth_date"]) is None:
            continue
        key = (fold(models.none(rec["last_name"])), fold(models.none(rec["first_name"])),
               fold(models.none(rec["middle_name"])), rec["birth_date"],
               py_normalize(models.none(rec["phone"])) or "")
        groups[key].append(rec["person_id"])
    want = {p: (min(g), len(g)) for g in groups.values() if len(g) > 1 for p in g}
    got = {r.person_id: (r.group_id, r.group_size) for r in audits.duplicate_persons_job(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("root_name", ROOTS)
def test_integrity_audit_is_the_union_of_the_checks(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    tables = read_tables(spark, root)
    audit = checks.integrity_audit(tables)
    parts = [checks.check_not_null(tables), checks.check_values(tables), checks.check_unique(tables),
             checks.check_foreign_keys(tables)]
    union = parts[0].select(*checks.AUDIT_COLUMNS)
    for p in parts[1:]:
        union = union.unionByName(p.select(*checks.AUDIT_COLUMNS))
    assert sorted(map(tuple, audit.collect())) == sorted(map(tuple, union.collect()))


def _prices(root):
    d = models.load(root, "deliveries").sort_values("delivery_id")
    return d.drop_duplicates("pack_id").set_index("pack_id").retail_price.to_dict()


def _baskets(root):
    fields = {"basket_id": "id", "person_id": "opt_id", "pack_ids": "id_list", "prescribed_product_ids": "id_list"}
    out = []
    for r in models.requests_of(root, "basket"):
        obj = models.parse_body(r["body"])
        if obj is None:
            continue
        vals = {k: models.read(obj, k, kind) for k, kind in fields.items() if k != "prescribed_product_ids"}
        pres = obj.get("prescribed_product_ids")
        if pres is not None and not isinstance(pres, list):
            continue
        pres_vals = [models.read({"x": x}, "x", "id") for x in (pres or [])]
        if any(v is models.BAD for v in vals.values()) or any(v is models.BAD for v in pres_vals):
            continue
        vals["prescribed"] = [v for v in pres_vals if v is not None]
        vals["request_id"] = r["request_id"]
        out.append(vals)
    return out


def half_up(x: Decimal) -> int:
    return int((x + Decimal("0.5")).to_integral_value(rounding=ROUND_FLOOR))


def test_approximate_distinct_buyers_and_quantiles(spark, sf001):
    tables = read_tables(spark, sf001)
    receipts = models.load(sf001, "receipts")
    receipts["m"] = receipts.sold_at.dt.strftime("%Y-%m")
    exact = receipts.groupby("m").person_id.nunique()
    for r in analytics.distinct_buyers_approx(tables).collect():
        assert abs(r.buyers - exact[r.sale_month]) <= 0.05 * max(exact[r.sale_month], 1)
    totals = analytics.sale_totals(tables).toPandas().merge(receipts[["receipt_id", "m"]], on="receipt_id")
    totals = totals[totals.total.notna()]
    for r in analytics.receipt_value_quantiles(tables).collect():
        vals = sorted(float(v) for v in totals[totals.m == r.sale_month].total)
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_demand_forecast_matches_smoothing(spark, sf001):
    tables = read_tables(spark, sf001)
    got = analytics.demand_forecast(tables, alpha=0.3, horizon_weeks=2).toPandas()
    lines = models.load(sf001, "receipt_lines").merge(models.load(sf001, "receipts"), on="receipt_id").merge(
        models.load(sf001, "packs")[["pack_id", "product_id"]], on="pack_id")
    lines["week"] = (lines.sold_at - pd.to_timedelta(lines.sold_at.dt.weekday, unit="D")).dt.normalize()
    weekly = lines.groupby(["product_id", "week"]).size()
    # The history ends on a Saturday: its last week is unfinished and does not count.
    last_week = weekly.index.get_level_values(1).max() - pd.Timedelta(days=7)
    weekly = weekly[weekly.index.get_level_values(1) <= last_week]
    for pid, series in weekly.groupby(level=0):
        weeks = pd.date_range(series.index.get_level_values(1).min(), last_week, freq="7D")
        values = series.droplevel(0).reindex(weeks, fill_value=0).tolist()
        level = values[0]
        for v in values[1:]:
            level = 0.3 * v + 0.7 * level
        rows = got[got.product_id == pid]
        assert len(rows) == 2
        assert all(math.isclose(x, level, rel_tol=1e-9, abs_tol=1e-9) for x in rows.forecast_packs)


@pytest.mark.parametrize("root_name", ROOTS)
def test_parse_requests_matches_model(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    fields = {"sold_at": "timestamp", "shift_id": "id", "person_id": "opt_id", "pack_ids": "id_list"}
    got = {r.request_id: (r.valid, r.reason, r.sold_at, r.shift_id, r.person_id,
                          list(r.pack_ids) if r.pack_ids is not None else None)
           for r in lists.parse_requests_job(spark, root).collect()}
    for r in models.requests_of(root, "sale"):
        body = models.none(r["body"])
        obj = models.parse_body(body)
        vals, ok = models.decode(obj, fields)
        if body is None:
            want = (False, "null_body", None, None, None, None)
        elif obj is None:
            want = (False, "invalid_json", None, None, None, None)
        elif not ok:
            want = (False, "bad_field", None, None, None, None)
        else:
            want = (True, None, vals["sold_at"], vals["shift_id"], vals["person_id"], vals["pack_ids"])
        assert got[r["request_id"]] == want, r["request_id"]


def test_json_rows_round_trip(spark, odd):
    rows = lists.to_json_rows_job(spark, odd).collect()
    receipts = models.load(odd, "receipts").set_index("receipt_id")
    for r in rows:
        obj = json.loads(r.json_text)
        assert list(obj) == ["receipt_id", "sold_at", "person_id", "shift_id"]
        src = receipts.loc[r.receipt_id]
        assert obj["person_id"] == models.none(src.person_id) and obj["shift_id"] == src.shift_id
        fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in obj["sold_at"] else "%Y-%m-%d %H:%M:%S"
        assert dt.datetime.strptime(obj["sold_at"], fmt) == src.sold_at
        assert " " not in r.json_text.replace(obj["sold_at"], "")


def test_sort_rows_order(spark, odd):
    got = sorted(lists.sort_rows_job(spark, odd).collect(), key=lambda r: r.sort_pos)
    num = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")

    def key(r):
        d = r.dosage
        if d is None:
            return (2, 0.0, "", r.product_id)
        t = d.strip(" ")
        if num.fullmatch(t):
            return (0, float(t), "", r.product_id)
        return (1, 0.0, d.lower(), r.product_id)

    assert [r.product_id for r in got] == [r.product_id for r in sorted(got, key=key)]
    assert [r.sort_pos for r in got] == list(range(1, len(got) + 1))


@pytest.mark.parametrize("root_name", ROOTS)
def test_late_requests(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    got = {r.request_id: (r.kind, r.event_at, r.lag_seconds, r.late) for r in audits.late_requests_job(spark, root).collect()}
    want = {}
    for kind, field in (("sale", "sold_at"), ("shift_open", "started_at")):
        for r in models.requests_of(root, kind):
            vals, ok = models.decode(models.parse_body(r["body"]), {field: "timestamp"})
            if not ok or vals[field] is None:
                continue
            lag = int((r["received_at"] - vals[field]).total_seconds())
            want[r["request_id"]] = (kind, vals[field], lag, lag > 3600)
    assert got == want


@pytest.mark.parametrize("root_name", ROOTS)
def test_shift_changes_match_models(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    tables = read_tables(spark, root)
    staff = set(models.load(root, "staff").staff_id)
    got = {r.request_id: (r.status, r.error_code) for r in people.open_shifts(tables["api_requests"], tables).outcomes.collect()}
    for r in models.requests_of(root, "shift_open"):
        vals, ok = models.decode(models.parse_body(r["body"]), {"staff_id": "id", "started_at": "timestamp"})
        code = ("22P02" if not ok else "23502" if None in (vals["staff_id"], vals["started_at"])
                else "23503" if vals["staff_id"] not in staff else None)
        assert got[r["request_id"]] == ("accepted" if code is None else "rejected", code)
    starts = models.load(root, "shifts").set_index("shift_id").started_at.to_dict()
    closed = {r.request_id: (r.status, r.error_code, r.ended_at)
              for r in people.close_shifts(tables["api_requests"], tables).outcomes.collect()}
    pattern = re.compile(r"([0-9]{2,}):([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])")
    for r in models.requests_of(root, "shift_close"):
        obj = models.parse_body(r["body"])
        vals, ok = models.decode(obj, {"shift_id": "id", "elapsed": "text"})
        m = pattern.fullmatch(vals["elapsed"] or "") if ok else None
        if not ok or vals["shift_id"] is None or m is None:
            assert closed[r["request_id"]][:2] == ("rejected", "22P02")
            continue
        d, h, mi, s = map(int, m.groups())
        start = starts.get(vals["shift_id"])
        end = None if start is None else start + dt.timedelta(days=d, hours=h, minutes=mi, seconds=s)
        assert closed[r["request_id"]] == ("accepted", None, end)
