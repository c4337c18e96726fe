"""Plain-Python models of the change jobs: each request applied one at a time.

They read the same Parquet tables with pandas and serve as brute-force
references for the set-based Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd

INT_RE = re.compile(r"-?[0-9]{1,18}")
DEC_RE = re.compile(r"-?[0-9]{1,16}(\.[0-9]+)?")
DATE_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
TS_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
PHONE_RE = re.compile(r"\+[0-9]{11}")
BAD = object()


def load(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def requests_of(root: str, kind: str) -> list[dict]:
    log = load(root, "api_requests")
    log = log[log["kind"] == kind].drop_duplicates("request_id").sort_values("request_id")
    return [dict(r) for r in log.to_dict("records")]


def parse_body(body):
    body = none(body)
    if body is None:
        return None
    s = body.strip()
    if not (s.startswith("{") and s.endswith("}")):
        return None
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def text_of(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def read(obj: dict, key: str, kind: str):
    """The field's value, None when absent or null, BAD when it does not parse."""
    t = text_of(obj.get(key))
    if kind == "opt_id" and t == "":
        return None
    if t is None:
        return None
    if kind in ("id", "opt_id", "int"):
        if not INT_RE.fullmatch(t):
            return BAD
        v = int(t)
        limit = 2**31 if kind == "int" else 2**63
        return v if -limit <= v < limit else BAD
    if kind in ("pct", "price"):
        if not DEC_RE.fullmatch(t):
            return BAD
        try:
            v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return BAD
        return v if abs(v) < Decimal(10) ** (5 if kind == "pct" else 16) else BAD
    if kind == "date":
        if not DATE_RE.fullmatch(t):
            return BAD
        try:
            return dt.date.fromisoformat(t)
        except ValueError:
            return BAD
    if kind == "timestamp":
        if not TS_RE.fullmatch(t):
            return BAD
        try:
            return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return BAD
    if kind == "text":
        return t
    if kind == "id_list":
        v = obj.get(key)
        if not isinstance(v, list):
            return BAD
        out = []
        for x in v:
            xt = text_of(x)
            if xt is None or not INT_RE.fullmatch(xt):
                return BAD
            out.append(int(xt))
        return out
    raise ValueError(kind)


def decode(obj, fields: dict[str, str]):
    """(values, ok): ok is False when the body or a field cannot be read."""
    if obj is None:
        return None, False
    vals = {k: read(obj, k, kind) for k, kind in fields.items()}
    return vals, all(v is not BAD for v in vals.values())


def lowest_buyer_discount(buyers: pd.DataFrame) -> dict:
    out = {}
    for b in buyers.sort_values("buyer_id").to_dict("records"):
        p = none(b["person_id"])
        if p is not None and p not in out:
            out[p] = none(b["discount_pct"])
    return out


PERSON = {"last_name": "text", "first_name": "text", "middle_name": "text", "birth_date": "date", "phone": "text"}


def person_key(p: dict):
    return (p["last_name"], p["first_name"], p["middle_name"], p["birth_date"], p["phone"])


def create_buyers(root: str) -> dict[int, tuple]:
    """request_id -> (status, error_code)."""
    persons = load(root, "persons")
    keys = {(a, b, c, d.date() if hasattr(d, "date") else d, e)
            for a, b, c, d, e in zip(persons.last_name, persons.first_name, persons.middle_name,
                                     persons.birth_date, persons.phone)}
    result = {}
    for r in requests_of(root, "new_buyer"):
        vals, ok = decode(parse_body(r["body"]), {**PERSON, "discount_pct": "pct"})
        if vals is None or vals["birth_date"] is BAD or vals["discount_pct"] is BAD:
            code = "22P02"
        elif any(vals[k] is None for k in PERSON):
            code = "23502"
        elif not PHONE_RE.fullmatch(vals["phone"]):
            code = "23514"
        elif vals["discount_pct"] is not None and vals["discount_pct"] <= 0:
            code = "23514"
        elif person_key(vals) in keys:
            code = "23505"
        else:
            code = None
            keys.add(person_key(vals))
        result[r["request_id"]] = ("accepted" if code is None else "rejected", code)
    return result


def remove_buyers(root: str) -> dict[int, tuple]:
    """request_id -> (status, error_code, person_removed)."""
    buyers = {int(b): none(p) for b, p in zip(load(root, "buyers").buyer_id, load(root, "buyers").person_id)}
    persons = set(load(root, "persons").person_id)
    staff_people = set(load(root, "staff").person_id.dropna())
    receipts = load(root, "receipts").person_id.dropna().value_counts().to_dict()
    result = {}
    for r in requests_of(root, "remove_buyer"):
        vals, ok = decode(parse_body(r["body"]), {"buyer_id": "id"})
        if not ok or vals["buyer_id"] is None:
            result[r["request_id"]] = ("rejected", "22P02", False)
            continue
        b = vals["buyer_id"]
        if b not in buyers:
            result[r["request_id"]] = ("rejected", "P0001", False)
            continue
        p = buyers[b]
        goes = p is not None and p in persons and p not in staff_people
        if goes:
            others = sum(1 for k, v in buyers.items() if v == p and k != b)
            if receipts.get(p, 0) > 0 or others > 0:
                result[r["request_id"]] = ("rejected", "23503", False)
                continue
        del buyers[b]
        if goes:
            persons.discard(p)
        result[r["request_id"]] = ("accepted", None, goes)
    return result


SPEC_TYPES = {
    "persons": {"person_id": "id", "last_name": "text", "first_name": "text", "middle_name": "text",
                "birth_date": "date", "phone": "text"},
    "buyers": {"buyer_id": "id", "person_id": "id", "discount_pct": "pct"},
    "offers": {"offer_id": "id", "product_id": "id", "wholesale_price": "price", "supplier_name": "text",
               "quantity": "int"},
    "products": {"product_id": "id", "name": "text", "manufacturer": "text", "prescription_only": "bool",
                 "dosage": "text"},
}
NULLABLE = {"buyers": {"person_id", "discount_pct"}}
POSITIVE = {"offers": {"wholesale_price", "quantity"}, "buyers": {"discount_pct"}}
UNIQUE_SETS = {"persons": ("last_name", "first_name", "middle_name", "birth_date", "phone"),
               "products": ("name", "manufacturer", "dosage")}
PARENTS = {("buyers", "person_id"): "persons", ("offers", "product_id"): "products"}


def cast_value(text, kind):
    """Cast a text value like the generic change jobs do; BAD when it does not cast."""
    if text is None:
        return None
    if kind == "text":
        return text
    if kind == "bool":
        t = text.strip().lower()
        return True if t in ("true", "t") else False if t in ("false", "f") else BAD
    if kind == "date":
        try:
            return dt.date.fromisoformat(text.strip())
        except ValueError:
            return BAD
    try:
        if kind in ("id", "int"):
            return int(text.strip())
        if kind in ("pct", "price"):
            return Decimal(text.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except (ValueError, InvalidOperation):
        return BAD
    raise ValueError(kind)


def row_rules(name, row, parents) -> list[str]:
    codes = []
    for c in SPEC_TYPES[name]:
        v = row[c]
        if v is None and c not in NULLABLE.get(name, set()):
            codes.append("23502")
        if v is not None and c in POSITIVE.get(name, set()) and v <= 0:
            codes.append("23514")
        if v is not None and name == "persons" and c == "phone" and not PHONE_RE.fullmatch(v):
            codes.append("23514")
        if v is not None and (name, c) in PARENTS and v not in parents[PARENTS[(name, c)]]:
            codes.append("23503")
    return codes


def patch_rows(root: str) -> dict[int, tuple]:
    """request_id -> (status, error_code, rows_changed), applied one by one."""
    state = {}
    for name, types in SPEC_TYPES.items():
        df = load(root, name)
        key = next(iter(types))
        rows = {}
        for rec in df.to_dict("records"):
            r = {c: none(rec[c]) for c in types}
            for c, k in types.items():
                if k == "date" and r[c] is not None and hasattr(r[c], "date"):
                    r[c] = r[c].date()
                if k in ("id", "int") and r[c] is not None:
                    r[c] = int(r[c])
            rows[r[key]] = r
        state[name] = rows
    parents = {"persons": set(state["persons"]), "products": set(state["products"])}
    result = {}
    order = ["23502", "23514", "23505", "23503"]
    for rq_ in requests_of(root, "patch"):
        obj = parse_body(rq_["body"])
        vals, ok = decode(obj, {"table": "text", "key": "id"})
        changes = obj.get("changes") if obj is not None else None
        if not ok or vals["key"] is None or not isinstance(changes, dict):
            result[rq_["request_id"]] = ("rejected", "22P02", 0)
            continue
        name = vals["table"]
        if name not in SPEC_TYPES:
            result[rq_["request_id"]] = ("rejected", "42P01", 0)
            continue
        types = SPEC_TYPES[name]
        key = next(iter(types))
        columns = types.keys() - {key}
        new_vals = {c: cast_value(text_of(v), types[c]) for c, v in changes.items() if c in columns}
        if any(v is BAD for v in new_vals.values()):
            result[rq_["request_id"]] = ("rejected", "22P02", 0)
            continue
        if not changes.keys() <= columns:
            result[rq_["request_id"]] = ("rejected", "42703", 0)
            continue
        row = state[name].get(vals["key"])
        if row is None:
            result[rq_["request_id"]] = ("accepted", None, 0)
            continue
        after = {**row, **new_vals}
        codes = row_rules(name, after, parents)
        uset = UNIQUE_SETS.get(name)
        if uset and all(after[c] is not None for c in uset) and any(c in new_vals for c in uset):
            t = tuple(after[c] for c in uset)
            if any(k != vals["key"] and tuple(o[c] for c in uset) == t for k, o in state[name].items()):
                codes.append("23505")
        code = min(codes, key=order.index) if codes else None
        if code is None:
            state[name][vals["key"]] = after
            result[rq_["request_id"]] = ("accepted", None, 1)
        else:
            result[rq_["request_id"]] = ("rejected", code, 0)
    return result


def delete_buyers(root: str) -> dict[int, tuple]:
    """request_id -> (status, error_code, rows_deleted) for buyer-removal conditions."""
    buyers = set(int(b) for b in load(root, "buyers").buyer_id)
    result = {}
    for r in requests_of(root, "remove_buyer"):
        obj = parse_body(r["body"])
        if obj is None:
            result[r["request_id"]] = ("rejected", "22P02", 0)
            continue
        if "buyer_id" not in obj:
            result[r["request_id"]] = ("rejected", "42601", 0)
            continue
        v = cast_value(text_of(obj["buyer_id"]), "id")
        if v is BAD:
            result[r["request_id"]] = ("rejected", "22P02", 0)
            continue
        n = 1 if v in buyers else 0
        buyers.discard(v)
        result[r["request_id"]] = ("accepted", None, n)
    return result


def insert_rows(root: str) -> dict[int, tuple]:
    """request_id -> (table_name, status, error_code) for the generic insert
    of shift-open and new-buyer requests, applied one by one."""
    staff = set(load(root, "staff").staff_id)
    persons = load(root, "persons")
    keys = {(a, b, c, d.date() if hasattr(d, "date") else d, e)
            for a, b, c, d, e in zip(persons.last_name, persons.first_name, persons.middle_name,
                                     persons.birth_date, persons.phone)}

    def as_int(t):
        t = t.strip()
        return int(t) if re.fullmatch(r"[+-]?[0-9]{1,18}", t) else BAD

    def as_ts(t):
        try:
            return dt.datetime.fromisoformat(t.strip())
        except ValueError:
            return BAD

    def as_date(t):
        try:
            return dt.date.fromisoformat(t.strip())
        except ValueError:
            return BAD

    rows = [(r["request_id"], "shifts", r["body"]) for r in requests_of(root, "shift_open")]
    rows += [(r["request_id"], "persons", r["body"]) for r in requests_of(root, "new_buyer")]
    result = {}
    for rid, table, body in sorted(rows):
        obj = parse_body(body)
        if table == "shifts":
            raw = {k: text_of(obj.get(k)) if obj is not None else None for k in ("staff_id", "started_at")}
            vals = {"staff_id": None if raw["staff_id"] is None else as_int(raw["staff_id"]),
                    "started_at": None if raw["started_at"] is None else as_ts(raw["started_at"])}
            if obj is None or any(v is BAD for v in vals.values()):
                code = "22P02"
            elif any(v is None for v in vals.values()):
                code = "23502"
            elif vals["staff_id"] not in staff:
                code = "23503"
            else:
                code = None
        else:
            raw = {k: text_of(obj.get(k)) if obj is not None else None for k in PERSON}
            vals = dict(raw)
            vals["birth_date"] = None if raw["birth_date"] is None else as_date(raw["birth_date"])
            if obj is None or vals["birth_date"] is BAD:
                code = "22P02"
            elif any(vals[k] is None for k in PERSON):
                code = "23502"
            elif not PHONE_RE.fullmatch(vals["phone"]):
                code = "23514"
            elif person_key(vals) in keys:
                code = "23505"
            else:
                code = None
                keys.add(person_key(vals))
        result[rid] = (table, "accepted" if code is None else "rejected", code)
    return result


def create_staff(root: str) -> dict[int, tuple]:
    """request_id -> (status, error_code, title, access_level)."""
    persons = load(root, "persons")
    keys = {(a, b, c, d.date() if hasattr(d, "date") else d, e)
            for a, b, c, d, e in zip(persons.last_name, persons.first_name, persons.middle_name,
                                     persons.birth_date, persons.phone)}
    titles = {t: (title, lvl) for t, lvl, title in zip(*[load(root, "job_titles")[c]
                                                         for c in ("title_id", "access_level", "title")])}
    fields = {**PERSON, "title_id": "id", "personal_code": "text"}
    result = {}
    for r in requests_of(root, "new_staff"):
        obj = parse_body(r["body"])
        vals = {k: read(obj, k, kind) for k, kind in fields.items()} if obj is not None else None
        if vals is None or vals["birth_date"] is BAD:
            code = "22P02"
        elif any(vals[k] is None for k in PERSON):
            code = "23502"
        elif not PHONE_RE.fullmatch(vals["phone"]):
            code = "23514"
        elif person_key(vals) in keys:
            code = "23505"
        elif vals["title_id"] is BAD:
            code = "22P02"
        elif vals["title_id"] is None or vals["personal_code"] is None:
            code = "23502"
        elif vals["title_id"] not in titles:
            code = "23503"
        else:
            code = None
            keys.add(person_key(vals))
        title, level = titles[vals["title_id"]] if code is None else (None, None)
        result[r["request_id"]] = ("accepted" if code is None else "rejected", code, title, level)
    return result
