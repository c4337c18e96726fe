"""Merged duplicates against a plain version in pandas, and the laws of merging."""

import re
from collections import defaultdict

from pillbox.catalog import read_tables
from pillbox.plans.merging import merge_duplicates

REFERENCES = {"persons": ("person_id", ["buyers", "staff", "receipts"]), "products": ("product_id", ["offers", "packs"])}


def fold(text):
    return re.sub(r"\s+", " ", text or "").strip().casefold()


def phone_digits(phone):
    """A phone as the entry mask cleans it."""
    if phone is None:
        return ""
    masked = phone[:12] if len(phone) > 12 else phone if phone.startswith("+7") else "+7"
    return "+7" + re.sub(r"[^0-9+]", "", masked)[2:]


def values(name, row):
    if name == "persons":
        return row.birth_date and (fold(row.last_name), fold(row.first_name), fold(row.middle_name), row.birth_date, phone_digits(row.phone))
    texts = (row.name, row.manufacturer, row.dosage)
    return None if None in texts else (row.prescription_only, *map(fold, texts))


def test_merging_equals_the_plain_version(spark, sf001):
    tables = read_tables(spark, sf001)
    change = merge_duplicates(tables)
    expected = {}
    for name, (key, children) in REFERENCES.items():
        groups = defaultdict(list)
        for row in tables[name].collect():
            if values(name, row):
                groups[values(name, row)].append(row[key])
        kept = {i: min(ids) for ids in groups.values() for i in ids if i != min(ids)}
        assert kept
        moved = dict.fromkeys(kept, 0)
        for child in children:
            old, new = tables[child].collect(), change.tables[child].collect()
            at = tables[child].columns.index(key)
            assert change.tables[child].columns == tables[child].columns
            for row in old:
                if row[key] in kept:
                    moved[row[key]] += 1
            assert sorted(map(repr, map(tuple, new))) == sorted(
                repr(tuple(kept.get(v, v) if i == at else v for i, v in enumerate(row))) for row in old)
        stays = {r[key] for r in change.tables[name].collect()}
        assert stays == {r[key] for r in tables[name].collect()} - set(kept)
        expected |= {(name, i): (kept[i], moved[i]) for i in kept}
    assert {(r.table_name, r.removed_id): (r.kept_id, r.references_moved) for r in change.outcomes.collect()} == expected
    assert merge_duplicates(tables.replaced(**change.tables)).outcomes.count() == 0


def test_odd_rows_do_not_stop_merging(spark, odd):
    tables = read_tables(spark, odd)
    change = merge_duplicates(tables)
    assert change.outcomes.count() == change.outcomes.select("table_name", "removed_id").distinct().count()
    for child in ("buyers", "staff", "receipts", "offers", "packs"):
        assert change.tables[child].count() == tables[child].count()
