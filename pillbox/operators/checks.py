"""Integrity checks: the constraints the source database enforced on every write.

Parquet tables enforce none of them, so each check is a job that returns its
violations as rows (table_name, row_key, rule, column_name, error_code, ...).
The change jobs use the same predicates as gates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..catalog import SPECS, STORED_TABLES, TableSpec, Tables, children_of
from ..functions.text import is_valid_phone
from ..lineage import reliable_checkpoint
from .relational import BROADCAST_KEYS

NOT_NULL, CHECK, UNIQUE, FOREIGN_KEY = "23502", "23514", "23505", "23503"

# Labels for the error codes of rejected requests, as staff see them.
ERROR_LABELS = {
    "23502": "missing_value",
    "23514": "value_out_of_range",
    "23505": "duplicate",
    "23503": "broken_reference",
    "42501": "no_permission",
    "22004": "null_value",
    "P7772": "over_supply_limit",
}


def _union(frames: list[DataFrame]) -> DataFrame | None:
    return reduce(lambda a, b: a.unionByName(b), frames) if frames else None


def not_null_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per row and required column holding null; one pass over the table."""
    flags = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in spec.required]))
    return df.select(F.col(spec.key).alias("row_key"), F.explode(flags).alias("column_name")).select(
        F.lit(spec.name).alias("table_name"), "row_key", F.lit("not_null").alias("rule"), "column_name",
        F.lit(NOT_NULL).alias("error_code"))


def value_rules(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """(rule, column, broken predicate) for a table; a null never breaks a rule."""
    rules = [("positive", c, F.col(c) <= 0) for c in spec.positive]
    rules += [("phone_format", c, ~is_valid_phone(F.col(c))) for c in spec.phones]
    if spec.ordered_dates:
        made, expires = spec.ordered_dates
        rules.append(("expiry_after_made", expires, F.col(expires) <= F.col(made)))
    return rules


def value_violations(df: DataFrame, spec: TableSpec) -> DataFrame | None:
    rules = value_rules(spec)
    if not rules:
        return None
    broken = F.array_compact(F.array(*[
        F.when(F.coalesce(pred, F.lit(False)), F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
        for rule, col, pred in rules]))
    return df.select(F.col(spec.key).alias("row_key"), F.explode(broken).alias("v")).select(
        F.lit(spec.name).alias("table_name"), "row_key", "v.rule", "v.column_name", F.lit(CHECK).alias("error_code"))


def unique_sets(spec: TableSpec) -> list[tuple[str, ...]]:
    return [(spec.key,), *spec.uniques]


def rows_sharing_values(sets: list[DataFrame]) -> DataFrame:
    """Rows that share their values with another row of the same set.

    Each set has a `row_key` and the columns to compare; a null there equals
    nothing.  Returns (set_no, row_key, first_key, group_size).

    First only 64-bit hashes are counted, all sets in one aggregate.  The values
    themselves are compared, as texts, for the rows whose hash repeats.  These and
    their groups are stored before they are joined, so that the join can split a value
    that very many rows share.
    """
    hashed = []
    for i, rows in enumerate(sets):
        values = [c for c in rows.columns if c != "row_key"]
        rows = rows.dropna(subset=values)
        hashed.append(rows.select(F.lit(i).alias("set_no"), "row_key", F.xxhash64(*values).alias("_hash"),
                                  F.to_json(F.struct(*values)).alias("_value")))
    repeated = reliable_checkpoint(_union(hashed).groupBy("set_no", "_hash").agg(F.count(F.lit(1)).alias("_rows"))
                                   .where("_rows > 1").select("set_no", "_hash"))
    few = repeated.count() <= BROADCAST_KEYS
    alike = []
    for i, rows in enumerate(hashed):
        hashes = repeated.where(F.col("set_no") == i).select("_hash")
        alike.append(rows.join(F.broadcast(hashes) if few else hashes, "_hash", "left_semi").drop("_hash"))
    candidates = reliable_checkpoint(_union(alike))
    groups = reliable_checkpoint(candidates.groupBy("set_no", "_value").agg(
        F.min("row_key").alias("first_key"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1"))
    return candidates.join(groups, ["set_no", "_value"]).drop("_value")


def check_not_null(tables: Tables, names=STORED_TABLES) -> DataFrame:
    return _union([not_null_violations(tables[n], SPECS[n]) for n in names])


def check_values(tables: Tables, names=STORED_TABLES) -> DataFrame:
    return _union([v for n in names if (v := value_violations(tables[n], SPECS[n])) is not None])


def check_unique(tables: Tables, names=STORED_TABLES) -> DataFrame:
    """Rows whose value of a unique column set is shared with another row of the table."""
    sets = [(n, cols) for n in names for cols in unique_sets(SPECS[n])]
    shared = rows_sharing_values([tables[n].select(F.col(SPECS[n].key).alias("row_key"), *cols) for n, cols in sets])
    of_set = lambda texts: F.get(F.array(*map(F.lit, texts)), "set_no")
    return shared.select(of_set([n for n, _ in sets]).alias("table_name"), "row_key", F.lit("unique").alias("rule"),
                         of_set([",".join(cols) for _, cols in sets]).alias("column_name"), "first_key", "group_size",
                         F.lit(UNIQUE).alias("error_code"))


def check_foreign_keys(tables: Tables, names=STORED_TABLES) -> DataFrame:
    """Non-null references with no parent row.

    The keys of all parents and all references to them meet in one aggregate, so a
    parent is shuffled once however many columns refer to it.  Each (parent, value)
    gets bit 0 if the parent has that row, and a bit for each column that refers to
    it.  The rows behind the few values without a parent are then found by a join.
    """
    refs = [(n, fk) for n in names for fk in SPECS[n].foreign_keys]
    parents = sorted({fk.parent for _, fk in refs})
    tagged = [tables[p].select(F.lit(i).alias("parent"), F.col(SPECS[p].key).alias("value"), F.lit(1).cast("long").alias("bit"))
              for i, p in enumerate(parents)]
    tagged += [tables[n].where(F.col(fk.column).isNotNull()).select(
        F.lit(parents.index(fk.parent)).alias("parent"), F.col(fk.column).alias("value"), F.lit(2 << j).cast("long").alias("bit"))
        for j, (n, fk) in enumerate(refs)]
    found = _union(tagged).groupBy("parent", "value").agg(F.bit_or("bit").alias("bits"))
    orphans = reliable_checkpoint(found.where(F.col("bits").bitwiseAND(1) == 0).select("parent", "value", "bits"))
    few = orphans.count() <= BROADCAST_KEYS
    out = []
    for j, (n, fk) in enumerate(refs):
        values = orphans.where((F.col("parent") == parents.index(fk.parent)) & (F.col("bits").bitwiseAND(2 << j) != 0)).select("value")
        rows = tables[n].select(F.col(SPECS[n].key).alias("row_key"), F.col(fk.column).alias("value"))
        out.append(rows.join(F.broadcast(values) if few else values, "value", "left_semi").select(
            F.lit(n).alias("table_name"), "row_key", F.lit("foreign_key").alias("rule"), F.lit(fk.column).alias("column_name"),
            F.col("value").alias("ref_value"), F.lit(fk.parent).alias("parent_table"),
            F.lit(fk.unchecked_at_source).alias("unchecked_at_source"), F.lit(FOREIGN_KEY).alias("error_code")))
    return _union(out)


AUDIT_COLUMNS = ["table_name", "row_key", "rule", "column_name", "error_code"]


def row_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Not-null and value-domain violations of a table in one pass over it."""
    found = [F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name"),
                                                F.lit(NOT_NULL).alias("error_code"))) for c in spec.required]
    found += [F.when(F.coalesce(pred, F.lit(False)), F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"),
                                                           F.lit(CHECK).alias("error_code")))
              for rule, col, pred in value_rules(spec)]
    return df.select(F.col(spec.key).alias("row_key"), F.explode(F.array_compact(F.array(*found))).alias("v")).select(
        F.lit(spec.name).alias("table_name"), "row_key", "v.rule", "v.column_name", "v.error_code")


def integrity_audit(tables: Tables, names=STORED_TABLES) -> DataFrame:
    """Every violation of every rule over the stored tables, in the common columns.

    Row-local rules (not null, value domains) share one pass per table;
    uniqueness and foreign keys need their own aggregations and anti joins.
    """
    parts = [row_violations(tables[n], SPECS[n]) for n in names]
    parts += [check_unique(tables, names), check_foreign_keys(tables, names)]
    return _union([p.select(*AUDIT_COLUMNS) for p in parts if p is not None])


def delete_references(tables: Tables, table: str, keys: DataFrame) -> DataFrame:
    """For candidate rows of `table` (a one-column DataFrame `row_key`), the
    child tables still referring to them and how many rows refer; nothing
    cascades, so each such row cannot be deleted."""
    out = []
    for child, fk in children_of(table):
        refs = tables[child].where(F.col(fk.column).isNotNull()).groupBy(
            F.col(fk.column).alias("row_key")).agg(F.count(F.lit(1)).alias("children"))
        hits = keys.join(refs, "row_key", "inner")
        out.append(hits.select(F.lit(table).alias("table_name"), "row_key", F.lit(child).alias("child_table"),
                               "children", F.lit(FOREIGN_KEY).alias("error_code")))
    return _union(out)


def classify(rejects: DataFrame) -> DataFrame:
    """Label rejected rows by error code; an unknown code is its own label.

    The label table has a fixed handful of rows, so it is broadcast.
    """
    spark = rejects.sparkSession
    labels = spark.createDataFrame(list(ERROR_LABELS.items()), "error_code string, label string")
    return rejects.join(F.broadcast(labels), "error_code", "left").withColumn(
        "label", F.coalesce(F.col("label"), F.col("error_code")))
