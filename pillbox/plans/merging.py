"""Merging records that were entered more than once, and what refers to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import SPECS, Tables, children_of, read_tables
from ..functions.text import fold_name
from ..lineage import reliable_checkpoint
from ..operators.checks import rows_sharing_values
from ..operators.people import Change
from ..operators.relational import left_join_keyed
from ..session import new_run_dir
from .audits import duplicate_persons
from .changes import store_change


def duplicate_products(tables: Tables) -> DataFrame:
    """(product_id, group_id) of products that agree in name, maker, dosage and prescription flag,
    texts compared loosely; a product without maker or dosage equals no other."""
    folded = [F.when(F.col(c).isNotNull(), fold_name(F.col(c))).alias(c) for c in ("name", "manufacturer", "dosage")]
    rows = tables["products"].select(F.col("product_id").alias("row_key"), "prescription_only", *folded)
    return rows_sharing_values([rows]).select(F.col("row_key").alias("product_id"), F.col("first_key").alias("group_id"))


def merge_records(tables: Tables, parent: str, groups: DataFrame) -> Change:
    """Keep the first row of each group of `parent` rows and point all references to it.

    `groups` has the parent's key and group_id, the key of the row that stays.  One outcome
    per removed row: table_name, removed_id, kept_id, references_moved.
    """
    key = SPECS[parent].key
    removed = reliable_checkpoint(groups.where(F.col(key) != F.col("group_id")).groupBy(F.col(key).alias("removed_id"))
                                  .agg(F.min("group_id").alias("kept_id")))
    changed = {parent: tables[parent].join(removed, F.col(key) == F.col("removed_id"), "left_anti")}
    moved = removed.select("removed_id", F.lit(0).cast("bigint").alias("n"))
    for child, reference in children_of(parent):
        column, rows = reference.column, tables[child]
        merged = left_join_keyed(rows, removed.withColumnRenamed("removed_id", column), column)
        changed[child] = merged.withColumn(column, F.coalesce("kept_id", column)).select(rows.columns)
        moved = moved.unionByName(rows.join(removed, F.col(column) == F.col("removed_id"))
                                  .groupBy("removed_id").agg(F.count(F.lit(1)).alias("n")))
    outcomes = removed.join(moved.groupBy("removed_id").agg(F.sum("n").alias("references_moved")), "removed_id").select(
        F.lit(parent).alias("table_name"), "removed_id", "kept_id", "references_moved")
    return Change(outcomes, tables=changed)


def merge_duplicates(tables: Tables) -> Change:
    """Merge persons and products that were entered more than once.

    The row with the lowest id stays as it is stored.  Nothing else merges, even if a
    person has several buyer rows afterwards.
    """
    persons = merge_records(tables, "persons", duplicate_persons(tables))
    products = merge_records(tables, "products", duplicate_products(tables))
    return Change(persons.outcomes.unionByName(products.outcomes), tables=persons.tables | products.tables)


def merge_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the merged tables and list the removed records."""
    return store_change(spark, merge_duplicates(read_tables(spark, root)), new_run_dir(spark, "merge_duplicates"))
