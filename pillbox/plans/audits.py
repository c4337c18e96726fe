"""Audits of stored data: constraint violations and business-rule findings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import Tables, read_tables
from ..functions.money import retail_price
from ..functions.text import fold_name, normalize_phone
from ..operators import checks
from ..session import new_run_dir
from ..sources import requests as rq

# Moment the open-shift audit is judged at when run as a registered job: the end of the history.
AUDIT_MOMENT = dt.datetime(2024, 12, 1)


def expired_pack_sales(tables: Tables) -> DataFrame:
    """Lines whose receipt's sale day is after the pack's expiry date."""
    lines = (tables["receipt_lines"].select("line_id", "receipt_id", "pack_id")
             .join(tables["receipts"].select("receipt_id", "sold_at"), "receipt_id", "inner")
             .join(tables["packs"].select("pack_id", "expires_on"), "pack_id", "inner"))
    days = F.datediff(F.to_date("sold_at"), F.col("expires_on"))
    return lines.where(days > 0).select("line_id", "receipt_id", "pack_id", "sold_at", "expires_on",
                                        days.cast("int").alias("days_past"))


def stale_open_shifts(tables: Tables, as_of: dt.datetime = AUDIT_MOMENT) -> DataFrame:
    """Open shifts started at least a day before `as_of`, with whole hours open."""
    moment = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    s = tables["shifts"].where(F.col("ended_at").isNull()
                               & (F.col("started_at") <= moment - F.expr("INTERVAL 24 HOURS")))
    return s.select("shift_id", "staff_id", "started_at",
                    F.timestamp_diff("HOUR", F.col("started_at"), moment).cast("bigint").alias("hours_open"))


def retail_price_mismatch(tables: Tables) -> DataFrame:
    """Deliveries whose retail price is not the offer's wholesale price plus the markup."""
    offers = tables["offers"].select("offer_id", "wholesale_price")
    d = tables["deliveries"].join(offers, "offer_id", "inner")
    expected = retail_price(F.col("wholesale_price"), F.col("markup_pct"))
    return d.withColumn("expected", expected).where(F.col("retail_price") != F.col("expected")).select(
        "delivery_id", "offer_id", "pack_id", "retail_price", "expected",
        (F.col("retail_price") - F.col("expected")).cast("decimal(18,2)").alias("difference"))


def double_sold_packs(tables: Tables) -> DataFrame:
    """Packs named by more than one receipt line.

    Lines are reduced to distinct (pack, receipt) pairs with counts before the
    receipt ids are gathered, so the gathered list holds one id per receipt.
    """
    lines = tables["receipt_lines"].select("pack_id", "receipt_id")
    per_pair = lines.groupBy("pack_id", "receipt_id").agg(F.count(F.lit(1)).alias("n"))
    sold = per_pair.join(tables["receipts"].select("receipt_id", "sold_at"), "receipt_id", "left")
    out = sold.groupBy("pack_id").agg(
        F.sum("n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("receipts"),
        F.array_sort(F.collect_list("receipt_id")).alias("receipt_ids"), F.min("sold_at").alias("first_sold_at"))
    return out.where(F.col("lines") > 1)


def duplicate_persons(tables: Tables) -> DataFrame:
    """People entered more than once: names compared loosely, phones after cleaning."""
    p = tables["persons"].where(F.col("birth_date").isNotNull()).select(
        F.col("person_id").alias("row_key"),
        fold_name(F.col("last_name")).alias("k1"), fold_name(F.col("first_name")).alias("k2"),
        fold_name(F.col("middle_name")).alias("k3"), "birth_date",
        F.coalesce(normalize_phone(F.col("phone")), F.lit("")).alias("k5"))
    return checks.rows_sharing_values([p]).select(
        F.col("row_key").alias("person_id"), F.col("first_key").alias("group_id"), "group_size")


def stock_flag_reconciliation(tables: Tables) -> DataFrame:
    """Packs whose in-stock flag disagrees with the sales record."""
    lines = tables["receipt_lines"].groupBy("pack_id").agg(F.count(F.lit(1)).alias("lines"))
    p = tables["packs"].select("pack_id", "product_id", "in_stock").join(lines, "pack_id", "left").withColumn(
        "lines", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint"))
    issue = (F.when(F.col("in_stock") & (F.col("lines") > 0), F.lit("sold_but_in_stock"))
             .when(~F.col("in_stock") & (F.col("lines") == 0), F.lit("out_without_sale")))
    return p.withColumn("issue", issue).where(F.col("issue").isNotNull())


def late_requests(tables: Tables, max_lag_seconds: int = 3600) -> DataFrame:
    """How late sale and shift-open requests reach the log after their till stamp."""
    log = tables["api_requests"]
    sales = rq.read_kind(log, "sale", {"sold_at": rq.TIMESTAMP}).select(
        "request_id", "kind", F.col("sold_at").alias("event_at"), "received_at", "fields_ok")
    opens = rq.read_kind(log, "shift_open", {"started_at": rq.TIMESTAMP}).select(
        "request_id", "kind", F.col("started_at").alias("event_at"), "received_at", "fields_ok")
    df = sales.unionByName(opens).where(F.col("fields_ok") & F.col("event_at").isNotNull())
    lag = F.timestamp_diff("SECOND", F.col("event_at"), F.col("received_at")).cast("bigint")
    return df.select("request_id", "kind", "event_at", "received_at", lag.alias("lag_seconds")).withColumn(
        "late", F.col("lag_seconds") > max_lag_seconds)


def check_delete_references(tables: Tables) -> DataFrame:
    """Rows that removal requests target but cannot be deleted because children
    still refer to them: persons behind removed buyer rows, and removed staff."""
    log = tables["api_requests"]
    buyer_req = rq.read_kind(log, "remove_buyer", rq.REMOVE_BUYER_FIELDS).where(F.col("buyer_id").isNotNull())
    persons = (buyer_req.join(tables["buyers"].select("buyer_id", "person_id"), "buyer_id", "inner")
               .where(F.col("person_id").isNotNull())
               .join(tables["persons"].select("person_id"), "person_id", "inner")
               .select(F.col("person_id").alias("row_key")).distinct())
    staff_req = rq.read_kind(log, "remove_staff", rq.REMOVE_STAFF_FIELDS).where(F.col("staff_id").isNotNull())
    staff = (staff_req.join(tables["staff"].select("staff_id"), "staff_id", "inner")
             .select(F.col("staff_id").alias("row_key")).distinct())
    return checks.delete_references(tables, "persons", persons).unionByName(
        checks.delete_references(tables, "staff", staff))


def run_integrity_audit(tables: Tables, out_dir: str) -> DataFrame:
    """Write the violations table and the counts per table and rule under
    `out_dir`; return the violations read back from storage."""
    violations = checks.integrity_audit(tables)
    violations.write.mode("error").parquet(f"{out_dir}/violations")
    stored = tables.spark.read.parquet(f"{out_dir}/violations")
    stored.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations")).write.mode("error").parquet(
        f"{out_dir}/violation_counts")
    return stored


def check_not_null_job(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_not_null(read_tables(spark, root))


def check_values_job(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_values(read_tables(spark, root))


def check_unique_job(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_unique(read_tables(spark, root))


def check_foreign_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_foreign_keys(read_tables(spark, root))


def integrity_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return run_integrity_audit(read_tables(spark, root), new_run_dir(spark, "integrity_audit"))


def check_delete_references_job(spark: SparkSession, root: str) -> DataFrame:
    return check_delete_references(read_tables(spark, root))


def expired_pack_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return expired_pack_sales(read_tables(spark, root))


def stale_open_shifts_job(spark: SparkSession, root: str) -> DataFrame:
    return stale_open_shifts(read_tables(spark, root))


def retail_price_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    return retail_price_mismatch(read_tables(spark, root))


def double_sold_packs_job(spark: SparkSession, root: str) -> DataFrame:
    return double_sold_packs(read_tables(spark, root))


def duplicate_persons_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_persons(read_tables(spark, root))


def stock_flag_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_flag_reconciliation(read_tables(spark, root))


def late_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return late_requests(read_tables(spark, root))


# The same results written as SQL for DuckDB over the stored tables; the tests compare them.
EXPIRED_PACK_SALES_SQL = """
SELECT l.line_id, l.receipt_id, l.pack_id, r.sold_at, k.expires_on,
       CAST(CAST(r.sold_at AS DATE) - k.expires_on AS INTEGER) AS days_past
FROM receipt_lines l JOIN receipts r USING (receipt_id) JOIN packs k ON k.pack_id = l.pack_id
WHERE CAST(r.sold_at AS DATE) > k.expires_on
"""

STALE_OPEN_SHIFTS_SQL = """
SELECT shift_id, staff_id, started_at,
       CAST(floor(epoch(TIMESTAMP '2024-12-01 00:00:00' - started_at) / 3600) AS BIGINT) AS hours_open
FROM shifts WHERE ended_at IS NULL AND started_at <= TIMESTAMP '2024-11-30 00:00:00'
"""

RETAIL_PRICE_MISMATCH_SQL = """
WITH e AS (SELECT d.*, CAST(round(o.wholesale_price * (100 + d.markup_pct) * CAST(0.01 AS DECIMAL(3,2)), 2)
                            AS DECIMAL(18,2)) AS expected
           FROM deliveries d JOIN offers o USING (offer_id))
SELECT delivery_id, offer_id, pack_id, retail_price, expected,
       CAST(retail_price - expected AS DECIMAL(18,2)) AS difference
FROM e WHERE retail_price <> expected
"""

DOUBLE_SOLD_PACKS_SQL = """
WITH pr AS (SELECT pack_id, receipt_id, count(*) AS n FROM receipt_lines GROUP BY 1, 2)
SELECT pr.pack_id, CAST(sum(n) AS BIGINT) AS lines, count(*) AS receipts,
       list_sort(list(pr.receipt_id)) AS receipt_ids, min(r.sold_at) AS first_sold_at
FROM pr LEFT JOIN receipts r USING (receipt_id) GROUP BY pr.pack_id HAVING sum(n) > 1
"""

STOCK_FLAG_RECONCILIATION_SQL = """
WITH c AS (SELECT pack_id, count(*) AS n FROM receipt_lines GROUP BY pack_id),
p AS (SELECT k.pack_id, k.product_id, k.in_stock, CAST(coalesce(c.n, 0) AS BIGINT) AS lines
      FROM packs k LEFT JOIN c USING (pack_id))
SELECT *, CASE WHEN in_stock THEN 'sold_but_in_stock' ELSE 'out_without_sale' END AS issue
FROM p WHERE (in_stock AND lines > 0) OR (NOT in_stock AND lines = 0)
"""

CHECK_NOT_NULL_SQL = """
SELECT * FROM (
  SELECT 'products' AS table_name, product_id AS row_key, 'not_null' AS rule, c AS column_name, '23502' AS error_code
  FROM (SELECT product_id, unnest([CASE WHEN product_id IS NULL THEN 'product_id' END, CASE WHEN name IS NULL THEN 'name' END,
        CASE WHEN manufacturer IS NULL THEN 'manufacturer' END, CASE WHEN prescription_only IS NULL THEN 'prescription_only' END,
        CASE WHEN dosage IS NULL THEN 'dosage' END]) AS c FROM products)
  UNION ALL
  SELECT 'persons', person_id, 'not_null', c, '23502'
  FROM (SELECT person_id, unnest([CASE WHEN person_id IS NULL THEN 'person_id' END, CASE WHEN last_name IS NULL THEN 'last_name' END,
        CASE WHEN first_name IS NULL THEN 'first_name' END, CASE WHEN middle_name IS NULL THEN 'middle_name' END,
        CASE WHEN birth_date IS NULL THEN 'birth_date' END, CASE WHEN phone IS NULL THEN 'phone' END]) AS c FROM persons)
  UNION ALL
  SELECT 'staff', staff_id, 'not_null', c, '23502'
  FROM (SELECT staff_id, unnest([CASE WHEN person_id IS NULL THEN 'person_id' END, CASE WHEN title_id IS NULL THEN 'title_id' END,
        CASE WHEN personal_code IS NULL THEN 'personal_code' END, CASE WHEN passport_id IS NULL THEN 'passport_id' END]) AS c FROM staff)
) WHERE column_name IS NOT NULL
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'offers' AS table_name, offer_id AS row_key, 'foreign_key' AS rule, 'product_id' AS column_name, product_id AS ref_value,
       'products' AS parent_table, false AS unchecked_at_source, '23503' AS error_code
FROM offers WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT 'packs', pack_id, 'foreign_key', 'product_id', product_id, 'products', false, '23503'
FROM packs WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT 'buyers', buyer_id, 'foreign_key', 'person_id', person_id, 'persons', false, '23503'
FROM buyers WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT person_id FROM persons)
UNION ALL SELECT 'staff', staff_id, 'foreign_key', 'title_id', title_id, 'job_titles', false, '23503'
FROM staff WHERE title_id IS NOT NULL AND title_id NOT IN (SELECT title_id FROM job_titles)
UNION ALL SELECT 'staff', staff_id, 'foreign_key', 'person_id', person_id, 'persons', false, '23503'
FROM staff WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT person_id FROM persons)
UNION ALL SELECT 'shifts', shift_id, 'foreign_key', 'staff_id', staff_id, 'staff', false, '23503'
FROM shifts WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT staff_id FROM staff)
UNION ALL SELECT 'deliveries', delivery_id, 'foreign_key', 'offer_id', offer_id, 'offers', false, '23503'
FROM deliveries WHERE offer_id IS NOT NULL AND offer_id NOT IN (SELECT offer_id FROM offers)
UNION ALL SELECT 'deliveries', delivery_id, 'foreign_key', 'pack_id', pack_id, 'packs', false, '23503'
FROM deliveries WHERE pack_id IS NOT NULL AND pack_id NOT IN (SELECT pack_id FROM packs)
UNION ALL SELECT 'receipts', receipt_id, 'foreign_key', 'shift_id', shift_id, 'shifts', false, '23503'
FROM receipts WHERE shift_id IS NOT NULL AND shift_id NOT IN (SELECT shift_id FROM shifts)
UNION ALL SELECT 'receipts', receipt_id, 'foreign_key', 'person_id', person_id, 'persons', false, '23503'
FROM receipts WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT person_id FROM persons)
UNION ALL SELECT 'receipt_lines', line_id, 'foreign_key', 'receipt_id', receipt_id, 'receipts', true, '23503'
FROM receipt_lines WHERE receipt_id IS NOT NULL AND receipt_id NOT IN (SELECT receipt_id FROM receipts)
UNION ALL SELECT 'receipt_lines', line_id, 'foreign_key', 'pack_id', pack_id, 'packs', true, '23503'
FROM receipt_lines WHERE pack_id IS NOT NULL AND pack_id NOT IN (SELECT pack_id FROM packs)
"""
