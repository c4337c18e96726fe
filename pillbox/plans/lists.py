"""List browsing and display jobs: scans, filters, search, sorting, lookups and
the text forms the screens and exports show."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import Tables, read_tables
from ..functions.money import apply_discount
from ..functions.text import format_template, is_valid_phone, normalize_phone
from ..functions.time import elapsed_seconds, format_date, format_datetime, format_datetime_exact, format_elapsed
from ..operators import relational as rel
from ..session import new_run_dir
from ..sources import requests as rq
from .reports import whole_period


def shift_durations(tables: Tables) -> DataFrame:
    """How long each closed shift lasted, in seconds and as 'DD:HH:MM:SS'."""
    s = tables["shifts"].where(F.col("ended_at").isNotNull())
    secs = elapsed_seconds(F.col("started_at"), F.col("ended_at"))
    return s.select("shift_id", secs.alias("seconds")).withColumn("elapsed", format_elapsed(F.col("seconds")))


def receipt_time_texts(tables: Tables) -> DataFrame:
    """Receipt times as the report texts: date and 24-hour date-time."""
    r = tables["receipts"]
    return r.select("receipt_id", format_date(F.col("sold_at")).alias("sold_on"),
                    format_datetime(F.col("sold_at")).alias("sold_at_text"))


def product_labels(tables: Tables, template: str = "* (*)$*") -> DataFrame:
    """Shelf labels: the template filled with name, manufacturer and dosage."""
    p = tables["products"]
    return p.select("product_id", format_template(template, F.col("name"), F.col("manufacturer"),
                                                  F.col("dosage")).alias("label"))


def offer_discounts(tables: Tables, pct: Decimal | None = Decimal("10")) -> DataFrame:
    """Each offer's wholesale price with a percent taken off, exactly."""
    o = tables["offers"]
    p = F.lit(pct).cast("decimal(7,2)")
    return o.select("offer_id", "wholesale_price", p.alias("pct"),
                    apply_discount(F.col("wholesale_price"), p).alias("discounted"))


def phone_check(tables: Tables) -> DataFrame:
    """Each person's phone cleaned as the entry mask does, and whether it is valid."""
    p = tables["persons"].select("person_id", "phone").withColumn("normalized", normalize_phone(F.col("phone")))
    return p.withColumn("valid", is_valid_phone(F.col("normalized")))


def receipt_json_rows(tables: Tables) -> DataFrame:
    """Receipts as compact JSON objects with nulls kept, for downstream systems."""
    r = tables["receipts"]
    body = F.struct("receipt_id", format_datetime_exact(F.col("sold_at")).alias("sold_at"), "person_id", "shift_id")
    return r.select("receipt_id", F.to_json(body, {"ignoreNullFields": "false"}).alias("json_text"))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write the json_text column of `df` as a JSON-lines folder."""
    df.select("json_text").write.mode("error").text(path)


def receipt_buyer_lookup(tables: Tables) -> DataFrame:
    """Each receipt with the discount and id of its person's lowest-id buyer row."""
    r = tables["receipts"].select("receipt_id", "person_id")
    out = rel.lookup_expand(r, tables["buyers"], "person_id", "buyer_id", ["buyer_id", "discount_pct"])
    return out.select("receipt_id", "person_id", "buyer_id", "discount_pct")


def scan_table_job(spark: SparkSession, root: str) -> DataFrame:
    return rel.scan_table(read_tables(spark, root), "offers")


def filter_by_attributes_job(spark: SparkSession, root: str) -> DataFrame:
    return rel.filter_by_attributes(read_tables(spark, root), "packs", {"in_stock": "true", "product_id": "1"})


def filter_period_job(spark: SparkSession, root: str) -> DataFrame:
    receipts = read_tables(spark, root)["receipts"]
    return rel.filter_period(receipts, "sold_at", *whole_period(receipts, "sold_at"))


def search_column_job(spark: SparkSession, root: str) -> DataFrame:
    return rel.search_column(read_tables(spark, root)["persons"], "last_name", " ОВА ")


def sort_rows_job(spark: SparkSession, root: str) -> DataFrame:
    products = read_tables(spark, root)["products"].select("product_id", "dosage")
    return rel.sort_positions(products, "dosage", ["product_id"])


def lookup_expand_job(spark: SparkSession, root: str) -> DataFrame:
    return receipt_buyer_lookup(read_tables(spark, root))


def join_filter_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root)
    return rel.join_filter(t["persons"], t["buyers"], "person_id", "discount_pct", Decimal("10"))


def format_datetime_job(spark: SparkSession, root: str) -> DataFrame:
    return receipt_time_texts(read_tables(spark, root))


def format_template_job(spark: SparkSession, root: str) -> DataFrame:
    return product_labels(read_tables(spark, root))


def apply_discount_job(spark: SparkSession, root: str) -> DataFrame:
    return offer_discounts(read_tables(spark, root))


def normalize_phone_job(spark: SparkSession, root: str) -> DataFrame:
    return phone_check(read_tables(spark, root))


def shift_durations_job(spark: SparkSession, root: str) -> DataFrame:
    return shift_durations(read_tables(spark, root))


def to_json_rows_job(spark: SparkSession, root: str) -> DataFrame:
    rows = receipt_json_rows(read_tables(spark, root))
    out = new_run_dir(spark, "to_json_rows") + "/receipts"
    write_json_lines(rows, out)
    return rows


def dedupe_requests_job(spark: SparkSession, root: str) -> DataFrame:
    deduped = rq.dedupe(read_tables(spark, root)["api_requests"])
    out = new_run_dir(spark, "dedupe_requests") + "/api_requests"
    deduped.write.mode("error").parquet(out)
    return spark.read.parquet(out)


def parse_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return rq.parse_sale_requests(read_tables(spark, root)["api_requests"])


# The same results written as SQL for DuckDB over the stored tables; the tests compare them.
SCAN_TABLE_SQL = "SELECT * FROM offers"

FILTER_BY_ATTRIBUTES_SQL = "SELECT * FROM packs WHERE in_stock = true AND product_id = 1"

FILTER_PERIOD_SQL = """
SELECT * FROM receipts
WHERE sold_at >= TIMESTAMP '2023-01-01 00:00:00' AND sold_at <= TIMESTAMP '2024-12-31 00:00:00'
"""

SEARCH_COLUMN_SQL = "SELECT * FROM persons WHERE contains(lower(last_name), lower('ОВА'))"

LOOKUP_EXPAND_SQL = """
WITH b AS (SELECT person_id, min(buyer_id) AS buyer_id, arg_min(discount_pct, buyer_id) AS discount_pct
           FROM buyers WHERE person_id IS NOT NULL GROUP BY person_id)
SELECT r.receipt_id, r.person_id, b.buyer_id, b.discount_pct FROM receipts r LEFT JOIN b USING (person_id)
"""

JOIN_FILTER_SQL = """
SELECT p.* FROM persons p JOIN buyers b ON b.person_id = p.person_id WHERE b.discount_pct = 10
"""

FORMAT_DATETIME_SQL = """
SELECT receipt_id, strftime(sold_at, '%Y-%m-%d') AS sold_on, strftime(sold_at, '%Y-%m-%d %H:%M:%S') AS sold_at_text
FROM receipts
"""

APPLY_DISCOUNT_SQL = """
SELECT offer_id, wholesale_price, CAST(10 AS DECIMAL(7,2)) AS pct,
       CAST(wholesale_price * (100 - CAST(10 AS DECIMAL(7,2))) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(24,6)) AS discounted
FROM offers
"""

SHIFT_DURATIONS_SQL = """
WITH s AS (SELECT shift_id, CAST(epoch(ended_at) - epoch(started_at) AS BIGINT) AS seconds
           FROM shifts WHERE ended_at IS NOT NULL)
SELECT shift_id, seconds,
       (CASE WHEN seconds < 0 THEN '-' ELSE '' END) ||
       printf('%02d:%02d:%02d:%02d', abs(seconds) // 86400, (abs(seconds) % 86400) // 3600,
              (abs(seconds) % 3600) // 60, abs(seconds) % 60) AS elapsed
FROM s
"""

DEDUPE_REQUESTS_SQL = """
SELECT request_id, any_value(received_at) AS received_at, any_value(kind) AS kind, any_value(body) AS body,
       count(*) AS copies
FROM api_requests GROUP BY request_id
"""

FORMAT_TEMPLATE_SQL = """
SELECT product_id, coalesce(name, '') || ' (' || coalesce(manufacturer, '') || ')' || chr(10) || coalesce(dosage, '') AS label
FROM products
"""
