"""Making the store usable from SQL by name.

Registers temp views for the eleven stored tables and the lists, SQL table
functions for the two reports and SQL scalar functions for the two price
rules.  All are SQL, so queries over them are planned and optimised by
Catalyst like any other; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..catalog import STORED_TABLES, Tables, read_tables
from . import views

LIST_VIEWS = {
    "persons_with_discount": views.persons_with_discount,
    "stock_view": views.stock_view,
    "offer_view": views.offer_view,
    "buyer_view": views.buyer_view,
    "staff_view": views.staff_view,
}

PERIOD_GUARD = ("(CASE WHEN start_day IS NOT NULL AND end_day IS NOT NULL AND start_day < end_day THEN true "
                "ELSE raise_error('a period needs a start date before its end date') END)")

SUPPLY_REPORT_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION supply_report(start_day DATE, end_day DATE)
RETURNS TABLE (offer_id BIGINT, supplier_name STRING, wholesale_price DECIMAL(18,2), name STRING,
               manufacturer STRING, deliveries BIGINT, spend DECIMAL(38,2))
RETURN
SELECT c.offer_id, o.supplier_name, o.wholesale_price, p.name, p.manufacturer, c.deliveries,
       CAST(o.wholesale_price * c.deliveries AS DECIMAL(38,2)) AS spend
FROM (SELECT offer_id, count(*) AS deliveries FROM deliveries
      WHERE {PERIOD_GUARD} AND delivered_on BETWEEN start_day AND end_day
      GROUP BY offer_id) c
JOIN offers o ON o.offer_id = c.offer_id
JOIN products p ON p.product_id = o.product_id
"""

SALES_REPORT_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION sales_report(start_day DATE, end_day DATE)
RETURNS TABLE (line_id BIGINT, receipt_id BIGINT, sold_at TIMESTAMP_NTZ, total DECIMAL(24,6), person_id STRING,
               last_name STRING, first_name STRING, middle_name STRING, name STRING, manufacturer STRING,
               dosage STRING, prescription_only BOOLEAN, pack_id BIGINT)
RETURN
WITH r AS (SELECT receipt_id, sold_at, person_id FROM receipts
           WHERE {PERIOD_GUARD}
             AND sold_at >= CAST(start_day AS TIMESTAMP_NTZ) AND sold_at <= CAST(end_day AS TIMESTAMP_NTZ)),
pv AS (SELECT pack_id, sum(retail_price) AS v FROM deliveries GROUP BY pack_id),
g AS (SELECT l.receipt_id, sum(pv.v) AS gross FROM receipt_lines l JOIN r ON r.receipt_id = l.receipt_id
      JOIN pv ON pv.pack_id = l.pack_id GROUP BY l.receipt_id),
b AS (SELECT person_id, min_by(discount_pct, buyer_id) AS d FROM buyers WHERE person_id IS NOT NULL GROUP BY person_id),
t AS (SELECT r.receipt_id,
             CASE WHEN r.person_id IS NULL THEN CAST(g.gross AS DECIMAL(24,6))
                  ELSE CAST(CAST(g.gross AS DECIMAL(24,2)) * (100 - b.d) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(24,6))
             END AS total
      FROM r LEFT JOIN g ON g.receipt_id = r.receipt_id LEFT JOIN b ON b.person_id = r.person_id)
SELECT l.line_id, r.receipt_id, r.sold_at, t.total, coalesce(CAST(pe.person_id AS STRING), '-'),
       coalesce(pe.last_name, '-'), coalesce(pe.first_name, '-'), coalesce(pe.middle_name, '-'),
       p.name, p.manufacturer, p.dosage, p.prescription_only, l.pack_id
FROM r JOIN receipt_lines l ON l.receipt_id = r.receipt_id
JOIN packs k ON k.pack_id = l.pack_id
JOIN products p ON p.product_id = k.product_id
LEFT JOIN t ON t.receipt_id = r.receipt_id
LEFT JOIN persons pe ON pe.person_id = r.person_id
"""

RETAIL_PRICE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION retail_price(wholesale DECIMAL(18,2), markup DECIMAL(7,2))
RETURNS DECIMAL(18,2)
RETURN CAST(round(wholesale * (100 + coalesce(markup, 0)) * CAST(0.01 AS DECIMAL(3,2)), 2) AS DECIMAL(18,2))
"""

APPLY_DISCOUNT_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION apply_discount(amount DECIMAL(24,2), pct DECIMAL(7,2))
RETURNS DECIMAL(24,6)
RETURN CAST(amount * (100 - pct) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(24,6))
"""


def register_sql(spark: SparkSession, tables: Tables) -> DataFrame:
    """Register every table, list, report and price function; return (name, kind) rows."""
    registered = []
    for name in STORED_TABLES:
        tables[name].createOrReplaceTempView(name)
        registered.append((name, "table"))
    for name, build in LIST_VIEWS.items():
        build(tables).createOrReplaceTempView(name)
        registered.append((name, "view"))
    for name, ddl in (("supply_report", SUPPLY_REPORT_FUNCTION), ("sales_report", SALES_REPORT_FUNCTION)):
        spark.sql(ddl)
        registered.append((name, "table_function"))
    for name, ddl in (("retail_price", RETAIL_PRICE_FUNCTION), ("apply_discount", APPLY_DISCOUNT_FUNCTION)):
        spark.sql(ddl)
        registered.append((name, "function"))
    return spark.createDataFrame(registered, "name string, kind string")


def register_sql_job(spark: SparkSession, root: str) -> DataFrame:
    return register_sql(spark, read_tables(spark, root))
