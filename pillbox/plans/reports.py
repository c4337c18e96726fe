"""Supply and sales reports, their footers and labelled export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import Tables, read_tables
from ..functions.time import format_datetime
from ..lineage import keep
from ..operators.relational import filter_period, left_join_keyed, period_bounds
from ..operators.sales import sale_totals
from ..session import new_run_dir


def whole_period(table: DataFrame, column: str) -> tuple[dt.date, dt.date]:
    """From a table's first day to the day after its last, so that both count in full."""
    day = F.col(column).cast("date")
    first, last = table.agg(F.min(day), F.max(day)).first()
    return (first, last + dt.timedelta(days=1)) if first else (dt.date(1970, 1, 1), dt.date(1970, 1, 2))


def supply_report(tables: Tables, start, end) -> DataFrame:
    """Spend per offer over a period (both days included).

    Deliveries are counted per offer first -- one partial aggregate over the
    largest table -- and only the per-offer counts meet the offers and
    products catalogue.  Spend uses the offer's current wholesale price and
    the offer's product, not the pack's.
    """
    s, e = period_bounds(start, end)
    counts = (tables["deliveries"].where(F.col("delivered_on").between(F.lit(s), F.lit(e)))
              .groupBy("offer_id").agg(F.count(F.lit(1)).alias("deliveries")))
    offers = tables["offers"].select("offer_id", "product_id", "supplier_name", "wholesale_price")
    products = tables["products"].select("product_id", "name", "manufacturer")
    df = counts.join(offers, "offer_id", "inner").join(products, "product_id", "inner")
    spend = (F.col("wholesale_price") * F.col("deliveries")).cast("decimal(38,2)")
    return df.select("offer_id", "supplier_name", "wholesale_price", "name", "manufacturer", "deliveries",
                     spend.alias("spend"))


def supply_report_total(tables: Tables, start, end) -> DataFrame:
    """The supply report followed by its grand-total row (spend 0 when empty)."""
    report = supply_report(tables, start, end).drop("deliveries")
    rows = report.select(F.lit(False).alias("is_total"), *report.columns)
    total = report.agg(F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(38,2)").alias("spend")).select(
        F.lit(True).alias("is_total"), F.lit(None).cast("bigint").alias("offer_id"),
        F.lit(None).cast("string").alias("supplier_name"),
        F.lit(None).cast("decimal(18,2)").alias("wholesale_price"),
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("manufacturer"), "spend")
    return rows.unionByName(total)


def sales_report(tables: Tables, start, end) -> DataFrame:
    """Every pack sold in a period with receipt, time, total, buyer and product.

    The period compares a timestamp with two dates (end day only at midnight).
    Only the period's lines, and only their packs' deliveries, are totalled.
    """
    receipts = filter_period(tables["receipts"], "sold_at", start, end)
    lines = tables["receipt_lines"].select("line_id", "receipt_id", "pack_id").join(
        receipts.select("receipt_id"), "receipt_id", "left_semi")
    deliveries = tables["deliveries"].join(lines.select("pack_id"), "pack_id", "left_semi")
    totals = sale_totals(tables.replaced(receipts=receipts, receipt_lines=lines, deliveries=deliveries)).select("receipt_id", "total")
    persons = tables["persons"].select("person_id", F.col("person_id").cast("string").alias("known_id"),
                                       "last_name", "first_name", "middle_name")
    packs = tables["packs"].select("pack_id", "product_id")
    products = tables["products"].select("product_id", "name", "manufacturer", "dosage", "prescription_only")
    # Names join the receipts, which are fewer than the lines, so a line is shuffled with the text of its product only.
    sold = left_join_keyed(receipts.select("receipt_id", "sold_at", "person_id"), persons, "person_id").join(totals, "receipt_id", "left")
    df = lines.join(packs, "pack_id", "inner").join(products, "product_id", "inner").join(sold, "receipt_id", "inner")

    def name(c: str):
        return F.coalesce(F.col(c), F.lit("-")).alias(c)

    return df.select("line_id", "receipt_id", "sold_at", "total", F.coalesce("known_id", F.lit("-")).alias("person_id"),
                     name("last_name"), name("first_name"), name("middle_name"),
                     "name", "manufacturer", "dosage", "prescription_only", "pack_id")


def sales_report_total(tables: Tables, start, end) -> DataFrame:
    """The report footer: line_sum counts a receipt once per line, as the
    original footer does; revenue counts each receipt once."""
    report = sales_report(tables, start, end)
    per_receipt = report.groupBy("receipt_id").agg(F.first("total").alias("total"),
                                                   F.count(F.lit(1)).alias("rows"))
    return per_receipt.agg(
        F.coalesce(F.sum(F.col("total") * F.col("rows")), F.lit(0)).cast("decimal(38,6)").alias("line_sum"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(38,6)").alias("revenue"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("report_rows"),
        F.count(F.lit(1)).alias("receipts"),
    )


def export_lines(report: DataFrame, labels: dict[str, str], total_column: str | None = None,
                 total_text: dict[str, str] | None = None, order: tuple[str, ...] = ()) -> DataFrame:
    """A report as labelled text lines in order: part ('labels', 'line' or 'total') and cells.

    `labels` maps column names to labels, in output order.  The total line
    holds the sum of `total_column` and the words of `total_text` in their
    columns.  The lines are sorted by the report's columns in `order`, over many tasks
    if there are many.  The sorted report is cached: the lines and their total come
    from it, so the report is computed once, and sorted before it is turned into texts.
    """
    types = {f.name: f.dataType for f in report.schema}
    report = keep((report.orderBy(*order) if order else report).select(*dict.fromkeys([*labels, *order])))

    def text(c: str):
        return format_datetime(F.col(c)) if types[c].typeName().startswith("timestamp") else F.col(c).cast("string")

    def row(part: str, cells: list) -> list:
        return [F.lit(part).alias("part"), F.array(*[F.coalesce(c, F.lit("")) for c in cells]).alias("cells")]

    # A union keeps the order of its parts.
    lines = (report.sparkSession.range(1).select(*row("labels", [F.lit(x) for x in labels.values()]))
             .unionByName(report.select(*row("line", [text(c) for c in labels]))))
    if total_column:
        scale = getattr(types[total_column], "scale", 0)
        total = report.agg(F.coalesce(F.sum(total_column), F.lit(0)).cast(f"decimal(38,{scale})").cast("string").alias("total"))
        words = total_text or {}
        lines = lines.unionByName(total.select(*row("total", [
            F.col("total") if c == total_column else F.lit(words.get(c, "")) for c in labels])))
    return lines


def write_export(lines: DataFrame, columns: int, path: str) -> None:
    """Write export lines as CSV parts that, put together in name order, make one file: labels first, total last."""
    (lines.select(*[F.col("cells")[i].alias(f"c{i}") for i in range(columns)])
     .write.mode("error").option("emptyValue", "").csv(path))


SUPPLY_LABELS = {"offer_id": "ИД Поставщика", "supplier_name": "Название Поставщика", "wholesale_price": "Оптовая Цена",
                 "name": "Название Каталога", "manufacturer": "Производитель", "spend": "Сумма Расходов"}
SALES_LABELS = {"sold_at": "Время Продажи", "total": "Сумма Продажи", "person_id": "ИД Персоны", "last_name": "Фамилия",
                "first_name": "Имя", "middle_name": "Отчество", "name": "Название", "manufacturer": "Производитель",
                "dosage": "Дозировка", "prescription_only": "По_Рецепту", "pack_id": "ИД Лекарства"}


def export_reports(tables: Tables, supply_period: tuple, sales_period: tuple, folder: str) -> DataFrame:
    """Write the supply and the sales report for the office; returns their lines (report, part, cells)."""
    exports = {
        "supply": (SUPPLY_LABELS, export_lines(supply_report(tables, *supply_period), SUPPLY_LABELS, "spend",
                                               {"manufacturer": "Итого"}, ("offer_id",))),
        "sales": (SALES_LABELS, export_lines(sales_report(tables, *sales_period), SALES_LABELS, "total",
                                             order=("sold_at", "line_id")))}
    written = []
    for name, (labels, lines) in exports.items():
        write_export(lines, len(labels), f"{folder}/{name}")
        written.append(lines.select(F.lit(name).alias("report"), "part", "cells"))
    return written[0].unionByName(written[1])


def export_reports_job(spark: SparkSession, root: str) -> DataFrame:
    tables = read_tables(spark, root)
    return export_reports(tables, whole_period(tables["deliveries"], "delivered_on"),
                          whole_period(tables["receipts"], "sold_at"), new_run_dir(spark, "export_reports"))


def supply_report_job(spark: SparkSession, root: str) -> DataFrame:
    tables = read_tables(spark, root)
    return supply_report(tables, *whole_period(tables["deliveries"], "delivered_on"))


def supply_report_total_job(spark: SparkSession, root: str) -> DataFrame:
    tables = read_tables(spark, root)
    return supply_report_total(tables, *whole_period(tables["deliveries"], "delivered_on"))


def sales_report_job(spark: SparkSession, root: str) -> DataFrame:
    tables = read_tables(spark, root)
    return sales_report(tables, *whole_period(tables["receipts"], "sold_at"))


def sales_report_total_job(spark: SparkSession, root: str) -> DataFrame:
    tables = read_tables(spark, root)
    return sales_report_total(tables, *whole_period(tables["receipts"], "sold_at"))


# The same results written as SQL for DuckDB over the stored tables (whole-history period); the tests compare them.
SUPPLY_REPORT_SQL = """
SELECT d.offer_id, o.supplier_name, o.wholesale_price, p.name, p.manufacturer,
       count(*) AS deliveries, CAST(o.wholesale_price * count(*) AS DECIMAL(38,2)) AS spend
FROM deliveries d JOIN offers o ON o.offer_id = d.offer_id JOIN products p ON p.product_id = o.product_id
WHERE d.delivered_on BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
GROUP BY d.offer_id, o.supplier_name, o.wholesale_price, p.name, p.manufacturer
"""

SUPPLY_REPORT_TOTAL_SQL = f"""
WITH r AS ({SUPPLY_REPORT_SQL})
SELECT false AS is_total, offer_id, supplier_name, wholesale_price, name, manufacturer, spend FROM r
UNION ALL SELECT true, NULL, NULL, NULL, NULL, NULL, coalesce(sum(spend), 0) FROM r
"""

SALE_TOTALS_SQL = """
WITH pv AS (SELECT pack_id, sum(retail_price) AS v FROM deliveries GROUP BY pack_id),
g AS (SELECT l.receipt_id, sum(pv.v) AS gross FROM receipt_lines l JOIN pv USING (pack_id) GROUP BY l.receipt_id),
b AS (SELECT person_id, arg_min(discount_pct, buyer_id) AS d FROM buyers WHERE person_id IS NOT NULL GROUP BY person_id)
SELECT r.receipt_id, CAST(g.gross AS DECIMAL(24,2)) AS gross,
       CASE WHEN r.person_id IS NOT NULL THEN b.d END AS discount_pct,
       CASE WHEN r.person_id IS NULL THEN CAST(g.gross AS DECIMAL(24,6))
            ELSE CAST(CAST(g.gross AS DECIMAL(24,2)) * (100 - b.d) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(24,6))
       END AS total
FROM receipts r LEFT JOIN g USING (receipt_id) LEFT JOIN b ON b.person_id = r.person_id
"""

SALES_REPORT_SQL = f"""
WITH t AS ({SALE_TOTALS_SQL})
SELECT l.line_id, r.receipt_id, r.sold_at, t.total, coalesce(CAST(pe.person_id AS VARCHAR), '-') AS person_id,
       coalesce(pe.last_name, '-') AS last_name, coalesce(pe.first_name, '-') AS first_name,
       coalesce(pe.middle_name, '-') AS middle_name, p.name, p.manufacturer, p.dosage, p.prescription_only,
       l.pack_id
FROM receipts r JOIN receipt_lines l ON l.receipt_id = r.receipt_id
JOIN packs k ON k.pack_id = l.pack_id JOIN products p ON p.product_id = k.product_id
LEFT JOIN t ON t.receipt_id = r.receipt_id LEFT JOIN persons pe ON pe.person_id = r.person_id
WHERE r.sold_at >= TIMESTAMP '2023-01-01 00:00:00' AND r.sold_at <= TIMESTAMP '2024-12-31 00:00:00'
"""

SALES_REPORT_TOTAL_SQL = f"""
WITH rep AS ({SALES_REPORT_SQL}),
pr AS (SELECT receipt_id, any_value(total) AS total, count(*) AS n FROM rep GROUP BY receipt_id)
SELECT CAST(coalesce(sum(CAST(total AS DECIMAL(24,6)) * CAST(n AS DECIMAL(12,0))), 0) AS DECIMAL(38,6)) AS line_sum,
       CAST(coalesce(sum(total), 0) AS DECIMAL(38,6)) AS revenue,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS report_rows, count(*) AS receipts
FROM pr
"""
