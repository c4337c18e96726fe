"""What products earn, where their packs went, what sells together and what to order next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..catalog import Tables, read_tables
from ..functions.money import apply_discount
from ..operators.relational import first_per_key, left_join_keyed
from ..operators.sales import GROSS, sale_totals
from ..operators.supply import SUPPLY_CAP

PLANNING_DAY = dt.date(2024, 12, 1)


def product_profit_by_month(tables: Tables) -> DataFrame:
    """What each product earned per month: revenue after buyers' discounts less wholesale cost.

    Only lines whose receipt has a total and whose pack came on a known offer
    are valued; the others count in packs_sold alone.  Deliveries are reduced
    to one row per pack and lines to one per month and product.
    """
    received = tables["deliveries"].groupBy("pack_id").agg(
        F.sum("retail_price").alias("value"), F.min_by("offer_id", "delivery_id").alias("offer_id"))
    offers = tables["offers"].select("offer_id", F.col("wholesale_price").alias("cost"), F.lit(True).alias("known"))
    receipts = (tables["receipts"].select("receipt_id", F.date_format("sold_at", "yyyy-MM").alias("sale_month"))
                .join(sale_totals(tables).select("receipt_id", "discount_pct", "total"), "receipt_id"))
    lines = (tables["receipt_lines"].select("receipt_id", "pack_id").join(receipts, "receipt_id")
             .join(tables["packs"].select("pack_id", "product_id"), "pack_id")
             .join(received, "pack_id", "left").join(offers, "offer_id", "left"))
    valued = F.col("total").isNotNull() & F.col("known")
    revenue = apply_discount(F.col("value").cast(GROSS), F.coalesce("discount_pct", F.lit(0).cast("decimal(7,2)")))
    sums = lines.groupBy("sale_month", "product_id").agg(
        F.count(F.lit(1)).alias("packs_sold"), F.count(F.when(valued, 1)).alias("valued_packs"),
        F.coalesce(F.sum(F.when(valued, revenue)), F.lit(0)).cast("decimal(38,6)").alias("revenue"),
        F.coalesce(F.sum(F.when(valued, F.col("cost"))), F.lit(0)).cast("decimal(38,2)").alias("cost"))
    return sums.withColumn("profit", (F.col("revenue") - F.col("cost")).cast("decimal(38,6)"))


def recall_trace(tables: Tables, product_id: int | None = None, made_from: dt.date | None = None,
                 made_to: dt.date | None = None) -> DataFrame:
    """Each recalled pack with its supplier, whether it is on the shelf, and the buyer to warn.

    A pack on several receipt lines has a row for each.  Parameters left out do not restrict.
    """
    packs = tables["packs"].select("pack_id", "serial", "product_id", "in_stock", "made_on")
    for value, condition in ((product_id, F.col("product_id") == product_id), (made_from, F.col("made_on") >= F.lit(made_from)),
                             (made_to, F.col("made_on") <= F.lit(made_to))):
        packs = packs if value is None else packs.where(condition)
    suppliers = (first_per_key(tables["deliveries"], "pack_id", "delivery_id", ["offer_id"]).select("pack_id", "offer_id")
                 .join(tables["offers"].select("offer_id", "supplier_name"), "offer_id").drop("offer_id"))
    sales = tables["receipt_lines"].select("line_id", "receipt_id", "pack_id").join(
        tables["receipts"].select("receipt_id", "sold_at", "person_id"), "receipt_id").drop("receipt_id")
    persons = tables["persons"].select("person_id", "last_name", "first_name", "phone")
    traced = left_join_keyed(packs.join(suppliers, "pack_id", "left").join(sales, "pack_id", "left"), persons, "person_id")
    status = F.when(F.col("line_id").isNotNull(), "sold").when(F.col("in_stock"), "on_shelf").otherwise("missing")
    return traced.select("pack_id", "serial", "product_id", "supplier_name", status.alias("status"), "line_id", "sold_at",
                         "person_id", "last_name", "first_name", "phone")


def products_bought_together(tables: Tables) -> DataFrame:
    """Pairs of products that share a receipt, and how much more often than by chance (lift).

    Pairs are formed within single receipts, which hold few products, and counted before the shuffle."""
    held = (tables["receipt_lines"].select("receipt_id", "pack_id")
            .join(tables["receipts"].select("receipt_id"), "receipt_id", "left_semi")
            .join(tables["packs"].select("pack_id", "product_id"), "pack_id").where("product_id is not null")
            .select("receipt_id", "product_id").distinct())
    receipts = held.select("receipt_id").distinct().count()
    per_product = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = (held.withColumnRenamed("product_id", "product_a").join(held.withColumnRenamed("product_id", "product_b"), "receipt_id")
             .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together")))
    a, b = (per_product.select(F.col("product_id").alias(f"product_{x}"), F.col("n").alias(f"receipts_{x}")) for x in "ab")
    lift = F.col("together") * F.lit(float(receipts)) / (F.col("receipts_a").cast("double") * F.col("receipts_b"))
    return pairs.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "receipts_a", "receipts_b", "together", lift.alias("lift"))


def supply_order_plan(tables: Tables, as_of: dt.date = PLANNING_DAY, days: int = 90) -> DataFrame:
    """How many packs of each product to order from which offer to cover the coming days.

    Need is the last `days` days' sales less the stock that lasts as long
    again.  Offers fill it cheapest first; what none can cover has a row
    without an offer.
    """
    since, until = ((as_of - dt.timedelta(days=n)).isoformat() for n in (days, 0))
    recent = tables["receipts"].where(
        (F.col("sold_at") >= F.lit(since).cast("timestamp_ntz")) & (F.col("sold_at") < F.lit(until).cast("timestamp_ntz")))
    packs = tables["packs"].select("pack_id", "product_id")
    demand = (tables["receipt_lines"].select("receipt_id", "pack_id").join(recent.select("receipt_id"), "receipt_id")
              .join(packs, "pack_id").groupBy("product_id").agg(F.count(F.lit(1)).alias("demand")))
    stock = (tables["packs"].where(F.col("in_stock") & (F.col("expires_on") >= F.lit(as_of + dt.timedelta(days=days))))
             .groupBy("product_id").agg(F.count(F.lit(1)).alias("stock")))
    needs = (tables["products"].select("product_id").distinct().join(demand, "product_id").join(stock, "product_id", "left")
             .select("product_id", (F.col("demand") - F.coalesce("stock", F.lit(0))).alias("need")).where("need > 0"))
    cheapest = Window.partitionBy("product_id").orderBy("wholesale_price", "offer_id").rowsBetween(Window.unboundedPreceding, -1)
    offers = (tables["offers"].where("wholesale_price > 0 and quantity > 0")
              .withColumn("most", F.least("quantity", F.lit(SUPPLY_CAP)).cast("bigint"))
              .withColumn("before", F.coalesce(F.sum("most").over(cheapest), F.lit(0)))
              .select("product_id", "offer_id", "wholesale_price", "most", "before"))
    ordered = (needs.join(offers, "product_id").where("before < need")
               .withColumn("packs", F.least("most", F.col("need") - F.col("before")))
               .select("product_id", "offer_id", "packs", (F.col("wholesale_price") * F.col("packs")).cast("decimal(38,2)").alias("cost")))
    covered = offers.groupBy("product_id").agg(F.sum("most").alias("covered"))
    short = (needs.join(covered, "product_id", "left").withColumn("packs", F.col("need") - F.coalesce("covered", F.lit(0)))
             .where("packs > 0").select("product_id", F.lit(None).cast("bigint").alias("offer_id"), "packs",
                                        F.lit(None).cast("decimal(38,2)").alias("cost")))
    return ordered.unionByName(short)


def product_profit_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return product_profit_by_month(read_tables(spark, root))


def recall_trace_job(spark: SparkSession, root: str) -> DataFrame:
    return recall_trace(read_tables(spark, root))


def products_bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    return products_bought_together(read_tables(spark, root))


def supply_order_plan_job(spark: SparkSession, root: str) -> DataFrame:
    return supply_order_plan(read_tables(spark, root))


# The same results written as SQL for DuckDB over the stored tables; the tests compare them.
PRODUCT_PROFIT_BY_MONTH_SQL = """
WITH pv AS (SELECT pack_id, sum(retail_price) AS value, arg_min(offer_id, delivery_id) AS offer_id FROM deliveries GROUP BY 1),
b AS (SELECT person_id, arg_min(struct_pack(d := discount_pct), buyer_id).d AS d FROM buyers WHERE person_id IS NOT NULL GROUP BY 1),
g AS (SELECT l.receipt_id, sum(value) AS gross FROM receipt_lines l JOIN pv USING (pack_id) GROUP BY 1),
x AS (SELECT strftime(r.sold_at, '%Y-%m') AS sale_month, k.product_id, o.wholesale_price,
             g.gross IS NOT NULL AND (r.person_id IS NULL OR b.d IS NOT NULL) AND o.offer_id IS NOT NULL AS valued,
             CAST(pv.value AS DECIMAL(24,2)) * (100 - coalesce(b.d, 0)) * CAST(0.01 AS DECIMAL(3,2)) AS revenue
      FROM receipt_lines l JOIN receipts r USING (receipt_id) JOIN packs k USING (pack_id) LEFT JOIN g USING (receipt_id)
      LEFT JOIN b ON b.person_id = r.person_id LEFT JOIN pv ON pv.pack_id = l.pack_id LEFT JOIN offers o ON o.offer_id = pv.offer_id)
SELECT sale_month, product_id, count(*) AS packs_sold, count(*) FILTER (valued) AS valued_packs,
       coalesce(sum(revenue) FILTER (valued), 0) AS revenue, coalesce(sum(wholesale_price) FILTER (valued), 0) AS cost,
       coalesce(sum(revenue) FILTER (valued), 0) - coalesce(sum(wholesale_price) FILTER (valued), 0) AS profit
FROM x GROUP BY 1, 2
"""

RECALL_TRACE_SQL = """
WITH f AS (SELECT pack_id, arg_min(offer_id, delivery_id) AS offer_id FROM deliveries GROUP BY 1),
s AS (SELECT l.pack_id, l.line_id, r.sold_at, r.person_id FROM receipt_lines l JOIN receipts r USING (receipt_id))
SELECT k.pack_id, k.serial, k.product_id, o.supplier_name,
       CASE WHEN s.line_id IS NOT NULL THEN 'sold' WHEN k.in_stock THEN 'on_shelf' ELSE 'missing' END AS status,
       s.line_id, s.sold_at, s.person_id, p.last_name, p.first_name, p.phone
FROM packs k LEFT JOIN f ON f.pack_id = k.pack_id LEFT JOIN offers o ON o.offer_id = f.offer_id
LEFT JOIN s ON s.pack_id = k.pack_id LEFT JOIN persons p ON p.person_id = s.person_id
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT l.receipt_id, k.product_id FROM receipt_lines l JOIN packs k USING (pack_id)
           WHERE l.receipt_id IN (SELECT receipt_id FROM receipts) AND k.product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM h GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, any_value(na.n) AS receipts_a, any_value(nb.n) AS receipts_b,
       count(*) AS together,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT receipt_id) FROM h) / (CAST(any_value(na.n) AS DOUBLE) * any_value(nb.n)) AS lift
FROM h a JOIN h b ON a.receipt_id = b.receipt_id AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id GROUP BY 1, 2
"""

SUPPLY_ORDER_PLAN_SQL = """
WITH d AS (SELECT k.product_id, count(*) AS n FROM receipt_lines l JOIN receipts r USING (receipt_id) JOIN packs k USING (pack_id)
           WHERE r.sold_at >= TIMESTAMP '2024-09-02' AND r.sold_at < TIMESTAMP '2024-12-01' GROUP BY 1),
s AS (SELECT product_id, count(*) AS n FROM packs WHERE in_stock AND expires_on >= DATE '2025-03-01' GROUP BY 1),
need AS (SELECT product_id, d.n - coalesce(s.n, 0) AS need FROM d LEFT JOIN s USING (product_id)
         WHERE product_id IN (SELECT product_id FROM products) AND d.n > coalesce(s.n, 0)),
o AS (SELECT *, least(quantity, 1000) AS most, sum(least(quantity, 1000)) OVER (PARTITION BY product_id
             ORDER BY wholesale_price, offer_id ROWS UNBOUNDED PRECEDING) AS upto
      FROM offers WHERE wholesale_price > 0 AND quantity > 0)
SELECT product_id, offer_id, CAST(least(most, need - upto + most) AS BIGINT) AS packs,
       wholesale_price * CAST(least(most, need - upto + most) AS BIGINT) AS cost
FROM need JOIN o USING (product_id) WHERE upto - most < need
UNION ALL
SELECT product_id, NULL, CAST(any_value(need) - coalesce(sum(most), 0) AS BIGINT), NULL
FROM need LEFT JOIN o USING (product_id) GROUP BY 1 HAVING any_value(need) > coalesce(sum(most), 0)
"""
