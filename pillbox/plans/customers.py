"""What receipts tell about customers: who comes back, whose medicine runs out, whose discounts look odd."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import Tables, read_tables
from ..operators.sales import sale_totals
from .analytics import SALE_TOTALS_SQL

AS_OF = dt.date(2024, 12, 1)


def buyer_retention(tables: Tables) -> DataFrame:
    """How many of the persons first seen in each month have a receipt in each later month.

    A person's months are gathered first, so one shuffle by person carries a row per
    person and month at most; all that follows is as small as the calendar.
    """
    month = F.year("sold_at") * 12 + F.month("sold_at") - 1
    months = tables["receipts"].where("person_id is not null").select("person_id", month.alias("month"))
    persons = months.groupBy("person_id").agg(F.collect_set("month").alias("months")).withColumn("first", F.array_min("months"))
    active = (persons.select("first", F.explode("months").alias("month"))
              .groupBy("first", "month").agg(F.count(F.lit(1)).alias("active")))
    # Every calendar month up to the last one, also those in which nobody came back.
    won = active.where(F.col("month") == F.col("first")).select("first", F.col("active").alias("buyers"))
    last = active.agg(F.max("month")).scalar()
    grid = won.select("first", "buyers", F.explode(F.sequence("first", last)).alias("month"))
    returned = F.coalesce("active", F.lit(0)).cast("bigint")
    return grid.join(active, ["first", "month"], "left").select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("first_month"),
        (F.col("month") - F.col("first")).cast("int").alias("months_later"), "buyers", returned.alias("active"),
        (returned / F.col("buyers")).alias("active_share"))


def discount_misuse(tables: Tables, uses: int = 2) -> DataFrame:
    """Per shift and person: discounts that went to the shift's own staff member, or to the
    same buyer on at least `uses` receipts.  Only receipts on which a discount was given count."""
    given = sale_totals(tables).where("gross > total").select("receipt_id", (F.col("gross") - F.col("total")).alias("discount"))
    receipts = tables["receipts"].where("person_id is not null")
    used = receipts.join(given, "receipt_id").groupBy("shift_id", "person_id").agg(
        F.count(F.lit(1)).alias("receipts"), F.min("sold_at").alias("first_at"), F.max("sold_at").alias("last_at"),
        F.sum("discount").cast("decimal(38,6)").alias("discount_sum"))
    staff = tables["staff"].select("staff_id", F.col("person_id").alias("_self"))
    own = F.coalesce(F.col("_self") == F.col("person_id"), F.lit(False))
    return (used.join(tables["shifts"].select("shift_id", "staff_id"), "shift_id").join(staff, "staff_id", "left")
            .withColumn("own", own).where(F.col("own") | (F.col("receipts") >= uses))
            .select("shift_id", "staff_id", "person_id", "own", "receipts", "first_at", "last_at", "discount_sum"))


def refill_reminders(tables: Tables, as_of: dt.date = AS_OF, days: int = 30) -> DataFrame:
    """Persons whose regular medicine runs out within `days` days, judged by the days between their purchases.

    A product is regular for a person who bought it on three days or more.  Stock is
    counted per product and day of the period first, so no reminder meets single packs.
    """
    receipts = tables["receipts"].where(F.col("person_id").isNotNull() & (F.col("sold_at") < F.lit(as_of)))
    bought = (tables["receipt_lines"].select("receipt_id", "pack_id")
              .join(receipts.select("receipt_id", "person_id", F.to_date("sold_at").alias("day")), "receipt_id")
              .join(tables["packs"].select("pack_id", "product_id"), "pack_id")
              .select("person_id", "product_id", "day").distinct())
    regular = bought.groupBy("person_id", "product_id").agg(
        F.count(F.lit(1)).alias("purchase_days"), F.min("day").alias("first_on"), F.max("day").alias("last_on"))
    interval = F.datediff("last_on", "first_on") / (F.col("purchase_days") - 1)
    end = as_of + dt.timedelta(days=days)
    due = (regular.where("purchase_days >= 3").withColumn("interval_days", interval)
           .withColumn("due_on", F.date_add("last_on", F.floor(F.col("interval_days") + 0.5).cast("int")))
           .where((F.col("due_on") >= F.lit(as_of)) & (F.col("due_on") < F.lit(end))))

    # Packs that outlast the period count for its last day.
    lasts = F.least("expires_on", F.lit(end - dt.timedelta(days=1)))
    ready = (tables["packs"].where(F.col("in_stock") & (F.col("expires_on") >= F.lit(as_of)))
             .groupBy("product_id", lasts.alias("until")).agg(F.count(F.lit(1)).alias("n"))
             .groupBy("product_id").agg(F.collect_list(F.struct("until", "n")).alias("stock")))
    usable = F.aggregate(F.filter("stock", lambda s: s["until"] >= F.col("due_on")), F.lit(0).cast("bigint"), lambda n, s: n + s["n"])
    persons = tables["persons"].select("person_id", "last_name", "first_name", "phone")
    return (due.join(persons, "person_id").join(tables["products"].select("product_id", "name"), "product_id", "left")
            .join(ready, "product_id", "left")
            .select("person_id", "product_id", "last_name", "first_name", "phone", "name", "purchase_days", "last_on",
                    "interval_days", "due_on", F.coalesce(usable, F.lit(0).cast("bigint")).alias("packs_ready")))


def buyer_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return buyer_retention(read_tables(spark, root))


def discount_misuse_job(spark: SparkSession, root: str) -> DataFrame:
    return discount_misuse(read_tables(spark, root))


def refill_reminders_job(spark: SparkSession, root: str) -> DataFrame:
    return refill_reminders(read_tables(spark, root))


# The same results written as SQL for DuckDB over the stored tables; the tests compare them.
BUYER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT person_id, year(sold_at) * 12 + month(sold_at) - 1 AS m FROM receipts WHERE person_id IS NOT NULL),
f AS (SELECT person_id, min(m) AS f FROM m GROUP BY person_id),
won AS (SELECT f, count(*) AS buyers FROM f GROUP BY f),
grid AS (SELECT f, buyers, unnest(range(f, (SELECT max(m) FROM m) + 1)) AS m FROM won),
a AS (SELECT f, m, count(*) AS active FROM m JOIN f USING (person_id) GROUP BY f, m)
SELECT printf('%04d-%02d', f // 12, f % 12 + 1) AS first_month, CAST(m - f AS INTEGER) AS months_later, buyers,
       coalesce(active, 0) AS active, coalesce(active, 0) / buyers AS active_share
FROM grid LEFT JOIN a USING (f, m)
"""

DISCOUNT_MISUSE_SQL = f"""
WITH t AS ({SALE_TOTALS_SQL}),
u AS (SELECT r.shift_id, r.person_id, count(*) AS receipts, min(r.sold_at) AS first_at, max(r.sold_at) AS last_at,
             CAST(sum(t.gross - t.total) AS DECIMAL(38,6)) AS discount_sum
      FROM receipts r JOIN t USING (receipt_id) WHERE t.gross > t.total GROUP BY r.shift_id, r.person_id)
SELECT u.shift_id, h.staff_id, u.person_id, coalesce(s.person_id = u.person_id, false) AS own,
       u.receipts, u.first_at, u.last_at, u.discount_sum
FROM u JOIN shifts h USING (shift_id) LEFT JOIN staff s ON s.staff_id = h.staff_id
WHERE u.receipts >= 2 OR s.person_id = u.person_id
"""

REFILL_REMINDERS_SQL = """
WITH d AS (SELECT DISTINCT r.person_id, k.product_id, CAST(r.sold_at AS DATE) AS day
           FROM receipts r JOIN receipt_lines l USING (receipt_id) JOIN packs k ON k.pack_id = l.pack_id
           WHERE r.person_id IS NOT NULL AND r.sold_at < TIMESTAMP '2024-12-01 00:00:00'),
g AS (SELECT person_id, product_id, count(*) AS purchase_days, max(day) AS last_on,
             (max(day) - min(day)) / (count(*) - 1) AS interval_days
      FROM d GROUP BY person_id, product_id HAVING count(*) >= 3),
due AS (SELECT *, last_on + CAST(floor(interval_days + 0.5) AS INTEGER) AS due_on FROM g)
SELECT u.person_id, u.product_id, p.last_name, p.first_name, p.phone, n.name, u.purchase_days, u.last_on, u.interval_days, u.due_on,
       (SELECT count(*) FROM packs k WHERE k.product_id = u.product_id AND k.in_stock AND k.expires_on >= u.due_on) AS packs_ready
FROM due u JOIN persons p USING (person_id) LEFT JOIN products n ON n.product_id = u.product_id
WHERE u.due_on >= DATE '2024-12-01' AND u.due_on < DATE '2024-12-31'
"""
