"""Sales, stock and purchasing analytics over the stored tables.

Every job aggregates the large tables (lines, packs, deliveries) by their own
keys first and joins the per-key results, so shuffles carry one row per key
rather than one per pack; the catalogue tables (products, offers) are fixed
in size and small enough for the planner to broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..catalog import Tables, read_tables
from ..operators.relational import first_delivery_per_pack, pack_prices
from ..operators.sales import receipt_quotes, sale_totals, shift_running_revenue

# Day the stock jobs are judged on when run as registered jobs: the end of the history.
AS_OF = dt.date(2024, 12, 1)


def _month(c: str):
    return F.date_format(F.col(c), "yyyy-MM")


def lines_per_receipt(tables: Tables) -> DataFrame:
    return tables["receipt_lines"].groupBy("receipt_id").agg(F.count(F.lit(1)).alias("packs"))


def daily_revenue(tables: Tables) -> DataFrame:
    """Receipts, anonymous receipts, packs and revenue per calendar day."""
    r = (tables["receipts"].select("receipt_id", "sold_at", "person_id")
         .join(lines_per_receipt(tables), "receipt_id", "left")
         .join(sale_totals(tables).select("receipt_id", "total"), "receipt_id", "left"))
    return r.groupBy(F.to_date("sold_at").alias("sale_day")).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count(F.when(F.col("person_id").isNull(), 1)).alias("anonymous"),
        F.coalesce(F.sum("packs"), F.lit(0)).cast("bigint").alias("packs"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(38,6)").alias("revenue"),
        F.count(F.when(F.col("total").isNull(), 1)).alias("null_totals"),
    )


def hourly_sales_profile(tables: Tables) -> DataFrame:
    """Receipts and packs by weekday (1 = Monday) and hour of day."""
    r = tables["receipts"].select("receipt_id", "sold_at").join(lines_per_receipt(tables), "receipt_id", "left")
    weekday = (F.pmod(F.dayofweek("sold_at") + 5, F.lit(7)) + 1).cast("int")
    out = r.groupBy(weekday.alias("weekday"), F.hour("sold_at").cast("int").alias("sale_hour")).agg(
        F.count(F.lit(1)).alias("receipts"), F.coalesce(F.sum("packs"), F.lit(0)).cast("bigint").alias("packs"))
    return out.withColumn("avg_packs", (F.col("packs") / F.col("receipts")).cast("double"))


def sold_lines(tables: Tables) -> DataFrame:
    """Lines whose receipt and pack exist: (line_id, receipt_id, pack_id, sold_at, product_id)."""
    return (tables["receipt_lines"].select("line_id", "receipt_id", "pack_id")
            .join(tables["receipts"].select("receipt_id", "sold_at"), "receipt_id", "inner")
            .join(tables["packs"].select("pack_id", "product_id"), "pack_id", "inner"))


def top_products_by_month(tables: Tables, k: int = 10) -> DataFrame:
    """The k best-selling products of each month by packs sold (ties by product id).

    Lines are counted per (month, product) first; the ranking window then runs
    over at most one row per catalogue product per month.
    """
    counts = sold_lines(tables).groupBy(_month("sold_at").alias("sale_month"), "product_id").agg(
        F.count(F.lit(1)).alias("packs_sold"))
    rank = F.row_number().over(Window.partitionBy("sale_month").orderBy(F.desc("packs_sold"), "product_id"))
    return (counts.withColumn("product_rank", rank.cast("int")).where(F.col("product_rank") <= k)
            .select("sale_month", "product_rank", "product_id", "packs_sold"))


def buyer_spend(tables: Tables) -> DataFrame:
    """Lifetime receipts, packs, gross and net spend per identified buyer."""
    totals = sale_totals(tables).select("receipt_id", "gross", "total")
    r = (tables["receipts"].where(F.col("person_id").isNotNull()).select("receipt_id", "person_id", "sold_at")
         .join(lines_per_receipt(tables), "receipt_id", "left").join(totals, "receipt_id", "left"))
    return r.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.coalesce(F.sum("packs"), F.lit(0)).cast("bigint").alias("packs"),
        F.coalesce(F.sum("gross"), F.lit(0)).cast("decimal(38,2)").alias("gross_sum"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(38,6)").alias("total_sum"),
        F.min("sold_at").alias("first_at"), F.max("sold_at").alias("last_at"))


def prescription_sales_share(tables: Tables) -> DataFrame:
    """Monthly share of sold packs that need a prescription."""
    products = tables["products"].select("product_id", "prescription_only")
    lines = sold_lines(tables).join(products, "product_id", "inner")
    out = lines.groupBy(_month("sold_at").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("packs_sold"),
        F.count(F.when(F.col("prescription_only"), 1)).alias("prescription_packs"))
    return out.withColumn("share", (F.col("prescription_packs") / F.col("packs_sold")).cast("double"))


def supplier_spend_by_month(tables: Tables) -> DataFrame:
    """Monthly spend per supplier, each delivery valued at its offer's wholesale price."""
    per_offer = tables["deliveries"].groupBy("offer_id", _month("delivered_on").alias("delivery_month")).agg(
        F.count(F.lit(1)).alias("n"))
    offers = tables["offers"].select("offer_id", "supplier_name", "wholesale_price")
    df = per_offer.join(offers, "offer_id", "inner")
    return df.groupBy("supplier_name", "delivery_month").agg(
        F.sum("n").cast("bigint").alias("deliveries"),
        F.countDistinct("offer_id").alias("offers"),
        F.sum(F.col("wholesale_price") * F.col("n")).cast("decimal(38,2)").alias("spend"))


def offer_margin_stats(tables: Tables) -> DataFrame:
    """Per offer: how its deliveries were marked up and the margin retail prices imply."""
    stats = tables["deliveries"].groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("markup_pct").alias("min_markup"), F.max("markup_pct").alias("max_markup"),
        F.avg(F.col("markup_pct").cast("double")).alias("avg_markup"),
        F.sum("retail_price").cast("decimal(38,2)").alias("retail_sum"))
    offers = tables["offers"].select("offer_id", "wholesale_price")
    df = stats.join(offers, "offer_id", "left")
    wholesale = (F.col("wholesale_price") * F.col("deliveries")).cast("decimal(38,2)")
    return df.select("offer_id", "deliveries", "min_markup", "max_markup", "avg_markup", "retail_sum",
                     wholesale.alias("wholesale_sum"),
                     (F.col("retail_sum") - wholesale).cast("decimal(38,2)").alias("margin"))


def stock_levels(tables: Tables, as_of=AS_OF) -> DataFrame:
    """Packs in stock per product and how many of them have expired by `as_of`."""
    counts = tables["packs"].where(F.col("in_stock")).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("in_stock_packs"),
        F.count(F.when(F.col("expires_on") < F.lit(as_of), 1)).alias("expired_packs"))
    products = tables["products"].select("product_id", "name", "manufacturer")
    return counts.join(products, "product_id", "left").select(
        "product_id", "name", "manufacturer", "in_stock_packs", "expired_packs")


def stock_valuation(tables: Tables) -> DataFrame:
    """Stock on hand per product at shelf (retail) and wholesale prices."""
    first = first_delivery_per_pack(tables["deliveries"]).select("pack_id", "offer_id", "retail_price")
    offers = tables["offers"].select("offer_id", "wholesale_price")
    packs = tables["packs"].where(F.col("in_stock")).select("pack_id", "product_id")
    df = packs.join(first, "pack_id", "left").join(offers, "offer_id", "left")
    return df.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("packs"),
        F.count("retail_price").alias("priced_packs"),
        F.coalesce(F.sum("retail_price"), F.lit(0)).cast("decimal(38,2)").alias("retail_value"),
        F.coalesce(F.sum("wholesale_price"), F.lit(0)).cast("decimal(38,2)").alias("wholesale_value"))


def expiring_stock(tables: Tables, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Packs in stock expiring in [as_of, as_of + days) with their shelf price."""
    packs = tables["packs"].where(
        F.col("in_stock") & (F.col("expires_on") >= F.lit(as_of))
        & (F.col("expires_on") < F.date_add(F.lit(as_of), days)))
    products = tables["products"].select("product_id", "name")
    return (packs.join(products, "product_id", "left").join(pack_prices(tables["deliveries"]), "pack_id", "left")
            .select("pack_id", "product_id", "name", "serial", "expires_on",
                    F.datediff("expires_on", F.lit(as_of)).cast("int").alias("days_left"), "price"))


def distinct_buyers_approx(tables: Tables) -> DataFrame:
    """Approximate distinct identified buyers per month (HyperLogLog++, about 1% error)."""
    return tables["receipts"].groupBy(_month("sold_at").alias("sale_month")).agg(
        F.approx_count_distinct("person_id", rsd=0.01).cast("double").alias("buyers"))


def receipt_value_quantiles(tables: Tables) -> DataFrame:
    """Approximate median, 90th and 99th percentile of receipt totals per month.

    percentile_approx keeps a bounded sketch per month (accuracy 10,000, so a
    rank error of at most n/10,000) and returns actual totals.
    """
    t = sale_totals(tables).where(F.col("total").isNotNull()).select("receipt_id", "total")
    df = tables["receipts"].select("receipt_id", "sold_at").join(t, "receipt_id", "inner")
    q = F.percentile_approx(F.col("total"), [0.5, 0.9, 0.99], 10000)
    out = df.groupBy(_month("sold_at").alias("sale_month")).agg(q.alias("q"), F.count(F.lit(1)).alias("n"))
    return out.select("sale_month", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
                      "n")


def shift_summary(tables: Tables) -> DataFrame:
    """Receipts, packs, stored revenue and till revenue for every shift."""
    totals = sale_totals(tables).select("receipt_id", "total")
    quotes = receipt_quotes(tables).select("receipt_id", "quote")
    r = (tables["receipts"].select("receipt_id", "shift_id")
         .join(lines_per_receipt(tables), "receipt_id", "left")
         .join(totals, "receipt_id", "left").join(quotes, "receipt_id", "left"))
    per_shift = r.groupBy("shift_id").agg(
        F.count(F.lit(1)).alias("receipts"), F.coalesce(F.sum("packs"), F.lit(0)).alias("packs"),
        F.coalesce(F.sum("total"), F.lit(0)).alias("revenue"), F.coalesce(F.sum("quote"), F.lit(0)).alias("till"))
    df = tables["shifts"].join(per_shift, "shift_id", "left")
    return df.select("shift_id", "staff_id", "started_at", "ended_at", F.col("ended_at").isNull().alias("is_open"),
                     F.coalesce("receipts", F.lit(0)).cast("bigint").alias("receipts"),
                     F.coalesce("packs", F.lit(0)).cast("bigint").alias("packs"),
                     F.coalesce("revenue", F.lit(0)).cast("decimal(38,6)").alias("revenue"),
                     F.coalesce("till", F.lit(0)).cast("bigint").alias("till_revenue"))


def weekly_demand(tables: Tables) -> tuple[DataFrame, dt.date | None]:
    """Packs sold per product and week (weeks start on Monday), zero weeks
    filled in between a product's first sold week and the last full week of the
    history; also returns that last week.  A week that the history ends in the middle of is left out."""
    lines = sold_lines(tables).withColumn("week_start", F.date_trunc("week", "sold_at").cast("date"))
    weekly = lines.groupBy("product_id", "week_start").agg(F.count(F.lit(1)).alias("packs"))
    last_day = tables["receipts"].agg(F.max(F.to_date("sold_at"))).first()[0]
    if last_day is None:
        return weekly, None
    last_week = last_day - dt.timedelta(days=(last_day.weekday() + 1) % 7 + 6)
    weekly = weekly.where(F.col("week_start") <= F.lit(last_week))
    span = weekly.groupBy("product_id").agg(F.min("week_start").alias("first_week"))
    grid = span.select("product_id", F.explode(F.sequence("first_week", F.lit(last_week), F.expr("INTERVAL 7 DAYS")))
                       .alias("week_start"))
    series = grid.join(weekly, ["product_id", "week_start"], "left").select(
        "product_id", "week_start", F.coalesce("packs", F.lit(0)).cast("bigint").alias("packs"))
    return series, last_week


def demand_forecast(tables: Tables, alpha: float = 0.3, horizon_weeks: int = 4) -> DataFrame:
    """Forecast weekly packs sold per product for supply planning.

    Simple exponential smoothing of each product's weekly series: level =
    alpha * this week + (1 - alpha) * previous level, evaluated as a weighted
    sum over the series (weights alpha * (1 - alpha)^age, the oldest week
    carrying the remaining weight).  The forecast for each of the next
    `horizon_weeks` weeks is the final level.  Also reported: the last four
    weeks' mean and the series length, to judge the forecast.

    The series is one row per product and week, bounded by the catalogue size
    times the number of weeks, and the smoothing is one aggregate per product.
    """
    w, last_week = weekly_demand(tables)
    if last_week is None:
        return tables.spark.createDataFrame(
            [], "product_id bigint, week_start date, weeks_ahead int, forecast_packs double, recent_mean double, "
                "weeks_observed bigint")
    w = w.withColumn("age", (F.datediff(F.lit(last_week), "week_start") / 7).cast("int"))
    span = w.groupBy("product_id").agg(F.max("age").alias("oldest"))
    w = w.join(span, "product_id")
    weight = F.when(F.col("age") == F.col("oldest"), F.pow(F.lit(1 - alpha), F.col("age"))).otherwise(
        F.lit(alpha) * F.pow(F.lit(1 - alpha), F.col("age")))
    per_product = w.groupBy("product_id").agg(
        F.sum(weight * F.col("packs")).alias("level"),
        F.avg(F.when(F.col("age") < 4, F.col("packs"))).alias("recent_mean"),
        F.count(F.lit(1)).alias("weeks_observed"))
    ahead = per_product.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))).alias("weeks_ahead"))
    return ahead.select(
        "product_id",
        F.date_add(F.lit(last_week), F.col("weeks_ahead") * 7).alias("week_start"),
        F.col("weeks_ahead").cast("int").alias("weeks_ahead"),
        F.col("level").cast("double").alias("forecast_packs"),
        F.col("recent_mean").cast("double").alias("recent_mean"),
        F.col("weeks_observed").cast("bigint").alias("weeks_observed"))


def stock_movements(tables: Tables) -> DataFrame:
    """Packs received and sold per product and calendar day, and the net change.

    A pack is received once, on the day of its first delivery, and sold once, on
    the day of its first sale, however often it is recorded, so that the net changes
    add up to stock levels.  Unknown packs and receipts are left out.  Both
    sides are aggregated to one row per (product, day) before they meet.
    """
    packs = tables["packs"].select("pack_id", "product_id")
    arrivals = tables["deliveries"].groupBy("pack_id").agg(F.min("delivered_on").alias("day"))
    received = (arrivals.join(packs, "pack_id", "inner").groupBy("product_id", "day")
                .agg(F.count(F.lit(1)).alias("received")))
    sales = (tables["receipt_lines"].select("receipt_id", "pack_id")
             .join(tables["receipts"].select("receipt_id", "sold_at"), "receipt_id")
             .groupBy("pack_id").agg(F.to_date(F.min("sold_at")).alias("day")))
    sold = (sales.join(packs, "pack_id", "inner").groupBy("product_id", "day")
            .agg(F.count(F.lit(1)).alias("sold")))
    df = received.join(sold, ["product_id", "day"], "full_outer")
    r, s_ = F.coalesce(F.col("received"), F.lit(0)), F.coalesce(F.col("sold"), F.lit(0))
    return df.select("product_id", "day", r.cast("bigint").alias("received"), s_.cast("bigint").alias("sold"),
                     (r - s_).cast("bigint").alias("net_change"))


def stock_movements_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_movements(read_tables(spark, root))


def stock_turnover(tables: Tables) -> DataFrame:
    """Per product and month: packs received and sold, packs on hand at the
    month's end, and days of stock at that month's daily sales rate (null when
    nothing sold that month).

    A pack arrives once, on its first delivery (with none, on the day it was made),
    and leaves once, on its first sale.  From a product's first month on every
    month of the history has a row, so that slow sellers show too.
    """
    arrived = tables["deliveries"].groupBy("pack_id").agg(F.min("delivered_on").alias("arrived"))
    left = (tables["receipt_lines"].select("receipt_id", "pack_id").join(tables["receipts"].select("receipt_id", "sold_at"), "receipt_id")
            .groupBy("pack_id").agg(F.min(F.to_date("sold_at")).alias("left")))
    packs = (tables["packs"].where("product_id is not null").select("pack_id", "product_id", "made_on")
             .join(arrived, "pack_id", "left").join(left, "pack_id", "left"))
    moves = packs.select("product_id", F.explode(F.array(
        F.struct(F.coalesce("arrived", "made_on", "left").alias("day"), F.lit(1).alias("received"), F.lit(0).alias("sold")),
        F.struct(F.col("left").alias("day"), F.lit(0).alias("received"), F.lit(1).alias("sold")))).alias("m")).where("m.day is not null")
    monthly = moves.groupBy("product_id", F.trunc("m.day", "month").alias("first_day")).agg(
        F.sum("m.received").alias("received"), F.sum("m.sold").alias("sold"))
    # The history's last month follows from the tables' last days, without running the joins above.
    last = max((d for d in (tables["deliveries"].agg(F.max("delivered_on")).first()[0],
                            tables["receipts"].agg(F.max(F.to_date("sold_at"))).first()[0]) if d), default=AS_OF)
    first = monthly.groupBy("product_id").agg(F.min("first_day").alias("a"), F.max("first_day").alias("b"))
    months = first.select("product_id", F.explode(F.sequence(
        "a", F.greatest("b", F.trunc(F.lit(last), "month")), F.expr("interval 1 month"))).alias("first_day"))
    running = Window.partitionBy("product_id").orderBy("first_day").rowsBetween(Window.unboundedPreceding, 0)
    df = months.join(monthly, ["product_id", "first_day"], "left").fillna(0, ["received", "sold"]).withColumn(
        "on_hand_end", F.sum(F.col("received") - F.col("sold")).over(running))
    rate = F.col("sold") / F.dayofmonth(F.last_day("first_day"))
    return df.select("product_id", F.date_format("first_day", "yyyy-MM").alias("month"), "received", "sold", "on_hand_end",
                     F.when(F.col("sold") > 0, F.col("on_hand_end") / rate).cast("double").alias("days_of_stock"))


def stock_turnover_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_turnover(read_tables(spark, root))


def daily_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_revenue(read_tables(spark, root))


def hourly_sales_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return hourly_sales_profile(read_tables(spark, root))


def top_products_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return top_products_by_month(read_tables(spark, root))


def buyer_spend_job(spark: SparkSession, root: str) -> DataFrame:
    return buyer_spend(read_tables(spark, root))


def prescription_sales_share_job(spark: SparkSession, root: str) -> DataFrame:
    return prescription_sales_share(read_tables(spark, root))


def supplier_spend_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return supplier_spend_by_month(read_tables(spark, root))


def offer_margin_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return offer_margin_stats(read_tables(spark, root))


def stock_levels_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_levels(read_tables(spark, root))


def stock_valuation_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_valuation(read_tables(spark, root))


def expiring_stock_job(spark: SparkSession, root: str) -> DataFrame:
    return expiring_stock(read_tables(spark, root))


def distinct_buyers_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_buyers_approx(read_tables(spark, root))


def receipt_value_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return receipt_value_quantiles(read_tables(spark, root))


def shift_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return shift_summary(read_tables(spark, root))


def demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return demand_forecast(read_tables(spark, root))


def sale_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return sale_totals(read_tables(spark, root))


def shift_running_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return shift_running_revenue(read_tables(spark, root))


def first_delivery_per_pack_job(spark: SparkSession, root: str) -> DataFrame:
    return first_delivery_per_pack(read_tables(spark, root)["deliveries"]).select(
        "pack_id", "delivery_id", "offer_id", "retail_price", "delivered_on", "markup_pct", "deliveries")


# The same results written as SQL for DuckDB over the stored tables; the tests compare them.
_TOTALS = """
WITH pv AS (SELECT pack_id, sum(retail_price) AS v FROM deliveries GROUP BY pack_id),
g AS (SELECT l.receipt_id, sum(pv.v) AS gross FROM receipt_lines l JOIN pv USING (pack_id) GROUP BY l.receipt_id),
b AS (SELECT person_id, arg_min(discount_pct, buyer_id) AS d FROM buyers WHERE person_id IS NOT NULL GROUP BY person_id),
t AS (SELECT r.receipt_id, CAST(g.gross AS DECIMAL(24,2)) AS gross,
        CASE WHEN r.person_id IS NULL THEN CAST(g.gross AS DECIMAL(24,6))
             ELSE CAST(CAST(g.gross AS DECIMAL(24,2)) * (100 - b.d) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(24,6)) END AS total
      FROM receipts r LEFT JOIN g USING (receipt_id) LEFT JOIN b ON b.person_id = r.person_id),
lc AS (SELECT receipt_id, count(*) AS packs FROM receipt_lines GROUP BY receipt_id)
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

DAILY_REVENUE_SQL = _TOTALS + """
SELECT CAST(r.sold_at AS DATE) AS sale_day, count(*) AS receipts,
       count(*) FILTER (WHERE r.person_id IS NULL) AS anonymous,
       CAST(coalesce(sum(lc.packs), 0) AS BIGINT) AS packs,
       CAST(coalesce(sum(t.total), 0) AS DECIMAL(38,6)) AS revenue,
       count(*) FILTER (WHERE t.total IS NULL) AS null_totals
FROM receipts r LEFT JOIN lc USING (receipt_id) LEFT JOIN t USING (receipt_id)
GROUP BY 1
"""

HOURLY_SALES_PROFILE_SQL = """
WITH lc AS (SELECT receipt_id, count(*) AS packs FROM receipt_lines GROUP BY receipt_id)
SELECT CAST(isodow(r.sold_at) AS INTEGER) AS weekday, CAST(hour(r.sold_at) AS INTEGER) AS sale_hour,
       count(*) AS receipts, CAST(coalesce(sum(lc.packs), 0) AS BIGINT) AS packs,
       CAST(coalesce(sum(lc.packs), 0) AS DOUBLE) / count(*) AS avg_packs
FROM receipts r LEFT JOIN lc USING (receipt_id) GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_MONTH_SQL = """
WITH c AS (SELECT strftime(r.sold_at, '%Y-%m') AS sale_month, k.product_id, count(*) AS packs_sold
           FROM receipt_lines l JOIN receipts r USING (receipt_id) JOIN packs k USING (pack_id) GROUP BY 1, 2),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY sale_month ORDER BY packs_sold DESC, product_id) AS INTEGER) AS product_rank FROM c)
SELECT sale_month, product_rank, product_id, packs_sold FROM rk WHERE product_rank <= 10
"""

BUYER_SPEND_SQL = _TOTALS + """
SELECT r.person_id, count(*) AS receipts, CAST(coalesce(sum(lc.packs), 0) AS BIGINT) AS packs,
       CAST(coalesce(sum(t.gross), 0) AS DECIMAL(38,2)) AS gross_sum,
       CAST(coalesce(sum(t.total), 0) AS DECIMAL(38,6)) AS total_sum,
       min(r.sold_at) AS first_at, max(r.sold_at) AS last_at
FROM receipts r LEFT JOIN lc USING (receipt_id) LEFT JOIN t USING (receipt_id)
WHERE r.person_id IS NOT NULL GROUP BY r.person_id
"""

PRESCRIPTION_SALES_SHARE_SQL = """
SELECT strftime(r.sold_at, '%Y-%m') AS sale_month, count(*) AS packs_sold,
       count(*) FILTER (WHERE p.prescription_only) AS prescription_packs,
       CAST(count(*) FILTER (WHERE p.prescription_only) AS DOUBLE) / count(*) AS share
FROM receipt_lines l JOIN receipts r USING (receipt_id) JOIN packs k USING (pack_id)
JOIN products p ON p.product_id = k.product_id GROUP BY 1
"""

SUPPLIER_SPEND_BY_MONTH_SQL = """
SELECT o.supplier_name, strftime(d.delivered_on, '%Y-%m') AS delivery_month, count(*) AS deliveries,
       count(DISTINCT d.offer_id) AS offers, CAST(sum(o.wholesale_price) AS DECIMAL(38,2)) AS spend
FROM deliveries d JOIN offers o USING (offer_id) GROUP BY 1, 2
"""

OFFER_MARGIN_STATS_SQL = """
WITH s AS (SELECT offer_id, count(*) AS deliveries, min(markup_pct) AS min_markup, max(markup_pct) AS max_markup,
                  avg(CAST(markup_pct AS DOUBLE)) AS avg_markup, CAST(sum(retail_price) AS DECIMAL(38,2)) AS retail_sum
           FROM deliveries GROUP BY offer_id)
SELECT s.offer_id, s.deliveries, s.min_markup, s.max_markup, s.avg_markup, s.retail_sum,
       CAST(o.wholesale_price * s.deliveries AS DECIMAL(38,2)) AS wholesale_sum,
       CAST(s.retail_sum - o.wholesale_price * s.deliveries AS DECIMAL(38,2)) AS margin
FROM s LEFT JOIN offers o USING (offer_id)
"""

STOCK_LEVELS_SQL = """
SELECT k.product_id, p.name, p.manufacturer, count(*) AS in_stock_packs,
       count(*) FILTER (WHERE k.expires_on < DATE '2024-12-01') AS expired_packs
FROM packs k LEFT JOIN products p USING (product_id) WHERE k.in_stock GROUP BY 1, 2, 3
"""

STOCK_VALUATION_SQL = """
WITH f AS (SELECT pack_id, arg_min(offer_id, delivery_id) AS offer_id, arg_min(retail_price, delivery_id) AS retail_price
           FROM deliveries GROUP BY pack_id)
SELECT k.product_id, count(*) AS packs, count(f.retail_price) AS priced_packs,
       CAST(coalesce(sum(f.retail_price), 0) AS DECIMAL(38,2)) AS retail_value,
       CAST(coalesce(sum(o.wholesale_price), 0) AS DECIMAL(38,2)) AS wholesale_value
FROM packs k LEFT JOIN f USING (pack_id) LEFT JOIN offers o ON o.offer_id = f.offer_id
WHERE k.in_stock GROUP BY k.product_id
"""

EXPIRING_STOCK_SQL = """
WITH f AS (SELECT pack_id, arg_min(retail_price, delivery_id) AS price FROM deliveries GROUP BY pack_id)
SELECT k.pack_id, k.product_id, p.name, k.serial, k.expires_on,
       CAST(k.expires_on - DATE '2024-12-01' AS INTEGER) AS days_left, f.price
FROM packs k LEFT JOIN products p USING (product_id) LEFT JOIN f USING (pack_id)
WHERE k.in_stock AND k.expires_on >= DATE '2024-12-01' AND k.expires_on < DATE '2024-12-31'
"""

SHIFT_SUMMARY_SQL = _TOTALS + """,
pr AS (SELECT pack_id, arg_min(retail_price, delivery_id) AS price FROM deliveries GROUP BY pack_id),
qs AS (SELECT l.receipt_id, count(*) AS n, count(pr.price) AS np, sum(pr.price) AS s
       FROM receipt_lines l LEFT JOIN pr USING (pack_id) GROUP BY l.receipt_id),
bd AS (SELECT person_id, arg_min(discount_pct, buyer_id) AS d FROM buyers WHERE person_id IS NOT NULL GROUP BY person_id),
q AS (SELECT r.receipt_id,
        CAST(floor(floor(CASE WHEN qs.n IS NULL THEN 0 WHEN qs.np = qs.n THEN qs.s END + 0.5)
             * (100 - CASE WHEN bd.d IS NULL OR bd.d < 0 THEN 0 ELSE bd.d END) * CAST(0.01 AS DECIMAL(3,2)) + 0.5) AS BIGINT) AS quote
      FROM receipts r LEFT JOIN qs USING (receipt_id) LEFT JOIN bd ON bd.person_id = r.person_id),
agg AS (SELECT r.shift_id, count(*) AS receipts, coalesce(sum(lc.packs), 0) AS packs,
          coalesce(sum(t.total), 0) AS revenue, coalesce(sum(q.quote), 0) AS till
        FROM receipts r LEFT JOIN lc USING (receipt_id) LEFT JOIN t USING (receipt_id) LEFT JOIN q USING (receipt_id)
        GROUP BY r.shift_id)
SELECT s.shift_id, s.staff_id, s.started_at, s.ended_at, s.ended_at IS NULL AS is_open,
       CAST(coalesce(a.receipts, 0) AS BIGINT) AS receipts, CAST(coalesce(a.packs, 0) AS BIGINT) AS packs,
       CAST(coalesce(a.revenue, 0) AS DECIMAL(38,6)) AS revenue, CAST(coalesce(a.till, 0) AS BIGINT) AS till_revenue
FROM shifts s LEFT JOIN agg a USING (shift_id)
"""

FIRST_DELIVERY_PER_PACK_SQL = """
SELECT pack_id, min(delivery_id) AS delivery_id, arg_min(offer_id, delivery_id) AS offer_id,
       arg_min(retail_price, delivery_id) AS retail_price, arg_min(delivered_on, delivery_id) AS delivered_on,
       arg_min(markup_pct, delivery_id) AS markup_pct, count(*) AS deliveries
FROM deliveries GROUP BY pack_id
"""

SHIFT_RUNNING_REVENUE_SQL = """
WITH pr AS (SELECT pack_id, arg_min(retail_price, delivery_id) AS price FROM deliveries GROUP BY pack_id),
qs AS (SELECT l.receipt_id, count(*) AS n, count(pr.price) AS np, sum(pr.price) AS s
       FROM receipt_lines l LEFT JOIN pr USING (pack_id) GROUP BY l.receipt_id),
bd AS (SELECT person_id, arg_min(discount_pct, buyer_id) AS d FROM buyers WHERE person_id IS NOT NULL GROUP BY person_id),
q AS (SELECT r.receipt_id, r.shift_id, r.sold_at,
        CAST(floor(floor(CASE WHEN qs.n IS NULL THEN 0 WHEN qs.np = qs.n THEN qs.s END + 0.5)
             * (100 - CASE WHEN bd.d IS NULL OR bd.d < 0 THEN 0 ELSE bd.d END) * CAST(0.01 AS DECIMAL(3,2)) + 0.5) AS BIGINT) AS quote
      FROM receipts r LEFT JOIN qs USING (receipt_id) LEFT JOIN bd ON bd.person_id = r.person_id)
SELECT receipt_id, shift_id, sold_at, quote,
       CAST(sum(coalesce(quote, 0)) OVER (PARTITION BY shift_id ORDER BY sold_at, receipt_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_revenue
FROM q
"""

STOCK_MOVEMENTS_SQL = """
WITH r AS (SELECT k.product_id, d.delivered_on AS day, count(*) AS received
           FROM (SELECT pack_id, min(delivered_on) AS delivered_on FROM deliveries GROUP BY 1) d
           JOIN packs k ON k.pack_id = d.pack_id GROUP BY 1, 2),
s AS (SELECT k.product_id, f.day, count(*) AS sold
      FROM (SELECT l.pack_id, CAST(min(rc.sold_at) AS DATE) AS day
            FROM receipt_lines l JOIN receipts rc ON rc.receipt_id = l.receipt_id GROUP BY 1) f
      JOIN packs k ON k.pack_id = f.pack_id GROUP BY 1, 2)
SELECT coalesce(r.product_id, s.product_id) AS product_id, coalesce(r.day, s.day) AS day,
       CAST(coalesce(r.received, 0) AS BIGINT) AS received, CAST(coalesce(s.sold, 0) AS BIGINT) AS sold,
       CAST(coalesce(r.received, 0) - coalesce(s.sold, 0) AS BIGINT) AS net_change
FROM r FULL OUTER JOIN s ON r.product_id = s.product_id AND r.day = s.day
"""

STOCK_TURNOVER_SQL = """
WITH a AS (SELECT pack_id, min(delivered_on) AS d FROM deliveries GROUP BY 1),
s AS (SELECT l.pack_id, min(CAST(r.sold_at AS DATE)) AS d FROM receipt_lines l JOIN receipts r USING (receipt_id) GROUP BY 1),
k AS (SELECT product_id, coalesce(a.d, made_on, s.d) AS got, s.d AS gone
      FROM packs LEFT JOIN a USING (pack_id) LEFT JOIN s USING (pack_id) WHERE product_id IS NOT NULL),
e AS (SELECT product_id, got AS day, 1 AS received, 0 AS sold FROM k UNION ALL SELECT product_id, gone, 0, 1 FROM k),
mv AS (SELECT product_id, date_trunc('month', day) AS m, sum(received) AS received, sum(sold) AS sold
       FROM e WHERE day IS NOT NULL GROUP BY 1, 2),
z AS (SELECT date_trunc('month', greatest((SELECT max(delivered_on) FROM deliveries), (SELECT max(CAST(sold_at AS DATE)) FROM receipts))) AS m),
g AS (SELECT product_id, unnest(generate_series(CAST(min(m) AS TIMESTAMP), CAST(greatest(max(m), (SELECT m FROM z)) AS TIMESTAMP), INTERVAL 1 MONTH)) AS m
      FROM mv GROUP BY 1),
r AS (SELECT g.product_id, g.m, CAST(coalesce(received, 0) AS BIGINT) AS received, CAST(coalesce(sold, 0) AS BIGINT) AS sold
      FROM g LEFT JOIN mv ON mv.product_id = g.product_id AND mv.m = g.m),
h AS (SELECT *, CAST(sum(received - sold) OVER (PARTITION BY product_id ORDER BY m) AS BIGINT) AS on_hand_end FROM r)
SELECT product_id, strftime(m, '%Y-%m') AS month, received, sold, on_hand_end,
       CASE WHEN sold > 0 THEN on_hand_end / (sold / CAST(day(last_day(m)) AS DOUBLE)) END AS days_of_stock
FROM h
"""
