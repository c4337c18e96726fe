"""Receipt totals, till quotes, basket checks and running shift revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..catalog import TOTAL, Tables
from ..functions.money import apply_discount, round_half_up
from .relational import buyer_per_person, left_join_keyed, pack_prices

GROSS = "decimal(24,2)"


def delivered_value_per_pack(deliveries: DataFrame) -> DataFrame:
    """(pack_id, pack_value): the retail prices of every delivery of a pack summed."""
    return deliveries.groupBy("pack_id").agg(F.sum("retail_price").alias("pack_value"))


def sale_totals(tables: Tables) -> DataFrame:
    """Every receipt's stored total: its packs' retail prices less the buyer's discount.

    gross sums, over the receipt's lines, the retail price of every delivery
    of the line's pack (a pack on two lines counts twice; a pack with no
    delivery adds nothing; null when no line has a delivery).  The discount is
    that of the person's lowest-id buyer row.  total = gross for anonymous
    receipts, else gross less the discount, exact; null when the person has
    no buyer row or a null discount.

    Deliveries are pre-aggregated per pack and lines per receipt before any
    join, so each shuffle carries one row per pack or per receipt.
    """
    receipts = tables["receipts"].select("receipt_id", "person_id")
    per_receipt = (tables["receipt_lines"].select("receipt_id", "pack_id")
                   .join(delivered_value_per_pack(tables["deliveries"]), "pack_id", "inner")
                   .groupBy("receipt_id").agg(F.sum("pack_value").alias("gross")))
    buyer = buyer_per_person(tables["buyers"]).select("person_id", "discount_pct")
    df = left_join_keyed(receipts.join(per_receipt, "receipt_id", "left"), buyer, "person_id")
    total = F.when(F.col("person_id").isNull(), F.col("gross").cast(TOTAL)).otherwise(
        apply_discount(F.col("gross"), F.col("discount_pct")))
    return df.select(
        "receipt_id",
        F.col("gross").cast(GROSS).alias("gross"),
        F.when(F.col("person_id").isNotNull(), F.col("discount_pct")).alias("discount_pct"),
        total.alias("total"),
    )


def till_discount(buyers: DataFrame) -> DataFrame:
    """(person_id, till_discount): the discount the till applies to a person:
    that of the lowest-id buyer row, 0 when null or negative."""
    b = buyer_per_person(buyers)
    d = F.col("discount_pct")
    return b.select("person_id", F.when(d.isNull() | (d < 0), F.lit(0)).otherwise(d)
                    .cast("decimal(7,2)").alias("till_discount"))


def quote_lists(lists: DataFrame, id_col: str, tables: Tables) -> DataFrame:
    """Quote priced lists as the till does.

    `lists` has one row per list entry: (`id_col`, pack_id), repeats allowed.
    Returns (`id_col`, pack_sum, entries): pack_sum is null when an entry has
    no price (unknown or never delivered pack).
    """
    priced = lists.join(pack_prices(tables["deliveries"]), "pack_id", "left")
    return priced.groupBy(id_col).agg(
        F.sum("price").alias("_sum"),
        F.count(F.lit(1)).alias("entries"),
        F.count("price").alias("_priced"),
    ).select(id_col, F.when(F.col("_priced") == F.col("entries"), F.col("_sum")).cast(GROSS).alias("pack_sum"),
             "entries")


def quote(pack_sum, discount):
    """(rounded_sum, quote): round the sum to a whole amount, apply the
    discount, round again (halves up)."""
    rounded = round_half_up(pack_sum)
    return rounded, round_half_up(rounded * (F.lit(100) - discount) * F.lit(0.01).cast("decimal(3,2)"))


def receipt_quotes(tables: Tables) -> DataFrame:
    """Each receipt priced as the till quotes it: its lines as the list (0 for
    no lines, null when a pack is unpriced) and its person's till discount."""
    lines = tables["receipt_lines"].select("receipt_id", "pack_id")
    sums = quote_lists(lines, "receipt_id", tables)
    receipts = tables["receipts"].select("receipt_id", "shift_id", "sold_at", "person_id")
    df = left_join_keyed(receipts.join(sums, "receipt_id", "left"), till_discount(tables["buyers"]), "person_id")
    pack_sum = F.when(F.col("entries").isNull(), F.lit(0).cast(GROSS)).otherwise(F.col("pack_sum"))
    discount = F.coalesce(F.col("till_discount"), F.lit(0).cast("decimal(7,2)"))
    _, q = quote(pack_sum, discount)
    return df.select("receipt_id", "shift_id", "sold_at", "person_id", q.alias("quote"))


def running_total(df: DataFrame, part: str, time_col: str, tie: str, value: str, out: str) -> DataFrame:
    """A running sum of `value` per `part`, in (`time_col`, `tie`) order.

    A shift may be very large, so the sum is built in two levels instead of one
    window over the whole partition: totals per (part, hour) are prefix-summed
    over a shift's hours (a small table), and the running sum inside each
    (part, hour) slice is added to that offset.  Each window then covers at most
    one hour of one till.
    """
    hour = F.date_trunc("hour", F.col(time_col))
    base = df.withColumn("_hour", hour).withColumn("_v", F.coalesce(F.col(value), F.lit(0)).cast("bigint"))
    hourly = base.groupBy(part, "_hour").agg(F.sum("_v").alias("_hour_sum"))
    before = F.sum("_hour_sum").over(
        Window.partitionBy(part).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1))
    offsets = hourly.select(part, "_hour", F.coalesce(before, F.lit(0)).alias("_offset"))
    within = F.sum("_v").over(Window.partitionBy(part, "_hour").orderBy(time_col, tie)
                              .rowsBetween(Window.unboundedPreceding, 0))
    result = base.withColumn("_within", within).join(offsets, [part, "_hour"], "left")
    return result.withColumn(out, (F.col("_offset") + F.col("_within")).cast("bigint")).drop(
        "_hour", "_v", "_offset", "_within")


def shift_running_revenue(tables: Tables) -> DataFrame:
    """Per shift, the till's running revenue after each receipt in time order."""
    q = receipt_quotes(tables).withColumn("_shift", F.coalesce(F.col("shift_id"), F.lit(-(1 << 62))))
    out = running_total(q, "_shift", "sold_at", "receipt_id", "quote", "running_revenue")
    return out.select("receipt_id", "shift_id", "sold_at", "quote", "running_revenue")


def list_entries(requests: DataFrame, list_col: str = "pack_ids") -> DataFrame:
    """One row per list entry: (request_id, list_pos, pack_id), order and repeats kept."""
    return requests.select("request_id", F.posexplode(list_col).alias("list_pos", "pack_id"))


def of_listed_packs(deliveries: DataFrame, entries: DataFrame) -> DataFrame:
    """The deliveries of the packs that `entries` names, so that a batch never groups the whole history."""
    return deliveries.join(entries.select("pack_id").distinct(), "pack_id", "left_semi")


def basket_pack_prices(baskets: DataFrame, tables: Tables) -> DataFrame:
    """Each listed pack with its first-delivery price; null when unknown or never delivered."""
    entries = list_entries(baskets)
    return (entries.join(pack_prices(of_listed_packs(tables["deliveries"], entries)), "pack_id", "left")
            .select("request_id", F.col("list_pos").cast("int").alias("list_pos"), "pack_id", "price"))


def basket_quotes(baskets: DataFrame, tables: Tables) -> DataFrame:
    """The till's quote for each basket request."""
    entries = list_entries(baskets).select("request_id", "pack_id")
    sums = quote_lists(entries, "request_id", tables.replaced(deliveries=of_listed_packs(tables["deliveries"], entries)))
    df = left_join_keyed(baskets.select("request_id", "basket_id", "person_id").join(sums, "request_id", "left"),
                         till_discount(tables["buyers"]), "person_id")
    pack_sum = F.when(F.col("entries").isNull(), F.lit(0).cast(GROSS)).otherwise(F.col("pack_sum"))
    discount = F.when(F.col("person_id").isNull(), F.lit(0)).otherwise(
        F.coalesce(F.col("till_discount"), F.lit(0))).cast("decimal(7,2)")
    rounded, q = quote(pack_sum, discount)
    return df.select("request_id", "basket_id", pack_sum.alias("pack_sum"), rounded.alias("rounded_sum"),
                     discount.alias("discount_pct"), q.alias("quote"))


def prescription_offenders(entries: DataFrame, tables: Tables) -> DataFrame:
    """Listed packs needing a prescription whose product is not prescribed.

    `entries` has (request_id, pack_id, prescribed) with `prescribed` an array
    of product ids (null entries ignored; null or empty prescribes nothing).
    Unknown packs and packs of unknown products are ignored.
    """
    packs = tables["packs"].select("pack_id", "product_id")
    products = tables["products"].where(F.col("prescription_only")).select(
        "product_id", "name", "manufacturer", "dosage")
    prescribed = F.coalesce(F.array_compact("prescribed"), F.array().cast("array<bigint>"))
    return (entries.join(packs, "pack_id", "inner").join(products, "product_id", "inner")
            .where(~F.array_contains(prescribed, F.col("product_id"))))


def prescription_check(baskets: DataFrame, tables: Tables) -> DataFrame:
    entries = baskets.select("request_id", "basket_id", F.explode("pack_ids").alias("pack_id"),
                             F.col("prescribed_product_ids").alias("prescribed")).dropDuplicates(
        ["request_id", "pack_id"])
    off = prescription_offenders(entries, tables)
    return off.select("request_id", "basket_id", "pack_id", "product_id", "name", "manufacturer", "dosage",
                      F.lit("P0100").alias("error_code"))


def basket_contents(moves: DataFrame, tables: Tables) -> DataFrame:
    """Replay the tills' add and remove log into each basket's final contents.

    `moves` has (request_id, basket_id, seq, action, pack_id, prescribed).  An
    add is ignored when the pack is unknown, not in stock, or needs a
    prescription its move does not carry.  Per basket and pack the last move
    not ignored decides; the contents are the packs whose deciding move is an
    add.  This is one aggregation per (basket, pack), so no basket is ever
    gathered whole.
    """
    packs = tables["packs"].select("pack_id", "product_id", "in_stock")
    products = tables["products"].select("product_id", "prescription_only")
    m = moves.join(packs, "pack_id", "left").join(products, "product_id", "left")
    prescribed = F.coalesce(F.array_compact("prescribed"), F.array().cast("array<bigint>"))
    add_ok = (F.col("in_stock").eqNullSafe(True)
              & (~F.coalesce(F.col("prescription_only"), F.lit(False))
                 | F.array_contains(prescribed, F.col("product_id"))))
    kept = m.where(((F.col("action") == "add") & add_ok) | (F.col("action") == "remove"))
    last = kept.groupBy("basket_id", "pack_id").agg(
        F.max(F.struct("seq", "request_id", "action")).alias("_last"))
    return last.where(F.col("_last.action") == "add").select(
        "basket_id", "pack_id", F.col("_last.seq").alias("last_seq"))


def shelf_after_baskets(contents: DataFrame, tables: Tables) -> DataFrame:
    """In-stock packs that are in no final basket."""
    stock = tables["packs"].where(F.col("in_stock"))
    return stock.join(contents.select("pack_id").distinct(), "pack_id", "left_anti")
