"""The lists the tills and back office show: buyers, staff, stock, offers, catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import Tables, read_tables
from ..functions.text import full_name
from ..operators.relational import left_join_keyed, pack_prices


def persons_with_discount(tables: Tables) -> DataFrame:
    """Every person with three names and the discount of each buyer row naming
    them (one row per person and buyer row), or one row with no buyer and
    discount 0 for a person no buyer row names."""
    persons = tables["persons"].select("person_id", "last_name", "first_name", "middle_name")
    buyers = tables["buyers"].where(F.col("person_id").isNotNull()).select("person_id", "buyer_id", "discount_pct")
    df = persons.join(buyers, "person_id", "left")
    return df.select("person_id", "buyer_id", "last_name", "first_name", "middle_name",
                     F.coalesce(F.col("discount_pct"), F.lit(0).cast("decimal(7,2)")).alias("discount_pct"))


def buyer_full_names(tables: Tables) -> DataFrame:
    """The buyer list labelled with full names (names as stored, joined by spaces)."""
    df = persons_with_discount(tables)
    return df.select("person_id", "buyer_id",
                     full_name(F.col("last_name"), F.col("first_name"), F.col("middle_name")).alias("full_name"),
                     "discount_pct")


def buyer_view(tables: Tables) -> DataFrame:
    """Each buyer row with the person's names, birth date and phone."""
    buyers = tables["buyers"].withColumn("_person", F.col("person_id"))
    return left_join_keyed(buyers, tables["persons"].withColumnRenamed("person_id", "_person"), "_person").select(
        "buyer_id", "person_id", "last_name", "first_name", "middle_name", "birth_date", "phone", "discount_pct")


def staff_view(tables: Tables) -> DataFrame:
    """Each staff row with names, contact, document, title and access level.
    The sign-in code is never selected."""
    titles = tables["job_titles"].select("title_id", "title", "access_level")
    return (tables["staff"].select("staff_id", "person_id", "title_id", "passport_id")
            .join(tables["persons"], "person_id", "left")
            .join(titles, "title_id", "left")
            .select("staff_id", "person_id", "last_name", "first_name", "middle_name", "birth_date", "phone",
                    "passport_id", "title", "access_level"))


def stock_view(tables: Tables) -> DataFrame:
    """Every pack in stock with serial, product details and first-delivery price.
    Expired packs are listed too."""
    products = tables["products"].select("product_id", "name", "manufacturer", "dosage", "prescription_only")
    return (tables["packs"].where(F.col("in_stock")).select("pack_id", "serial", "product_id")
            .join(products, "product_id", "left")
            .join(pack_prices(tables["deliveries"]), "pack_id", "left")
            .select("pack_id", "serial", "name", "manufacturer", "dosage", "prescription_only", "price"))


def offer_view(tables: Tables) -> DataFrame:
    """Each offer with its supplier, product, maker, quantity and wholesale price."""
    products = tables["products"].select("product_id", "name", "manufacturer")
    return tables["offers"].join(products, "product_id", "left").select(
        "offer_id", "supplier_name", "name", "manufacturer", "product_id", "quantity", "wholesale_price")


def product_name_list(tables: Tables) -> DataFrame:
    """The catalogue pick-list: id, name and manufacturer as stored."""
    return tables["products"].select("product_id", "name", "manufacturer")


def persons_with_discount_job(spark: SparkSession, root: str) -> DataFrame:
    return persons_with_discount(read_tables(spark, root))


def buyer_full_names_job(spark: SparkSession, root: str) -> DataFrame:
    return buyer_full_names(read_tables(spark, root))


def buyer_view_job(spark: SparkSession, root: str) -> DataFrame:
    return buyer_view(read_tables(spark, root))


def staff_view_job(spark: SparkSession, root: str) -> DataFrame:
    return staff_view(read_tables(spark, root))


def stock_view_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_view(read_tables(spark, root))


def offer_view_job(spark: SparkSession, root: str) -> DataFrame:
    return offer_view(read_tables(spark, root))


def product_name_list_job(spark: SparkSession, root: str) -> DataFrame:
    return product_name_list(read_tables(spark, root))


# The same results written as SQL for DuckDB over the stored tables; the tests compare them.
PERSONS_WITH_DISCOUNT_SQL = """
SELECT p.person_id, b.buyer_id, p.last_name, p.first_name, p.middle_name, coalesce(b.discount_pct, 0) AS discount_pct
FROM persons p LEFT JOIN buyers b ON b.person_id = p.person_id
"""

BUYER_FULL_NAMES_SQL = """
SELECT p.person_id, b.buyer_id, concat_ws(' ', p.last_name, p.first_name, p.middle_name) AS full_name,
       coalesce(b.discount_pct, 0) AS discount_pct
FROM persons p LEFT JOIN buyers b ON b.person_id = p.person_id
"""

BUYER_VIEW_SQL = """
SELECT b.buyer_id, b.person_id, p.last_name, p.first_name, p.middle_name, p.birth_date, p.phone, b.discount_pct
FROM buyers b LEFT JOIN persons p ON p.person_id = b.person_id
"""

STAFF_VIEW_SQL = """
SELECT s.staff_id, s.person_id, p.last_name, p.first_name, p.middle_name, p.birth_date, p.phone, s.passport_id,
       t.title, t.access_level
FROM staff s LEFT JOIN persons p ON p.person_id = s.person_id LEFT JOIN job_titles t ON t.title_id = s.title_id
"""

STOCK_VIEW_SQL = """
SELECT k.pack_id, k.serial, p.name, p.manufacturer, p.dosage, p.prescription_only, d.price
FROM packs k LEFT JOIN products p ON p.product_id = k.product_id
LEFT JOIN (SELECT pack_id, arg_min(retail_price, delivery_id) AS price FROM deliveries GROUP BY pack_id) d ON d.pack_id = k.pack_id
WHERE k.in_stock
"""

OFFER_VIEW_SQL = """
SELECT o.offer_id, o.supplier_name, p.name, p.manufacturer, o.product_id, o.quantity, o.wholesale_price
FROM offers o LEFT JOIN products p ON p.product_id = o.product_id
"""

PRODUCT_NAME_LIST_SQL = "SELECT product_id, name, manufacturer FROM products"
