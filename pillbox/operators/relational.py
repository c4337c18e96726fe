"""Scans, filters, lookups and sorts over the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..catalog import SPECS, STORED_TABLES, Tables
from ..lineage import reliable_checkpoint
from .ids import with_positions


def scan_table(tables: Tables, name: str) -> DataFrame:
    """Every row and column of one of the eleven stored tables; any other name fails."""
    if name not in STORED_TABLES:
        raise ValueError(f"unknown table {name!r}")
    return tables[name]


def filter_by_attributes(tables: Tables, name: str, attributes: dict[str, str | None]) -> DataFrame:
    """Rows matching every column = value pair, each text value cast to the column's type.

    No attributes keeps every row; a null value keeps none.  An unknown table
    or column fails at once; a value that cannot be cast fails when the job
    runs (ANSI cast).  The predicate is a plain comparison with a literal, so
    it reaches the Parquet scan.
    """
    df = scan_table(tables, name)
    spec = SPECS[name]
    cond: Column = F.lit(True)
    for column, value in attributes.items():
        if column not in spec.columns:
            raise ValueError(f"table {name!r} has no column {column!r}")
        literal = F.lit(value).cast(spec.type_of(column))
        cond = cond & (F.col(column) == literal)
    return df.where(cond)


def period_bounds(start: dt.date | str | None, end: dt.date | str | None) -> tuple[dt.date, dt.date]:
    """Both dates must be given and start must come before end."""
    if start is None or end is None or start == "" or end == "":
        raise ValueError("a period needs both a start and an end date")
    s = dt.date.fromisoformat(start) if isinstance(start, str) else start
    e = dt.date.fromisoformat(end) if isinstance(end, str) else end
    if not s < e:
        raise ValueError(f"empty period: start {s} is not before end {e}")
    return s, e


def filter_period(df: DataFrame, column: str, start, end) -> DataFrame:
    """Rows with start 00:00:00 <= column <= end 00:00:00.

    A timestamp is compared with two dates, so the end day counts only at
    exactly midnight.  The bounds are literals and reach the Parquet scan.
    """
    s, e = period_bounds(start, end)
    # Built from text so the session time zone plays no part.
    lo = F.lit(f"{s.isoformat()} 00:00:00").cast(T.TimestampNTZType())
    hi = F.lit(f"{e.isoformat()} 00:00:00").cast(T.TimestampNTZType())
    return df.where((F.col(column) >= lo) & (F.col(column) <= hi))


def search_column(df: DataFrame, column: str, text: str | None) -> DataFrame:
    """Rows whose column, as text, contains `text` ignoring case.

    The text is trimmed; empty text keeps every row.  The match is a literal
    substring match ('%' and '_' mean themselves); null never matches.
    """
    needle = (text or "").strip()
    if not needle:
        return df
    return df.where(F.lower(F.col(column).cast("string")).contains(F.lower(F.lit(needle))))


NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def sort_keys(column: str, ties: list[str]) -> list[Column]:
    """Sort order of a list header: numbers by value, then other text by its
    lower-cased form (code-point order), then nulls, then the tie columns."""
    text = F.regexp_replace(F.col(column).cast("string"), r"(?U)^\s+|\s+$", "")
    is_number = text.rlike(NUMBER_PATTERN)
    # Doubles hold any size of number; numbers that are one double are told apart as decimals.
    number = F.when(is_number, text.try_cast("double"))
    exact = F.when(is_number, text.try_cast("decimal(38,12)"))
    group = F.when(F.col(column).isNull(), 2).when(is_number, 0).otherwise(1)
    lowered = F.when(group == 1, F.lower(F.col(column).cast("string")))
    return [group.asc(), number.asc_nulls_last(), exact.asc_nulls_last(), lowered.asc_nulls_last(),
            *[F.col(t).asc() for t in ties]]


def sort_rows(df: DataFrame, column: str, ties: list[str]) -> DataFrame:
    """The rows in list-header order (a range-partitioned global sort)."""
    return df.orderBy(*sort_keys(column, ties))


def sort_positions(df: DataFrame, column: str, ties: list[str], out: str = "sort_pos") -> DataFrame:
    """Rows with their 1-based position in list-header order; `ties` must tell rows apart."""
    return with_positions(df, sort_keys(column, ties), out)


# Keys of at most this many rows are sent to every task: 8 bytes each, 16 MB in all.
BROADCAST_KEYS = 2_000_000


def keep_matching(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows of `df` whose value (a 64-bit number) is among `keys`.

    The keys are counted first: few are broadcast, so that `df` is filtered where it is
    read, and many are joined by a shuffle.
    """
    keys = reliable_checkpoint(keys.distinct())
    few = keys.count() <= BROADCAST_KEYS
    return df.join(F.broadcast(keys) if few else keys, column, "left_semi")


def first_per_key(df: DataFrame, key: str, order: str, columns: list[str] | None = None,
                  count_as: str | None = None) -> DataFrame:
    """One row per key: the one with the lowest `order` value (a unique id).

    Each column is taken with `min_by(column, order)`: a partial (map-side)
    hash aggregate, so a key holding many rows never lands in one task whole
    and no sort is needed.
    """
    columns = columns if columns is not None else [c for c in df.columns if c not in (key, order)]
    aggs = [F.min(order).alias(order)] + [F.min_by(c, order).alias(c) for c in columns]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(key).agg(*aggs)


def first_delivery_per_pack(deliveries: DataFrame) -> DataFrame:
    """Each pack's delivery with the lowest delivery_id, and how many it has."""
    return first_per_key(deliveries, "pack_id", "delivery_id",
                         ["offer_id", "retail_price", "delivered_on", "markup_pct"], count_as="deliveries")


def pack_prices(deliveries: DataFrame) -> DataFrame:
    """(pack_id, price): the retail price of each pack's first delivery."""
    return first_per_key(deliveries, "pack_id", "delivery_id", ["retail_price"]).select(
        "pack_id", F.col("retail_price").alias("price"))


def buyer_per_person(buyers: DataFrame) -> DataFrame:
    """(person_id, buyer_id, discount_pct) of each person's lowest-id buyer row."""
    return first_per_key(buyers.where(F.col("person_id").isNotNull()), "person_id", "buyer_id",
                         ["discount_pct"])


def lookup_expand(df: DataFrame, dim: DataFrame, key: str, dim_order: str, columns: list[str]) -> DataFrame:
    """Add chosen columns from at most one matching row of `dim`.

    When several dim rows match, the one with the lowest `dim_order` is used;
    with none the columns are null.  Row count never changes.
    """
    one = first_per_key(dim.where(F.col(key).isNotNull()), key, dim_order,
                        [c for c in columns if c != dim_order])
    return left_join_keyed(df, one.select(key, *columns), key)


def join_filter(left: DataFrame, right: DataFrame, join_column: str, filter_column: str, value) -> DataFrame:
    """Left rows once per right row that joins on `join_column` and whose
    `filter_column` equals `value` -- not a semi join, so a left row with two
    such right rows appears twice.  Only the left columns are returned; a null
    value matches nothing."""
    matches = right.where(F.col(filter_column) == F.lit(value)).select(join_column)
    return left.join(matches, join_column, "inner").select(*left.columns)


def left_join_keyed(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """`df` left-joined to `dim` on `key`, with null keys spread out.

    A null key never matches, but in a shuffled join every null lands in the
    same task, and anonymous receipts are about a third of all receipts.  Null
    keys are replaced, for the join only, by distinct negative numbers drawn
    from a hash of the row; ids are positive, so these match nothing and are
    spread over all tasks.  One pass, no union.
    """
    spread = F.lit(-1).cast("bigint") - F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(1 << 30))
    keyed = df.withColumn("_join_key", F.coalesce(F.col(key), spread))
    return keyed.join(dim.withColumnRenamed(key, "_join_key"), "_join_key", "left").drop("_join_key")


def project_columns(df: DataFrame, columns: list[str] | dict[str, str], hide: tuple[str, ...] = ()) -> DataFrame:
    """Pick, order and rename columns for a list; hidden columns are dropped.

    `columns` is a list of names in display order, or a mapping from name to
    display label in display order.  Unknown names fail at once.
    """
    labels = columns if isinstance(columns, dict) else {c: c for c in columns}
    missing = [c for c in labels if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}")
    return df.select(*[F.col(c).alias(label) for c, label in labels.items() if c not in hide])
