"""Positions in a global order, and new keys for new rows made from them.

A global row_number would put every row in one partition, and
monotonically_increasing_id depends on how the data is split.  Instead the rows are
split into ranges of about equal size (Spark samples the order for their
edges, so outlying values do no harm) and sorted within each range.  A row's position is
its place in its range plus the sizes of the ranges before it.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..catalog import Tables
from ..lineage import reliable_checkpoint

# monotonically_increasing_id counts the rows of a partition in its lower 33 bits.
ROW_BITS = 33


def with_positions(df: DataFrame, order: list[Column], out: str, size_col: str | None = None) -> DataFrame:
    """Add `out`: each row's position from 1 in the order, in which no two rows may be equal.

    With `size_col`, a row takes up that many positions (none if null or
    negative) and `out` is its last one.  The ranges are stored before they are
    counted, since a range computed again could have other edges.
    """
    rank = F.monotonically_increasing_id().bitwiseAND((1 << ROW_BITS) - 1) + 1
    ranked = reliable_checkpoint(df.repartitionByRange(*order).sortWithinPartitions(*order)
                                 .withColumn("_range", F.spark_partition_id()).withColumn("_rank", rank))
    last = F.col("_rank")
    if size_col:
        size = F.greatest(F.coalesce(F.col(size_col).cast("bigint"), F.lit(0)), F.lit(0))
        ranked = ranked.withColumn("_size", size)
        last = F.sum("_size").over(Window.partitionBy("_range").orderBy("_rank").rowsBetween(Window.unboundedPreceding, 0))
    sizes = ranked.groupBy("_range").agg(F.sum("_size") if size_col else F.count(F.lit(1))).collect()
    # One row per range, so never more than there are partitions.
    ranges, counts = zip(*sorted(map(tuple, sizes))) if sizes else ((), ())
    before = df.sparkSession.createDataFrame(list(zip(ranges, accumulate(counts, initial=0))), "_range int, _before bigint")
    return (ranked.withColumn(out, last).join(F.broadcast(before), "_range")
            .withColumn(out, F.col(out) + F.col("_before")).drop("_range", "_rank", "_size", "_before"))


def assign_ids(df: DataFrame, order_col: str, high_water: int, out: str = "new_id",
               size_col: str | None = None) -> DataFrame:
    """Add `out`: keys above `high_water`, rising strictly with `order_col`.

    `order_col` must be a non-null column unique per row.  With `size_col`, each
    row receives a block of that many consecutive keys and `out` is the block's
    first key (rows of size 0 get the next key without using it).
    """
    placed = with_positions(df, [F.col(order_col)], out, size_col)
    first = F.col(out) + F.lit(high_water).cast("bigint")
    if size_col:
        first = first + 1 - F.greatest(F.coalesce(F.col(size_col).cast("bigint"), F.lit(0)), F.lit(0))
    return placed.withColumn(out, first)


def assign_several(df: DataFrame, order_col: str, high_waters: dict[str, int]) -> DataFrame:
    """Add one new key per entry of `high_waters`, above its value and rising with `order_col`."""
    placed = with_positions(df, [F.col(order_col)], "_position")
    return placed.withColumns({out: F.col("_position") + F.lit(top).cast("bigint") for out, top in high_waters.items()}).drop("_position")


def table_high_water(df: DataFrame, key: str) -> int:
    """The largest key in a table (0 for an empty table)."""
    v = df.agg(F.max(key)).first()[0]
    return int(v) if v is not None else 0


def last_key(tables: Tables, name: str, key: str) -> int:
    """The last key issued for a table: as recorded, or else the largest one it holds."""
    return tables.issued[key] if key in tables.issued else table_high_water(tables[name], key)


def read_high_water(spark: SparkSession, path: str, table: str) -> int | None:
    """The last key issued for `table`, as stored under `path`, if any."""
    try:
        rows = spark.read.parquet(path).where(F.col("table_name") == table).agg(F.max("high_water")).first()
    except Exception:
        return None
    return int(rows[0]) if rows and rows[0] is not None else None


def write_high_water(spark: SparkSession, path: str, marks: dict[str, int]) -> None:
    """Store the last key issued per table, so deleted keys are never reused."""
    spark.createDataFrame(list(marks.items()), "table_name string, high_water bigint").coalesce(1) \
        .write.mode("append").parquet(path)
