"""Each shift's current till revenue, kept up to date as receipts arrive.

Receipts are a stream; the lines, deliveries and buyers they are priced from
are static tables joined to each micro-batch.  Quotes are summed per shift
in a stateful streaming aggregation, so late receipts count whenever they
arrive, and the checkpoint makes a restart resume without counting a receipt
twice.  State is one row per shift.  A batch stores the shifts that it changed;
a shift's current revenue is what the latest batch stored for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import SPECS, Tables, read_tables
from ..lineage import reliable_checkpoint
from ..operators.relational import left_join_keyed
from ..operators.sales import GROSS, quote, quote_lists, till_discount
from ..session import new_run_dir
from .monitor import overwrite_each_batch
from .sources import read_stream


def static_pricing(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """(per-receipt pack sums, per-person till discounts), materialised once.

    Both come from static tables; checkpointing them before the stream starts
    keeps each micro-batch to two joins instead of re-aggregating every line.
    """
    sums = quote_lists(tables["receipt_lines"].select("receipt_id", "pack_id"), "receipt_id", tables)
    return reliable_checkpoint(sums), reliable_checkpoint(till_discount(tables["buyers"]))


def quoted_receipts(receipts: DataFrame, sums: DataFrame, discounts: DataFrame) -> DataFrame:
    """Receipts (static or streaming) with the till's quote."""
    df = left_join_keyed(receipts.join(sums, "receipt_id", "left"), discounts, "person_id")
    pack_sum = F.when(F.col("entries").isNull(), F.lit(0).cast(GROSS)).otherwise(F.col("pack_sum"))
    _, q = quote(pack_sum, F.coalesce(F.col("till_discount"), F.lit(0).cast("decimal(7,2)")))
    return df.select("receipt_id", "shift_id", "sold_at", q.alias("quote"))


def shift_revenue(quoted: DataFrame) -> DataFrame:
    return quoted.groupBy("shift_id").agg(
        F.coalesce(F.sum("quote"), F.lit(0)).cast("bigint").alias("revenue"),
        F.count(F.lit(1)).alias("receipts"), F.max("sold_at").alias("last_sold_at"))


def start_shift_revenue(receipts: DataFrame, tables: Tables, out_dir: str, trigger: dict | None = None):
    agg = shift_revenue(quoted_receipts(receipts, *static_pricing(tables)))
    return (agg.writeStream.outputMode("update")
            .option("checkpointLocation", f"{out_dir}/checkpoints/revenue")
            .foreachBatch(overwrite_each_batch(f"{out_dir}/revenue")).trigger(**(trigger or {"availableNow": True})).start())


def run_shift_revenue(spark: SparkSession, receipts_path: str, tables: Tables, out_dir: str) -> DataFrame:
    """Process every receipt available now (resuming from the checkpoint); return the current result."""
    stream = read_stream(spark, receipts_path, SPECS["receipts"].schema)
    start_shift_revenue(stream, tables, out_dir).awaitTermination()
    return current_revenue(spark, out_dir)


def current_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """The revenue of every shift after the batches so far."""
    values = ["revenue", "receipts", "last_sold_at"]
    stored = spark.read.parquet(f"{out_dir}/revenue")
    return (stored.groupBy("shift_id").agg(F.max_by(F.struct(*values), "batch").alias("latest"))
            .select("shift_id", *[f"latest.{v}" for v in values]))


def shift_revenue_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return run_shift_revenue(spark, f"{root}/receipts.parquet", read_tables(spark, root),
                             new_run_dir(spark, "shift_revenue_stream"))
