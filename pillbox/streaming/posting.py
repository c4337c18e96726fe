"""Posting sale requests from the request log as it streams in.

Sale requests are de-duplicated on request_id by a stateful streaming
operator, so a re-delivered copy is dropped even when it arrives in a later
micro-batch.  Each micro-batch is posted by the batch posting job in arrival
order (received_at, then request_id) against the stock as it stands after
all earlier batches (see `stock`).

Each batch writes into a fresh folder named by batch id and attempt, and is
committed by one small file that also holds what the next batch has to know: the
last ids issued and where the stock is.  So a batch reads one earlier commit and
no history.  A replayed batch that is committed already is skipped, and one that
failed before is written again from scratch, so a batch is posted exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..catalog import REQUESTS_SCHEMA, Tables, read_tables
from ..operators.posting import post_sales, sale_requests
from ..session import new_run_dir
from .sources import read_stream
from .stock import BUCKET_ROWS, Stock

OUTCOME_SCHEMA = "request_id bigint, status string, error_code string, receipt_id bigint, total decimal(24,6)"
COMMIT_SCHEMA = ("batch_id bigint, folder string, receipt_high bigint, line_high bigint, "
                 "stock string, buckets bigint, sold array<struct<batches: bigint, folder: string>>")
# Sold packs of so many batches are kept apart before they are folded together.
COMPACT_EVERY = 20


def commits(spark: SparkSession, out_dir: str, batch: int | str = "*") -> list[Row]:
    """What committed batches noted, by batch; of one batch or of all.  Any read error but a
    missing path stops the caller: taken for an empty history it would post sales twice."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{out_dir}/commits/{batch}").orderBy("batch_id").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def committed_batches(spark: SparkSession, out_dir: str) -> list[str]:
    """Folders of committed batches."""
    return [c["folder"] for c in commits(spark, out_dir)]


def post_batch(batch: DataFrame, batch_id: int, tables: Tables, out_dir: str,
               compact_every: int = COMPACT_EVERY, bucket_rows: int = BUCKET_ROWS) -> None:
    """Post one micro-batch, unless it is committed already."""
    spark = batch.sparkSession
    if commits(spark, out_dir, batch_id):
        return
    if batch_id:
        before = commits(spark, out_dir, batch_id - 1)
        if not before:
            raise ValueError(f"{out_dir} does not hold batch {batch_id - 1}, which batch {batch_id} follows")
        top_receipt, top_line = before[0]["receipt_high"], before[0]["line_high"]
        stock = Stock(spark, before[0]["stock"], before[0]["buckets"], [tuple(part) for part in before[0]["sold"]])
    else:
        top_receipt, top_line = _max(tables["receipts"], "receipt_id"), _max(tables["receipt_lines"], "line_id")
        stock = Stock.create(tables, f"{out_dir}/stock/{uuid.uuid4().hex}", bucket_rows)

    folder = f"{out_dir}/batches/batch={batch_id}.{uuid.uuid4().hex[:8]}"
    batch = batch.persist()
    # The outer form keeps Spark from decoding each body once more in a filter for empty lists.
    listed = sale_requests(batch).select(F.explode_outer("pack_ids").alias("pack_id")).where("pack_id is not null")
    packs, deliveries = stock.named(listed.distinct())
    current = tables.replaced(packs=packs, deliveries=deliveries)
    current.issued.update(receipt_id=top_receipt, line_id=top_line)
    result = post_sales(batch, current, arrival_order=True)
    result.outcomes.write.parquet(f"{folder}/outcomes")
    result.receipts.write.parquet(f"{folder}/receipts")
    result.receipt_lines.write.parquet(f"{folder}/receipt_lines")
    result.sold_packs.join(packs.select("pack_id", "serial"), "pack_id").write.parquet(f"{folder}/sold_packs")
    batch.unpersist()
    stock.add_sold(f"{folder}/sold_packs", compact_every)
    top_receipt = max(top_receipt, _max(spark.read.parquet(f"{folder}/receipts"), "receipt_id"))
    top_line = max(top_line, _max(spark.read.parquet(f"{folder}/receipt_lines"), "line_id"))
    # One file, which the file system moves to its place whole; an attempt that failed before left none.
    spark.createDataFrame([(batch_id, folder, top_receipt, top_line, stock.folder, stock.buckets, stock.sold)], COMMIT_SCHEMA) \
        .coalesce(1).write.mode("append").parquet(f"{out_dir}/commits/{batch_id}")


def _max(df: DataFrame, key: str) -> int:
    v = df.agg(F.max(key)).first()[0]
    return int(v) if v is not None else 0


def start_sales_stream(log: DataFrame, tables: Tables, out_dir: str, trigger: dict | None = None,
                       compact_every: int = COMPACT_EVERY):
    """Start posting the sale requests of a request-log stream."""
    sales = log.where(F.col("kind") == "sale").dropDuplicates(["request_id"])
    return (sales.writeStream.option("checkpointLocation", f"{out_dir}/checkpoints/sales")
            .foreachBatch(lambda df, batch_id: post_batch(df, batch_id, tables, out_dir, compact_every))
            .trigger(**(trigger or {"availableNow": True})).start())


def posted_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Outcomes of every committed batch."""
    folders = committed_batches(spark, out_dir)
    if not folders:
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    return spark.read.schema(OUTCOME_SCHEMA).parquet(*[f"{f}/outcomes" for f in folders])


def run_sales_stream(spark: SparkSession, log_path: str, tables: Tables, out_dir: str,
                     max_files: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Post every sale request available now, resuming from the checkpoint."""
    stream = read_stream(spark, log_path, REQUESTS_SCHEMA, max_files=max_files)
    start_sales_stream(stream, tables, out_dir, compact_every=compact_every).awaitTermination()
    return posted_outcomes(spark, out_dir)


def post_sales_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return run_sales_stream(spark, f"{root}/api_requests.parquet", read_tables(spark, root),
                            new_run_dir(spark, "post_sales_stream"))
