"""Streaming jobs equal their batch counterparts and survive a stop and restart."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pillbox.catalog import read_tables
from pillbox.operators.sales import shift_running_revenue
from pillbox.streaming import posting, revenue


def _split(src: str, dest: str, sort_cols: list[str], parts: int) -> list[str]:
    """Write a table as `parts` Parquet files in `dest`, in the given order."""
    table = pq.read_table(src).sort_by([(c, "ascending") for c in sort_cols])
    os.makedirs(dest, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), p)
        paths.append(p)
    return paths


def _arrive(src: str, folder: str, order: int) -> None:
    """Copy a file into a watched folder with a modification time that keeps
    the files in arrival order (the stream source orders files by it)."""
    dest = shutil.copy(src, folder)
    stamp = 1_700_000_000 + order
    os.utime(dest, (stamp, stamp))


def test_shift_revenue_stream_equals_last_running_revenue(spark, sf001):
    work = tempfile.mkdtemp(prefix="revenue-stream-")
    log_dir = os.path.join(work, "receipts")
    # Receipts arrive in id order, not time order, so late receipts occur.
    files = _split(os.path.join(sf001, "receipts.parquet"), os.path.join(work, "staged"), ["receipt_id"], 3)
    os.makedirs(log_dir)
    tables = read_tables(spark, sf001)
    out = os.path.join(work, "out")
    _arrive(files[0], log_dir, 0)
    revenue.run_shift_revenue(spark, log_dir, tables, out)
    for i, f in enumerate(files[1:], start=1):
        _arrive(f, log_dir, i)
    got = revenue.run_shift_revenue(spark, log_dir, tables, out).toPandas().set_index("shift_id")
    run = shift_running_revenue(tables).toPandas().sort_values(["sold_at", "receipt_id"])
    last = run.groupby("shift_id").running_revenue.last()
    counts = run.groupby("shift_id").size()
    assert (got.revenue.sort_index() == last.sort_index()).all()
    assert (got.receipts.sort_index() == counts.sort_index()).all()


REQUEST_OUTCOMES_SQL = """
WITH firsts AS (
  SELECT request_id, any_value(CAST(received_at AS DATE)) AS received_day, any_value(kind) AS kind,
         bool_or(body IS NULL OR NOT CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END) AS bad,
         count(*) AS n
  FROM api_requests GROUP BY request_id)
SELECT received_day, kind, count(*) AS requests, CAST(sum(n) - count(*) AS BIGINT) AS copies,
       count(*) FILTER (WHERE bad) AS bad_bodies
FROM firsts GROUP BY received_day, kind
"""


def test_replayed_sale_batch_is_posted_once(spark, sf001):
    tables = read_tables(spark, sf001)
    work = tempfile.mkdtemp(prefix="sales-replay-")
    batch = tables["api_requests"].where("kind = 'sale'").dropDuplicates(["request_id"])
    posting.post_batch(batch, 0, tables, work)
    first = posting.posted_outcomes(spark, work).count()
    # A replay of the same batch id (as after a failure between commit and checkpoint) changes nothing.
    posting.post_batch(batch, 0, tables, work)
    assert posting.posted_outcomes(spark, work).count() == first
    assert len(posting.committed_batches(spark, work)) == 1
    # A batch folder left without its marker (a crash mid-write) is ignored and the batch is redone.
    os.makedirs(os.path.join(work, "batches", "batch=1.deadbeef", "outcomes"))
    later = tables["api_requests"].where("kind = 'sale'").limit(0)
    posting.post_batch(later, 1, tables, work)
    assert len(posting.committed_batches(spark, work)) == 2
    assert posting.posted_outcomes(spark, work).count() == first
