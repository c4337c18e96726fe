"""Packing tokenised documents into training sequences of fixed length."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pillbox.llm import tokens

SEQUENCE_LENGTH = 2048
# Pieces that one task packs among themselves: enough that the sequences left
# partly filled at the end of a task do not count, few enough for its memory.
PIECES_PER_TASK = 200_000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_LENGTH, end_id: int = 0,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The ids of each document (null text: empty) with `end_id` after them, cut to pieces.

    Only documents longer than `capacity` are cut; all their pieces are full
    but the first.  Columns: doc_id, piece (from 0), start (the document's ids
    before it), length, ids (unsigned 32-bit little-endian).
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.id_encoder(tokenizer).encode
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                total = len(ids) // 4
                starts = [0, *range(total % capacity or capacity, total, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], total])):
                    rows.append((doc_id, piece, a, b - a, ids[4 * a:4 * b]))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema) \
                if rows else pa.RecordBatch.from_pylist([], schema)

    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary"))


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sum-of-squares packing of one task's pieces, longest first.

    Each piece goes into the open sequence after which the squared counts of
    open sequences per gap add up to the least; a new one is opened only when
    the piece fits nowhere.  Returns the sequence and offset of each piece,
    and the number of sequences.
    """
    sequences, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    counts = np.zeros(capacity + 1, np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        # Moving a sequence from gap g to gap g - size changes the sum by
        # 2 * counts[g - size] + 2 - 2 * counts[g]; a filled one leaves the sum.
        before, after = counts[size:capacity], 2 * counts[:capacity - size] + 2
        after[:1] = 1
        change = np.where(before > 0, after - 2 * before, np.iinfo(np.int64).max)
        best = int(change.argmin()) if len(change) else 0
        if len(change) and before[best]:
            gap = size + best
            sequence = by_gap[gap].pop()
            counts[gap] -= 1
        else:
            gap, sequence = capacity, opened
            opened += 1
        sequences[i], offsets[i] = sequence, capacity - gap
        if gap > size:
            by_gap[gap - size].append(sequence)
            counts[gap - size] += 1
    return sequences, offsets, opened


def pack(pieces: DataFrame, tasks: int, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Adds sequence_id and offset (place in that sequence, without gaps) to each piece.

    `length` must be 1 to `capacity`; other columns are kept, and columns
    named like the new ones are replaced.  Pieces are dealt evenly over
    `tasks`, and each task packs its own; full pieces are sequences of their
    own and never wait in memory.
    """
    pieces = pieces.drop("sequence_id", "offset")

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = TaskContext.get().partitionId() << 40
        waiting = []
        for batch in batches:
            full = pc.equal(batch["length"], capacity)
            alone = batch.filter(full)
            yield from _placed([alone], np.arange(used, used + alone.num_rows), np.zeros(alone.num_rows, np.int64))
            used += alone.num_rows
            waiting.append(batch.filter(pc.invert(full)))
        if waiting:
            lengths = np.concatenate([b["length"].to_numpy(zero_copy_only=False) for b in waiting]).astype(np.int64)
            if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
                raise ValueError(f"lengths must be 1 to {capacity}")
            sequences, offsets, _ = place(lengths, capacity)
            yield from _placed(waiting, sequences + used, offsets)

    schema = StructType(pieces.schema.fields[:]).add("sequence_id", "long").add("offset", "long")
    return pieces.repartition(tasks).mapInArrow(assign, schema)


def _placed(batches: list[pa.RecordBatch], sequences: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
    at = 0
    for b in batches:
        to = at + b.num_rows
        if b.num_rows:
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(sequences[at:to]), pa.array(offsets[at:to])],
                                             [*b.schema.names, "sequence_id", "offset"])
        at = to


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_LENGTH, with_ids: bool = False) -> DataFrame:
    """Where each piece of each document goes: doc_id, piece, start, length,
    ids_crc32, sequence_id, offset, and on request the piece's ids.

    An empty table gives no rows, an empty text a piece with the end id alone,
    and repeated rows are packed each for itself.
    """
    pieces = token_pieces(docs, tokenizer, capacity).withColumn("ids_crc32", F.crc32("ids"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    tasks = max(1, -(-docs.count() // PIECES_PER_TASK))
    return pack(pieces.select(columns), tasks, capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The ids of each packed sequence, from pieces that carry theirs."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda x: x["ids"])
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda a, x: F.concat(a, x)).alias("ids"), F.sum("length").alias("length"))


def pack_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokens.tokenizer_file())
