"""Approximate nearest neighbours of vectors by cross-polytope hashing."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pillbox.lineage import reliable_checkpoint
from pillbox.session import checkpoint_root

# Hash tables, and the most axes of each by which a query looks.
TABLES, PROBES = 3, 32
# How fast the share of the vectors shrinks with which a query is compared.  On unclustered
# 64-dimensional vectors this finds over nine tenths of the true five nearest.
SHRINK = 0.2
# Vectors, and queries, of one bucket that one task compares at a time.
BLOCK_VECTORS = 50_000
# Products that are held at a time, and what single precision may take off a cosine.
SLICE, ROUNDING = 4_000_000, 1e-5
ROTATIONS = 3


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """A table's pseudo-rotation: random signs and a fast Hadamard transform, three times over."""
    size = 1 << (vectors.shape[1] - 1).bit_length()
    x = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    for signs in np.random.default_rng(table).choice([-1.0, 1.0], (ROTATIONS, size)):
        x, half = x * signs, 1
        while half < size:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), size)
            half *= 2
        x /= np.sqrt(size)
    return x


@functools.lru_cache(64)
def rotation(length: int, table: int) -> np.ndarray:
    """The table's rotation as a matrix."""
    return rotate(np.eye(length), table)


def closeness(vectors: np.ndarray, table: int) -> np.ndarray:
    """How near each vector is to each signed axis once it is rotated."""
    x = vectors @ rotation(vectors.shape[1], table)
    return np.concatenate([x, -x], 1)


def cells(vectors: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each vector: its nearest and its second nearest axis."""
    near = closeness(vectors, table)
    rows = np.arange(len(near))
    first = near.argmax(1)
    near[rows, first] = -np.inf
    return first, near.argmax(1)


def searched_share(vectors: int) -> float:
    """The share of a table's cells in which a query looks, given the number of vectors."""
    return max(vectors, 1) ** -SHRINK


def nearest_cells(vectors: np.ndarray, table: int, probes: int, share: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest axes of each query, and for each of them which second axes make up cells to look in.

    These are the cells with the greatest sum of both, as many as the share says."""
    near = closeness(vectors, table)
    axes = near.shape[1]
    first = np.argsort(-near, axis=1, kind="stable")[:, :probes]
    both = np.take_along_axis(near, first, 1)[:, :, None] + near[:, None, :]
    # No vector has an axis twice, and its opposite only if it has no other.
    np.put_along_axis(both, first[:, :, None], -np.inf, 2)
    flat = both.reshape(len(near), -1)
    wanted = min(flat.shape[1], max(1, int(np.ceil(share * axes * (axes - 1)))))
    least = -np.partition(-flat, wanted - 1, axis=1)[:, wanted - 1]
    return first, both >= least[:, None, None]


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def vector_type(column: str, frame: DataFrame) -> str:
    """Single precision where the column has it, to halve what is shuffled; else double."""
    return "array<float>" if frame.schema[column].dataType.simpleString() == "array<float>" else "array<double>"


def by_length(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows of a batch by the length of their vectors, with the vectors at length 1."""
    lengths = batch["vector"].value_lengths().to_numpy()
    for length in np.unique(lengths):
        part = batch.take(pa.array(np.flatnonzero(lengths == length)))
        vectors = matrix(part["vector"])
        yield part, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def bucket_number(length: int, table: int, first: np.ndarray, part: np.ndarray | int) -> np.ndarray:
    """One number for a vector length, a table, a nearest axis and a part of the second axes."""
    return ((length * 64 + table) << 40) + (first.astype(np.int64) << 20) + part


def index_rows(groups: DataFrame, tables: int, parts: int) -> DataFrame:
    """A row for each table of each vector, with its bucket and its second axis.

    A bucket holds the vectors with one nearest axis; `parts` splits it by the second."""

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, vectors in by_length(batch):
                for table in range(tables):
                    first, second = cells(vectors, table)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bucket_number(vectors.shape[1], table, first, second % parts)), pa.array(second.astype(np.int32)),
                         part["group_id"], part["vector"]], ["bucket", "axis", "group_id", "vector"])

    return groups.select("group_id", "vector").mapInArrow(
        assign, f"bucket long, axis int, group_id long, vector {vector_type('vector', groups)}")


def query_rows(asked: DataFrame, tables: int, parts: int, probes: int, share: float) -> DataFrame:
    """A row for each bucket in which a query looks, with the second axes it looks at as bits."""

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for alike, every in by_length(batch):
                step = max(1, SLICE // (8 * probes * every.shape[1]))
                for at, table in itertools.product(range(0, len(every), step), range(tables)):
                    rows, vectors = alike.slice(at, step), every[at:at + step]
                    first, looked = nearest_cells(vectors, table, probes, share)
                    for part in range(parts):
                        row, probe = np.nonzero(looked[:, :, part::parts].any(2))
                        mine = looked[row, probe] & (np.arange(looked.shape[2]) % parts == part)
                        found = rows.take(pa.array(row))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(bucket_number(vectors.shape[1], table, first[row, probe], part)),
                             pa.array([bits.tobytes() for bits in np.packbits(mine, axis=1)], pa.binary()),
                             found["group_id"], found["least"], found["vector"]], ["bucket", "axes", "group_id", "least", "vector"])

    return asked.select("group_id", "least", "vector").mapInArrow(
        assign, f"bucket long, axes binary, group_id long, least double, vector {vector_type('vector', asked)}")


def best_of(query: np.ndarray, found: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """The places of the k best of each query; ties go to the smaller id."""
    order = np.lexsort((found, -score, query))
    ranked = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


def compare(index: DataFrame, queries: DataFrame, k: int, sizes: DataFrame) -> DataFrame:
    """query_group, group_id and score of the k best in each bucket and block, if they reach the query's `least`.

    Both the vectors and the queries of a large bucket are split into blocks, and each
    block of the one meets each of the other, so no task holds a whole bucket.
    `sizes` has the blocks of the buckets that have more than one."""
    one = lambda name: F.coalesce(F.col(name), F.lit(1))
    one_of = lambda blocks: F.pmod(F.xxhash64("group_id"), one(blocks)).cast("int")
    all_of = lambda blocks: F.explode(F.sequence(F.lit(0), (one(blocks) - 1).cast("int")))
    sizes = F.broadcast(sizes)
    blocks = index.join(sizes, "bucket", "left").withColumn("block", one_of("blocks")).withColumn("query_block", all_of("query_blocks"))
    asked = queries.join(sizes, "bucket", "left").withColumn("query_block", one_of("query_blocks")).withColumn("block", all_of("blocks"))

    def best(asked: pa.Table, found: pa.Table) -> pa.Table:
        hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if asked.num_rows and found.num_rows:
            a, b = matrix(asked["vector"]), matrix(found["vector"])
            a_length, b_length = np.sqrt((a * a).sum(1)), np.sqrt((b * b).sum(1))
            a_near, b_near = (a / a_length[:, None]).astype(np.float32), (b / b_length[:, None]).astype(np.float32)
            a_ids, b_ids = asked["group_id"].to_numpy(), found["group_id"].to_numpy()
            least = asked["least"].to_numpy().astype(np.float32) - np.float32(ROUNDING)
            looked = np.unpackbits(np.frombuffer(b"".join(asked["axes"].to_pylist()), np.uint8).reshape(len(a), -1), axis=1)
            axis = found["axis"].to_numpy()
            order = np.argsort(axis, kind="stable")
            for cell in np.split(order, np.flatnonzero(np.diff(axis[order])) + 1):
                rows = np.flatnonzero(looked[:, axis[cell[0]]])
                there, step = b_near[cell].T, max(1, SLICE // len(cell))
                for at in range(0, len(rows), step):
                    some = rows[at:at + step]
                    rough = a_near[some] @ there
                    row, column = np.divmod(np.flatnonzero(rough >= least[some, None]), len(cell))
                    many = np.flatnonzero(np.bincount(row, minlength=len(some)) > k)
                    if len(many):
                        # The k best of these raise what the query's other vectors have to reach.
                        least[some[many]] = -np.partition(-rough[many], k - 1, axis=1)[:, k - 1] - np.float32(ROUNDING)
                        kept = rough[row, column] >= least[some[row]]
                        row, column = row[kept], column[kept]
                    # Ties at the edge are settled by the exact score and the id.
                    i, j = some[row], cell[column]
                    exact = np.empty(len(i))
                    for part in range(0, len(i), 100_000):
                        x, y = i[part:part + 100_000], j[part:part + 100_000]
                        exact[part:part + 100_000] = (a[x] * b[y]).sum(1) / (a_length[x] * b_length[y])
                    top = best_of(i, b_ids[j], exact, k)
                    hits.append((a_ids[i[top]], b_ids[j[top]], exact[top]))
        query, near, score = map(np.concatenate, zip(*hits))
        top = best_of(query, near, score, k)
        return pa.table({"query_group": query[top], "group_id": near[top], "score": score[top]})

    keys = ["bucket", "block", "query_block"]
    return (asked.select(*keys, "group_id", "least", "axes", "vector").groupBy(keys)
            .cogroup(blocks.select(*keys, "group_id", "axis", "vector").groupBy(keys))
            .applyInArrow(best, "query_group long, group_id long, score double"))


def large_buckets(index: DataFrame, queries: DataFrame) -> DataFrame:
    """The buckets with more than one block of vectors or queries, and how many."""
    count = lambda rows, name: (rows.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias(name))
                                .where(F.col(name) > 1))
    return count(index, "blocks").join(count(queries, "query_blocks"), "bucket", "full")


def nearest(vectors: DataFrame, is_query: str, k: int = 5, tables: int = TABLES, probes: int = PROBES,
            id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The k nearest vectors found for each query, by cosine: query_id, rank, vec_id, score.

    `is_query` is a condition on the columns; all rows but the query's own id
    are candidates.  Ties go to the smaller id, and repeated rows count once.  Equal
    vectors are hashed and compared once for all of them.  Rows without id and
    vectors that are null, empty, zero or hold null or non-finite values take no part;
    vectors of different lengths are not compared.  A query for which the tables
    turn up fewer than k others is compared with every vector.

    The larger the table, the smaller the share of it that a query is compared with.  What a query
    finds in its own bucket of the first table is the least that vectors elsewhere have to reach.
    """
    checkpoint_root(vectors.sparkSession)
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast(vector_type(vector_column, vectors)).alias("vector"),
                           F.expr(is_query).alias("is_query"))
            .where(F.col("id").isNotNull() & usable))
    # The k + 1 smallest ids of equal vectors are all that any query can need of them.
    # Vectors are told apart by a hash first, which is much faster to sort than lists.
    by_id = Window.partitionBy("hash", "vector").orderBy("id")
    groups = reliable_checkpoint(
        rows.select("id", "vector", F.xxhash64("vector").alias("hash")).withColumn("place", F.dense_rank().over(by_id))
        .where(F.col("place") <= k + 1).groupBy("hash", "vector").agg(F.sort_array(F.collect_set("id")).alias("ids"))
        .select("vector", "ids", F.col("ids")[0].alias("group_id")))
    # Queries with equal vectors are asked once, under the smallest of their ids.
    wanted = reliable_checkpoint(rows.where("is_query").select(F.col("id").alias("query_id"), "vector").distinct())
    asked = reliable_checkpoint(wanted.groupBy("vector").agg(F.min("query_id").alias("group_id")))
    queries = reliable_checkpoint(wanted.join(asked, "vector").select("query_id", F.col("group_id").alias("query_group")))
    size = groups.count()
    share = searched_share(size)

    def answers(scored: DataFrame, queries: DataFrame) -> DataFrame:
        best = Window.partitionBy("query_group").orderBy(F.desc("score"), "group_id")
        kept = (scored.groupBy("query_group", "group_id").agg(F.max("score").alias("score"))
                .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1))
        found = (kept.join(groups.select("group_id", "ids"), "group_id").join(queries, "query_group")
                 .select("query_id", F.explode("ids").alias("vec_id"), "score").where("query_id != vec_id"))
        rank = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (found.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))

    def search(asked: DataFrame, tables: int, probes: int) -> DataFrame:
        # A signed axis for each component and each direction; parts keep the buckets of a large table small.
        axes = 2 * (groups.select(F.max(F.size("vector"))).first()[0] or 1)
        parts = min(axes, -(-size // (axes * BLOCK_VECTORS))) or 1
        index, looked = index_rows(groups, tables, parts), query_rows(asked, tables, parts, probes, share)
        return compare(index, looked, k + 1, reliable_checkpoint(large_buckets(index, looked)))

    none = F.lit(-2.0).alias("least")
    first = reliable_checkpoint(search(asked.select("group_id", "vector", none), 1, 1))
    reached = first.withColumn("place", F.row_number().over(Window.partitionBy("query_group").orderBy(F.desc("score")))).where(
        F.col("place") == k + 1).select(F.col("query_group").alias("group_id"), F.col("score").alias("least"))
    asked_again = reliable_checkpoint(asked.join(reached, "group_id", "left").select("group_id", "vector", F.coalesce("least", none).alias("least")))
    found = reliable_checkpoint(answers(first.union(search(asked_again, tables, probes)), queries))

    short = queries.join(found.where(F.col("rank") == k), "query_id", "left_anti")
    # One bucket per vector length.
    everywhere = [F.size("vector").cast("long").alias("bucket"), F.col("group_id").alias("group_id"), F.col("vector").alias("vector")]
    every = groups.select(*everywhere, F.lit(0).alias("axis"))
    again = (asked.join(short.select(F.col("query_group").alias("group_id")).distinct(), "group_id", "left_semi")
             .select(*everywhere, none, F.lit(b"\x80").alias("axes")))
    rest = answers(compare(every, again, k + 1, large_buckets(every, again)), short)
    return found.join(short, "query_id", "left_anti").union(rest)


def neighbours_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id % 50 = 0")
