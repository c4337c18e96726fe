"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pillbox.lineage import reliable_checkpoint
from pillbox.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Shingle hashes held at once for one document.
HASH_BLOCK = 1 << 20
# A bucket of up to this many different fingerprints is compared pair by pair;
# larger ones are linked through common neighbours, in linear time.
PAIRWISE_BUCKET = 64


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a UTF-8 text.

    Words are separated by ASCII white space and lower-cased in A-Z alone.  A
    bit is 1 if it is set in over half of the shingles' hashes; a text with
    fewer words than a shingle counts as one shingle, one without words has 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    set_bits = np.zeros(64, np.int64)
    for at in range(0, total, HASH_BLOCK):
        part = words[at:at + HASH_BLOCK + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(set_bits * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id and signed 64-bit fingerprint of every row."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
            .mapInArrow(compute, "doc_id long, fingerprint long"))


def links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links a > b between different fingerprints of at most `max_distance` (1 or 2)
    bits, enough to connect all that are that close.

    The bits form a ring of `max_distance` + 1 segments.  If two fingerprints
    are close, then from some segment on every chain of consecutive segments
    stays within its share of the distance: the first segment is equal and
    the first two differ in one bit at most, so one half of the second is equal too.
    The first segment and that half are the bucket.  Buckets that hold
    thousands of edited copies are not compared in pairs: two fingerprints
    are close just if both are one bit at most from a common neighbour, and
    linking each to the smallest around that neighbour connects them.
    """
    width = 64 // (max_distance + 1)
    edges = [i * width for i in range(max_distance + 1)] + [64]
    segments = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    buckets, chains = [], []
    for i, first in enumerate(segments):
        a, b = edges[(i + 1) % len(segments)], edges[(i + 1) % len(segments) + 1]
        chains.append(_signed(first | segments[(i + 1) % len(segments)]))
        for low, high in ((a, (a + b) // 2), ((a + b) // 2, b)):
            mask = first | (1 << high) - (1 << low)
            buckets.append(F.struct(F.lit(len(buckets)).alias("part"), F.col("x").bitwiseAND(_signed(mask)).alias("bits")))
    keyed = (prints.select(F.col("fingerprint").alias("x")).distinct()
             .select("x", F.explode(F.array(*buckets)).alias("k")).select("x", "k.part", "k.bits"))
    sizes = keyed.groupBy("part", "bits").agg(F.count("*").alias("size")).where("size > 1")
    shared = reliable_checkpoint(keyed.join(sizes, ["part", "bits"]))

    few = shared.where(F.col("size") <= PAIRWISE_BUCKET)
    differing = F.col("a").bitwiseXOR(F.col("b"))
    chain = F.element_at(F.array(*map(F.lit, chains)), F.floor(F.col("part") / 2).cast("int") + 1)
    pairs = (few.select("part", "bits", F.col("x").alias("a"))
             .join(few.select("part", "bits", F.col("x").alias("b")), ["part", "bits"]).where("a > b")
             .where(F.bit_count(differing.bitwiseAND(chain)) <= 1)
             .where(F.bit_count(differing) <= max_distance).select("a", "b"))

    many = shared.where(F.col("size") > PAIRWISE_BUCKET).select("x").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(_signed(1 << i)) for i in range(64)))
    around = many.select("x", F.explode(flips).alias("flip")).withColumn("near", F.col("x").bitwiseXOR(F.col("flip")))
    # For a distance of 1 the neighbour must itself be one of the fingerprints.
    centre = F.min("x") if max_distance == 2 else F.min(F.when(F.col("flip") == 0, F.col("x")))
    centres = around.groupBy("near").agg(centre.alias("b"), F.count("*").alias("n")).where("n > 1 and b is not null")
    stars = around.join(centres, "near").where("x != b").select(F.greatest("x", "b").alias("a"), F.least("x", "b").alias("b"))
    return pairs.union(stars).distinct()


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def components(edges: DataFrame) -> DataFrame:
    """Node a and the smallest node b reachable from it, for all but the smallest ones.

    Alternates the two star operations until the edges stop changing: every
    node's larger neighbours, then its smaller ones, are tied to the smallest
    node seen.  The number of rounds grows with the logarithm of the longest path.
    """
    edges, seen = reliable_checkpoint(edges), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return edges
        seen = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = reliable_checkpoint(
            edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", "m")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Per row: doc_id, fingerprint (signed), component_id: the smallest doc_id
    reachable over fingerprints that differ in at most `max_distance` (1 or 2) bits.

    Only different fingerprints are compared, so copies cost nothing.  Texts
    without words (null, empty, white space) have fingerprint 0 and are linked
    like others.  Null ids are never a component's id unless it has no other.
    """
    checkpoint_root(docs.sparkSession)
    prints = reliable_checkpoint(fingerprints(docs, shingle_words))
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(links(prints, max_distance)).select(F.col("a").alias("fingerprint"), F.col("b").alias("root"))
    rooted = firsts.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(ids, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def hex_digits(fingerprint: Column) -> Column:
    """16 lower-case hexadecimal digits of a signed 64-bit value."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """The documents with their fingerprints in a last column, _fingerprint."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(values, pa.int64())], [*batch.schema.names[1:], "_fingerprint"])

    return docs.select(F.col("text").cast("binary").alias("_bytes"), *docs.columns).mapInArrow(
        compute, StructType(docs.schema.fields + [StructField("_fingerprint", LongType())]))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group stays, the one with the smallest id; rows that
    repeat both its id and text go too.  Groups without ids keep each different text,
    and a text whose id also stands at a dropped one stays."""
    found = near_duplicates(docs)
    others = found.where("doc_id != component_id").select("doc_id", "fingerprint").distinct()
    rows = with_fingerprint(docs)
    return (rows.join(others, (rows["doc_id"] == others["doc_id"]) & (rows["_fingerprint"] == others["fingerprint"]), "left_anti")
            .withColumn("_text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "_text_hash"]).select(docs.columns))


def near_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.withColumn("fingerprint", hex_digits(F.col("fingerprint")))
