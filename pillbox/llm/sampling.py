"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_RANGE = 1 << 30


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About `most` rows at most, chosen by a hash of `key`: all rows of a small
    table, and the same rows whenever the table is the same."""
    share = min(1.0, most / max(1, rows.count()))
    return rows if share == 1.0 else rows.where(F.pmod(F.xxhash64(key), F.lit(HASH_RANGE)) < int(share * HASH_RANGE))


def bounded_sample_per_label(rows: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """About `most` rows at most of each label, chosen by a hash of `key`: rare labels
    keep all of their rows.  Rows without a label are left out."""
    shares = rows.groupBy(label).agg((F.lit(most * HASH_RANGE) / F.count("*")).alias("_share"))
    return rows.join(F.broadcast(shares), label).where(F.pmod(F.xxhash64(key), F.lit(HASH_RANGE)) < F.col("_share")).drop("_share")


def in_fold(key: str, folds: int, fold: int):
    """Whether the CRC-32 of a key's text falls into one fold; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))
