"""Cutting lineage in iterative jobs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise `df` into the session's checkpoint folder and return a
    DataFrame read from it, with the lineage cut.

    The frame is cached first so that it is computed once: an eager checkpoint
    of an uncached frame computes it once to count and again to write.  The
    checkpoint folder is the shared one the cluster names, so the result
    survives the loss of executors.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def keep(df: DataFrame) -> DataFrame:
    """Cache a frame several outputs reuse; a lost block is recomputed from lineage."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
