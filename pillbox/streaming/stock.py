"""The stock that a stream of sales sells from, stored so that a batch reads only what it names.

When the stream starts, packs and their deliveries are written once in buckets by
pack, and the serials of packs out of stock in buckets by serial.  The number
of buckets grows with the number of packs, so a bucket's size doesn't.  A
batch reads the buckets of the packs on its requests and those of their serials.

Packs sold since are kept beside that.  Those of single batches are read whole; as
soon as there are more than a few parts of the same size, they are folded into one
larger part, again in buckets.  So the number of parts grows with the logarithm of
the number of batches, and a sold pack is written again only as often.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import Tables
from ..lineage import reliable_checkpoint

# Packs in a bucket, on average.
BUCKET_ROWS = 1_000_000

PACKS = "pack_id bigint, serial string, in_stock boolean"
DELIVERIES = "pack_id bigint, retail_price decimal(18,2)"
OUT = "pack_id bigint, serial string"


class Stock:
    """`sold` lists the parts with packs sold since the start: (number of batches, folder)."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int, sold: list[tuple[int, str]]):
        self.spark, self.folder, self.buckets, self.sold = spark, folder, buckets, sold

    @classmethod
    def create(cls, tables: Tables, folder: str, bucket_rows: int = BUCKET_ROWS) -> Stock:
        """Write the stock as the tables have it."""
        packs = tables["packs"].select("pack_id", "serial", "in_stock")
        stock = cls(tables.spark, folder, max(1, -(-packs.count() // bucket_rows)), [])
        stock._write(packs, "pack_id", f"{folder}/packs")
        stock._write(tables["deliveries"].select("pack_id", "retail_price"), "pack_id", f"{folder}/deliveries")
        stock._write(packs.where(~F.col("in_stock")).select("pack_id", "serial"), "serial", f"{folder}/out")
        return stock

    def _bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets))

    def _write(self, rows: DataFrame, key: str, folder: str) -> None:
        rows.withColumn("bucket", self._bucket(key)).repartition("bucket").write.partitionBy("bucket").parquet(folder)

    def _buckets_of(self, keys: DataFrame) -> Column:
        """Whether a row is in a bucket of any of these keys: a condition on folders alone."""
        named = keys.select(self._bucket(keys.columns[0])).distinct().collect()
        return F.col("bucket").isin([row[0] for row in named])

    def _read(self, folder: str, schema: str) -> DataFrame:
        return self.spark.read.schema(f"{schema}, bucket bigint").parquet(folder)

    def named(self, pack_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
        """What a batch that names these packs has to know: the packs as they now stand, with all others
        out of stock that have one of their serials, and the deliveries of the named packs."""
        pack_ids = reliable_checkpoint(pack_ids)
        there = self._buckets_of(pack_ids)
        packs = reliable_checkpoint(self._read(f"{self.folder}/packs", PACKS).where(there).drop("bucket")
                                    .join(pack_ids, "pack_id", "left_semi"))
        deliveries = self._read(f"{self.folder}/deliveries", DELIVERIES).where(there).drop("bucket")

        serials = packs.select("serial").distinct()
        there = self._buckets_of(serials)
        out = self._read(f"{self.folder}/out", OUT).where(there).drop("bucket")
        for batches, folder in self.sold:
            if batches > 1:
                out = out.unionByName(self._read(folder, OUT).where(there).drop("bucket"))
        single = [folder for batches, folder in self.sold if batches == 1]
        if single:
            out = out.unionByName(self.spark.read.schema(OUT).parquet(*single))
        out = reliable_checkpoint(out.join(serials, "serial", "left_semi").select("pack_id", "serial").distinct())

        sold = out.select("pack_id", F.lit(True).alias("_out")).distinct()
        named = packs.join(sold, "pack_id", "left").select(
            "pack_id", "serial", (F.col("in_stock") & F.col("_out").isNull()).alias("in_stock"))
        others = out.join(packs, "pack_id", "left_anti").select("pack_id", "serial", F.lit(False).alias("in_stock"))
        return reliable_checkpoint(named.unionByName(others)), deliveries

    def add_sold(self, folder: str, parts: int) -> None:
        """Add the packs that one more batch sold; at most `parts` (1 or more) parts of a size stay apart."""
        self.sold = [*self.sold, (1, folder)]
        while True:
            size = self.sold[-1][0]
            alike = [part for part in self.sold if part[0] == size]
            if len(alike) <= parts:
                return
            rows = self.spark.read.schema(OUT).option("recursiveFileLookup", True).parquet(*[f for _, f in alike])
            merged = f"{self.folder}/sold/{uuid.uuid4().hex}"
            self._write(rows, "serial", merged)
            self.sold = [part for part in self.sold if part[0] != size] + [(size * len(alike), merged)]
