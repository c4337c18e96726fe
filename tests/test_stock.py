"""The sale stream's stock: only what a batch names, as a plain version has it."""

import random

import pytest

from pillbox.catalog import read_tables
from pillbox.streaming.stock import Stock


def test_nothing_named_reads_nothing(spark, data_dir, tmp_path):
    stock = Stock.create(read_tables(spark, f"{data_dir}/sf0.001"), str(tmp_path / "stock"), 100)
    packs, deliveries = stock.named(spark.createDataFrame([], "pack_id long"))
    assert packs.isEmpty() and deliveries.isEmpty()
