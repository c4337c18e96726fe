"""Token counts of whole texts, without their ids."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillbox.llm import tokens

MAX_TOKENS = 512


def count_tokens(docs: DataFrame, tokenizer: str, max_tokens: int = MAX_TOKENS,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than `max_tokens`).

    A worker counts the tokens of each distinct pre-token once and joins the
    counts to the pre-token frequencies of each text, so no ids are kept and
    nothing is shuffled: a shuffled table of the frequencies would be about as
    large as the texts.  Null texts count as empty, null ids stay null, and
    repeated rows are counted each for itself.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.count_encoder(tokenizer).encode
        for batch in batches:
            counts = pa.array([encode(t.as_py()) for t in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), counts], ["doc_id", "n_bytes", "n_tokens"])

    return (docs.select(F.col(id_column).cast("long").alias("doc_id"),
                        F.octet_length(F.coalesce(F.col(text_column), F.lit(""))).cast("long").alias("n_bytes"),
                        F.col(text_column).alias("text"))
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > max_tokens))


def token_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokens.tokenizer_file())
