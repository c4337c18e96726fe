"""Flat token-id files for training: ids of all documents in document order.

A folder holds, per part, `tokens-*.bin` (unsigned little-endian ids of 16 bits, or
of 32 if the vocabulary needs them, documents back to back), `offsets-*.bin` (signed 64-bit start of each document
within the part, and the part's length at the end) and `doc_ids-*.bin` (signed
64-bit, the smallest value for a null id); `parts.parquet` lists the parts in
order.  A part's first id stands at the sum of the lengths of the parts before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillbox.llm import tokens
from pillbox.llm.files import open_fs
from pillbox.session import new_run_dir

NULL_ID = np.iinfo(np.int64).min
# The reader hands on about this many bytes of ids at a time.
READ_BYTES = 16 << 20


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text (null: empty), append `end_id`, and write the files above.

    Documents stand in ascending order of their id, nulls first; rows with one
    id follow each other in the order of a hash of their text.  An empty table
    gives a folder without parts.  Each attempt of a task writes files of its
    own and the list names those of the attempts that Spark accepted, so lost
    executors leave unlisted files but no gaps.
    """

    def write_part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = tokens.id_width(tokenizer) if end_id < 1 << 16 else 4
        encode = tokens.id_encoder(tokenizer, width).encode
        system, path = open_fs(folder)
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}"
        end = np.array([end_id], f"<u{width}").tobytes()
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        system.create_dir(path, recursive=True)
        documents = length = 0
        with (system.open_output_stream(f"{path}/tokens-{name}.bin") as ids_out,
              system.open_output_stream(f"{path}/offsets-{name}.bin") as offsets_out,
              system.open_output_stream(f"{path}/doc_ids-{name}.bin") as doc_ids_out):
            for batch in chain([first], batches):
                starts = []
                for text in batch.column(1):
                    ids = encode(text.as_py())
                    ids_out.write(ids + end)
                    starts.append(length)
                    length += len(ids) // width + 1
                documents += batch.num_rows
                offsets_out.write(np.array(starts, "<i8").tobytes())
                doc_ids_out.write(batch.column(0).fill_null(NULL_ID).to_numpy().astype("<i8").tobytes())
            offsets_out.write(np.array([length], "<i8").tobytes())
        yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "width": [width], "documents": [documents], "length": [length]})

    ordered = (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
               .withColumn("_tie", F.xxhash64("text"))
               .repartitionByRange("doc_id", "_tie").sortWithinPartitions("doc_id", "_tie")
               .select("doc_id", "text"))
    (ordered.mapInArrow(write_part, "part long, name string, width long, documents long, length long")
     .write.mode("errorifexists").parquet(f"{folder}/parts.parquet"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents
    before it), n_tokens and ids (as unsigned 32-bit little-endian bytes), read part by part."""
    parts = sorted(spark.read.parquet(f"{folder}/parts.parquet").collect(), key=lambda p: p["part"])
    bases = accumulate((p["length"] for p in parts), initial=0)
    listed = spark.createDataFrame([(base, p["name"], p["width"], p["documents"]) for base, p in zip(bases, parts)],
                                   "base long, name string, width long, documents long")

    def read_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_fs(folder)
        for row in (row for b in batches for row in b.to_pylist()):
            with system.open_input_file(f"{path}/offsets-{row['name']}.bin") as f:
                offsets = np.frombuffer(f.read(), "<i8")
            with system.open_input_file(f"{path}/doc_ids-{row['name']}.bin") as f:
                doc_ids = np.frombuffer(f.read(), "<i8")
            with system.open_input_file(f"{path}/tokens-{row['name']}.bin") as f:
                at = 0
                while at < row["documents"]:
                    # At least one document, else as many as fit.
                    to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + READ_BYTES // 4, "right")) - 1)
                    cuts = offsets[at:to + 1]
                    data = f.read_at(int(cuts[-1] - cuts[0]) * row["width"], int(cuts[0]) * row["width"])
                    data = np.frombuffer(data, f"<u{row['width']}").astype("<u4").tobytes()
                    bounds = (cuts - cuts[0]) * 4
                    yield pa.RecordBatch.from_arrays([
                        pa.array(doc_ids[at:to], mask=doc_ids[at:to] == NULL_ID),
                        pa.array(cuts[:-1] + row["base"]),
                        pa.array(np.diff(cuts)),
                        pa.array([data[a:b] for a, b in zip(bounds, bounds[1:])], pa.binary()),
                    ], ["doc_id", "start", "n_tokens", "ids"])
                    at = to

    return (listed.repartition(max(1, len(parts)))
            .mapInArrow(read_parts, "doc_id long, start long, n_tokens long, ids binary"))


def token_files_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files under the shared work folder, read them
    back, and give each document's place and the checksum of its ids."""
    folder = f"{new_run_dir(spark, 'token_files')}/ids"
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder, tokens.tokenizer_file())
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
