"""Web archives (WARC 1.1) written from and read to tables of payload chunks."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillbox.lineage import reliable_checkpoint
from pillbox.llm.files import open_fs
from pillbox.session import checkpoint_root, new_run_dir

CHUNK_BYTES = 256 << 10
# Equal payloads shorter than this are stored again instead of being referred to.
LEAST_REVISIT_BYTES = 100
NULL_ID = "none"
CHUNKS = ("page_id long, record_type string, refers_to long, url string, payload_bytes long, "
          "chunk int, data binary, digest string, last boolean")


def later_copies(heads: DataFrame) -> DataFrame:
    """page_id, digest and first_id of every page whose payload a smaller page_id, first_id, has too.

    Only ids and digests take part.  They and each payload's first page are stored before
    they are joined, so that the join can split a payload that very many pages have.
    """
    heads = reliable_checkpoint(heads)
    firsts = reliable_checkpoint(heads.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
                                 .where("n > 1 and first_id is not null").select("digest", "first_id"))
    return heads.join(firsts, "digest").where(~F.col("page_id").eqNullSafe(F.col("first_id"))).distinct()


def page_chunks(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of pages (page_id, url, html; null html: empty).

    Each record has rows from chunk 0 on, in order, the last one marked; `digest`
    is the SHA-256 of the whole payload.  Among equal payloads of at least
    100 bytes the smallest page_id keeps the data; the others refer to it
    and have one row without data.  Rows that repeat that id keep their data too, as do rows
    whose equals all lack an id.
    """
    checkpoint_root(pages.sparkSession)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = (pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
             .withColumn("digest", F.sha2("payload", 256)).withColumn("payload_bytes", F.octet_length("payload").cast("long")))
    later = later_copies(pages.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES).select("page_id", "digest"))
    again = F.col("first_id").isNotNull()
    # Joined by page and digest, the payloads spread evenly however often one of them occurs.
    same = pages["page_id"].eqNullSafe(later["page_id"]) & (pages["digest"] == later["digest"])
    typed = pages.join(later, same, "left").select(
        pages["page_id"], F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("first_id").alias("refers_to"), "url", "payload_bytes", pages["digest"],
        F.when(again, F.lit(b"")).otherwise(F.col("payload")).alias("payload"))
    chunks = F.greatest(F.lit(1), F.ceil(F.octet_length("payload") / chunk_bytes)).cast("int")
    return (typed.withColumn("chunks", chunks).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
            .select("page_id", "record_type", "refers_to", "url", "payload_bytes", "chunk",
                    F.substring("payload", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes)).alias("data"),
                    "digest", (F.col("chunk") == F.col("chunks") - 1).alias("last")))


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{NULL_ID if page_id is None else page_id}>"


def _page_id(urn: str | None) -> int | None:
    value = (urn or "").rpartition(":")[2].rstrip(">")
    return int(value) if value not in ("", NULL_ID) else None


def record_head(row: dict, date: str) -> bytes:
    """The record's header and the HTTP header before its payload.  A revisit keeps the
    latter, so the payload's length is known without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    stored = row["payload_bytes"] if row["record_type"] == "response" else 0
    fields = {"WARC-Type": row["record_type"], "WARC-Record-ID": _urn(row["page_id"]), "WARC-Date": date,
              "WARC-Payload-Digest": f"sha256:{row['digest']}", "Content-Type": "application/http;msgtype=response",
              "Content-Length": len(http) + stored}
    if row["url"]:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", row["url"])
    if row["record_type"] == "revisit":
        fields |= {"WARC-Refers-To": _urn(row["refers_to"]),
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + http


def write_archives(chunks: DataFrame, folder: str) -> None:
    """Write one archive per partition of a chunk table, and the list of archives in
    `archives.parquet`.  Each record is a gzip member of its own, as WARC readers
    expect, and a payload passes chunk by chunk.  Archives of task attempts
    that Spark did not accept are not in the list."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        system, path = open_fs(folder)
        system.create_dir(path, recursive=True)
        name, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            while first is not None:
                data = first["data"]
                for i, row in enumerate(first.drop_columns(["data"]).to_pylist()):
                    if row["chunk"] == 0:
                        member = zlib.compressobj(1, wbits=31)
                        out.write(member.compress(record_head(row, date)))
                        records += 1
                    out.write(member.compress(data[i].as_buffer()))
                    if row["last"]:
                        out.write(member.compress(b"\r\n\r\n") + member.flush())
                first = next(batches, None)
        yield pa.RecordBatch.from_pydict({"name": [name], "records": [records]})

    chunks.mapInArrow(write, "name string, records long").write.parquet(f"{folder}/archives.parquet")


def read_record(stream: io.BufferedReader, chunk_bytes: int) -> Iterator[tuple]:
    """The next record's chunk rows; none at the end.  `digest` is that of the payload up to and
    with the chunk, or for a revisit the one it names."""
    if not stream.readline():
        return
    head, http = ({k.lower(): v.strip() for k, _, v in (line.decode().partition(":") for line in iter(stream.readline, b"\r\n"))}
                  for _ in range(2))
    size, stored = int(http["content-length"]), head["warc-type"] == "response"
    left, number, digest = size if stored else 0, 0, hashlib.sha256()
    while True:
        data = stream.read(min(left, chunk_bytes))
        if len(data) < min(left, chunk_bytes):
            raise EOFError("an archive ends inside a record")
        left -= len(data)
        digest.update(data)
        yield (_page_id(head["warc-record-id"]), head["warc-type"], _page_id(head.get("warc-refers-to")), head.get("warc-target-uri"),
               size, number, data, digest.hexdigest() if stored else head["warc-payload-digest"].removeprefix("sha256:"), not left)
        number += 1
        if not left:
            break
    stream.read(4)


def read_archives(spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of all listed archives, with incremental digests."""
    names = [(r["name"],) for r in spark.read.parquet(f"{folder}/archives.parquet").collect()]
    columns = [c.split()[0] for c in CHUNKS.split(", ")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.string(), pa.bool_()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], columns)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_fs(folder)
        for name in (n for b in batches for n in b.column(0).to_pylist()):
            # The file is unpacked here, record by record, and not by its name's ending.
            with (system.open_input_stream(f"{path}/{name}", compression=None) as packed,
                  io.BufferedReader(gzip.GzipFile(fileobj=packed), 1 << 20) as stream):
                rows, held, more = [], 0, True
                while more:
                    more = False
                    for row in read_record(stream, chunk_bytes):
                        more = True
                        rows.append(row)
                        held += len(row[6]) + 200
                        if held > 8 << 20:
                            yield batch(rows)
                            rows, held = [], 0
                if rows:
                    yield batch(rows)

    return spark.createDataFrame(names, "name string").repartition(max(1, len(names))).mapInArrow(read, CHUNKS)


def archives_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to archives under the shared work folder and list what reading them gives."""
    folder = f"{new_run_dir(spark, 'archives')}/warc"
    write_archives(page_chunks(spark.read.parquet(f"{sf_dir}/pages.parquet")), folder)
    return read_archives(spark, folder).where("last").select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")
