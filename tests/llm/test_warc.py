"""Archives: an exact round trip, chunked payloads and referred-to copies."""

import hashlib
from collections import defaultdict

import pytest

from pillbox.llm import warc

LONG = "<p>Grüße & more</p>\r\n\r\nWARC/1.1\r\n" * 400
ROWS = [(5, "http://a.example/x y\nz", LONG), (2, None, LONG), (9, "http://b.example", LONG), (3, "u", "short"), (4, "u", "short"),
        (6, "u", None), (7, "u", ""), (None, "u", LONG), (8, "u", "x" * 100), (8, "u", "x" * 100), (10, "u", "x" * 100), (11, "u", "y" * 99), (12, "u", "y" * 99)]


@pytest.mark.parametrize("chunk_bytes", [1000, 1 << 20])
def test_round_trip(spark, tmp_path, chunk_bytes):
    pages = spark.createDataFrame([(*r, 1) for r in ROWS], "page_id long, url string, html string, digest int").repartition(3)
    folder = str(tmp_path / "warc")
    warc.write_archives(warc.page_chunks(pages, chunk_bytes), folder)
    records = defaultdict(list)
    for r in warc.read_archives(spark, folder, chunk_bytes).collect():
        records[r.page_id].append(r)
    assert {k for k, *_ in ROWS} == set(records)
    for page_id, _, html in ROWS:
        payload, rows = (html or "").encode(), sorted(records[page_id], key=lambda r: r.chunk)
        last = [r for r in rows if r.last]
        assert len(last) == [r[0] for r in ROWS].count(page_id)
        assert (last[0].payload_bytes, last[0].digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        refers_to = {5: 2, 9: 2, None: 2, 10: 8}.get(page_id)
        assert (last[0].record_type, last[0].refers_to) == ("revisit" if refers_to else "response", refers_to)
        if page_id != 8:
            assert b"".join(r.data for r in rows) == (b"" if refers_to else payload)
            read = b""
            for r in rows if not refers_to else ():
                assert len(r.data) <= chunk_bytes
                read += r.data
                assert r.digest == hashlib.sha256(read).hexdigest()


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(warc.page_chunks(pages), str(tmp_path / "warc"))
    assert warc.read_archives(spark, str(tmp_path / "warc")).count() == 0
