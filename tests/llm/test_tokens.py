"""Token files, counts and packing against the tokenizers library used directly."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pillbox.llm import packing, token_counts, token_files, tokens

# Made-up texts that stress the cutting of a text into cached pieces.
TEXTS = [
    "the cat sat on the mat, and the cat's mat sat.", "", None, " ", "  ", "a  b", "a \n b", " lead", "trail ", "\n \n",
    "it's   \t tabs\t x", "12½ ³x _ab _ 9_", "a<|endoftext|>b", "՘x y", "a b　c", "éa ­ b",
    "\x00 \x1f a", "日本語 テキスト", "😀 😀", "word " * 3000, "x" * 5000, "the cat sat on the mat, and the cat's mat sat.",
]


@pytest.fixture(scope="module")
def path():
    return tokens.tokenizer_file()


@pytest.fixture(scope="module")
def expected(path):
    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows[::-1], "doc_id long, text string, n_tokens string, length int").repartition(3)


def crc(ids):
    return zlib.crc32(np.asarray(ids, "<u4").tobytes())


def test_cached_ids_equal_the_librarys(path, expected):
    encoder = tokens.id_encoder(path)
    for text, ids in zip(TEXTS, expected):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids


def test_ids_in_two_bytes(path, expected):
    encoder = tokens.id_encoder(path, tokens.id_width(path))
    for text, ids in zip(TEXTS, expected):
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == ids


def test_a_full_cache_changes_nothing(path, expected, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_ENTRIES", 2)
    encoder = tokens.CountEncoder(path)
    assert [encoder.encode(t) for t in TEXTS] == [len(ids) for ids in expected]


def test_counts(docs, path, expected):
    rows = {r.doc_id: r for r in token_counts.count_tokens(docs, path, max_tokens=12).collect()}
    assert len(rows) == len(TEXTS)
    for i, (text, ids) in enumerate(zip(TEXTS, expected)):
        assert rows[i * 3][1:] == (len((text or "").encode()), len(ids), len(ids) > 12)


def test_files_hold_all_ids_in_document_order(spark, docs, path, expected, tmp_path):
    folder = str(tmp_path / "ids")
    token_files.write_token_files(docs, folder, path)
    rows = sorted(token_files.read_token_files(spark, folder).collect())
    assert [r.doc_id for r in rows] == [i * 3 for i in range(len(TEXTS))]
    start = 0
    for r, ids in zip(rows, expected):
        assert (r.start, r.n_tokens) == (start, len(ids) + 1)
        assert np.frombuffer(r.ids, "<u4").tolist() == [*ids, 0]
        start += len(ids) + 1


def test_files_of_null_and_repeated_ids(spark, path, tmp_path):
    odd = spark.createDataFrame([(None, "a"), (5, "b b"), (5, "b b"), (5, None), (-1, "c")], "doc_id long, text string")
    token_files.write_token_files(odd, str(tmp_path / "ids"), path)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, -1, 5, 5, 5]
    assert [r.start for r in rows] == [0, 2, *np.cumsum([r.n_tokens for r in rows])[1:-1]]


def test_empty_tables(spark, path, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(empty, str(tmp_path / "ids"), path)
    assert token_files.read_token_files(spark, str(tmp_path / "ids")).count() == 0
    assert token_counts.count_tokens(empty, path).count() == 0
    assert packing.pack_documents(empty, path).count() == 0


def test_packed_pieces_cover_all_documents_without_gaps(docs, path, expected):
    packed = packing.pack_documents(docs, path, capacity=64, with_ids=True)
    rows = packed.collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert r.ids_crc32 == zlib.crc32(r.ids)
    for i, ids in enumerate(expected):
        pieces = sorted(by_doc[i * 3], key=lambda r: r.piece)
        assert [p.piece for p in pieces] == list(range(len(pieces)))
        assert np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist() == [*ids, 0]
        assert [p.start for p in pieces] == [0, *np.cumsum([p.length for p in pieces])[:-1]]
        assert all(p.length == 64 for p in pieces[1:])
    for pieces in by_sequence.values():
        end = 0
        for p in sorted(pieces, key=lambda r: r.offset):
            assert p.offset == end
            end += p.length
        assert end <= 64
    joined = {r.sequence_id: r for r in packing.sequences(packed).collect()}
    for key, pieces in by_sequence.items():
        assert joined[key].ids == b"".join(p.ids for p in sorted(pieces, key=lambda r: r.offset))


def test_packing_wastes_little():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 1500, 4000)
    sequences, offsets, used = packing.place(lengths, 2048)
    assert np.bincount(sequences, lengths).max() <= 2048
    assert used <= 1.01 * lengths.sum() / 2048 + 1
