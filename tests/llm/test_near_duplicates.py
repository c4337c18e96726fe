"""SimHash groups against all pairs compared in plain Python."""

import random

import pytest
import xxhash

from pillbox.llm import near_duplicates as nd


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join("\n" if c in " \t\n\x0b\x0c\r" else c for c in lowered).split("\n") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    parent = {p: p for p in prints}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in prints:
        for b in prints:
            if a < b and (a ^ b).bit_count() <= distance:
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {p: find(p) for p in prints}


@pytest.mark.parametrize("text", ["", None, " \t\n", "One", "One TWO", "Élan VITAL here now", "a b c d e f g",
                                  "the cat sat on the mat " * 40, " x y z"])
def test_fingerprint(text):
    encoded = None if text is None else text.encode()
    assert nd.fingerprint(encoded) % (1 << 64) == plain_fingerprint(text)


def test_long_texts_are_hashed_in_blocks(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(1000)).encode()
    whole = nd.fingerprint(text)
    monkeypatch.setattr(nd, "HASH_BLOCK", 7)
    assert nd.fingerprint(text) == whole


@pytest.mark.parametrize("distance", [1, 2])
@pytest.mark.parametrize("pairwise", [1, 64])
def test_components_equal_all_pairs(spark, monkeypatch, distance, pairwise):
    monkeypatch.setattr(nd, "PAIRWISE_BUCKET", pairwise)
    rng = random.Random(distance)
    prints = set()
    for _ in range(25):
        x = rng.getrandbits(64)
        for _ in range(12):
            prints.add(x)
            for _ in range(rng.randint(1, 3)):
                x ^= 1 << rng.randrange(64)
    frame = spark.createDataFrame([(nd._signed(p),) for p in prints], "fingerprint long")
    signed = {nd._signed(p): p for p in prints}
    found = {signed[r.a]: signed[r.b] for r in nd.components(nd.links(frame, distance)).collect()}
    expected = plain_groups(prints, distance)
    same = lambda groups: sorted(sorted(p for p in prints if groups.get(p, p) == g) for g in {groups.get(p, p) for p in prints})
    assert same(found) == same(expected)


def test_documents_and_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(3000))
    rows = [(7, text), (3, text), (9, text + " end"), (4, None), (5, ""), (6, " \n"), (8, "quite another text here"),
            (None, text), (None, "without an id at all"), (3, text)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    found = [(r.doc_id, r.component_id) for r in nd.near_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted(
        [(7, 3), (3, 3), (3, 3), (9, 3), (None, 3), (4, 4), (5, 4), (6, 4), (8, 8), (None, None)], key=str)
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [3, 4, 8, None, None]


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_text_stays_when_its_id_also_stands_at_a_duplicate(spark):
    rows = [(1, "one text about the weather of today"), (2, "one text about the weather of today"), (2, "quite another story with no copy anywhere")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = nd.drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]
