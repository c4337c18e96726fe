"""Periodic runs against a search of every start, end and period."""

import hashlib
import random

import numpy as np
import pytest

from pillbox.llm import periodic_runs as pr


def smallest_period(words):
    return next(q for q in range(1, len(words) + 1) if words[q:] == words[:len(words) - q])


def all_runs(words, least_length, repeats=3):
    found = set()
    n = len(words)
    for q in range(1, n // repeats + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            if j > i and length >= max(least_length, repeats * q) and smallest_period(words[i:i + length]) == q:
                found.add((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for s, length, q in runs for i in range(s + q, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def random_text(rng):
    """Random letters with a few repeated stretches in between."""
    letters = rng.choice(["a", "ab", "abc", "abcdefghij"])
    words = []
    for _ in range(rng.randint(0, 5)):
        part = [rng.choice(letters) for _ in range(rng.randint(1, 12))]
        words += (part * rng.randint(1, 9))[:rng.randint(1, 60)]
    return words


@pytest.mark.parametrize("least_length", [3, 8, 24])
def test_runs_equal_an_exhaustive_search(least_length):
    rng = random.Random(least_length)
    texts = [[w.encode() for w in random_text(rng)] for _ in range(400)]
    for words, runs in zip(texts, pr._runs_of_texts(texts, least_length, 3)):
        assert [tuple(map(int, r)) for r in runs] == all_runs(words, least_length)


def test_summary_of_odd_rows(spark):
    loop = "x " + "one two three " * 20 + "y " + "z " * 30
    texts = [loop, None, "", " \t\n", "a b c", "a" * 100_000, loop, "no break " * 24, "ß " * 23]
    # The extra columns are named like results.
    docs = spark.createDataFrame([(i if i else None, t, "r", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs string, start int")
    rows = {r.doc_id: r for r in pr.run_summary(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = all_runs(words, 24)
        r = rows[i if i else None]
        best = max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2]), default=(None, None, None))
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(collapsed(words, runs).encode()).hexdigest()
    assert rows[7].n_runs == 1 and rows[8].n_runs == 0
    assert pr.periodic_runs(docs.limit(0)).count() == 0


def test_ties_go_to_the_first_run(spark):
    text = "a b " * 15 + "- " + "c " * 30 + "- " + "d " * 30
    row = pr.run_summary(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 31, 30, 1, 30000)


def test_long_texts_are_searched_whole(monkeypatch):
    monkeypatch.setattr(pr, "SLICE_WORDS", 10)
    words = [str(i).encode() for i in range(7000)] * 4
    assert pr._runs_of_texts([words], 24, 3)[0].tolist() == [[0, 28000, 7000]]
    assert len(pr.find_runs(np.empty(0, np.int64), 0)) == 0
