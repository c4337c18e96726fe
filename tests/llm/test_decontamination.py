"""Test items found in documents, against a plain alignment of all pairs."""

import random

import numpy as np
import pytest

from pillbox.llm import decontamination as dc

VOCABULARY = [f"w{i}" for i in range(2000)]


def plain_score(passage, words):
    table = np.zeros((len(passage) + 1, len(words) + 1))
    for i, a in enumerate(passage, 1):
        for j, b in enumerate(words, 1):
            table[i, j] = max(0, table[i - 1, j - 1] + (1 if a == b else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
    return table.max() / len(passage)


def test_alignment_equals_the_plain_one():
    rng = random.Random(1)
    passages = [[rng.choice("abcd") for _ in range(rng.randint(1, 12))] for _ in range(60)]
    stretches = [[rng.choice("abcde") for _ in range(rng.randint(0, 30))] for _ in range(60)] + []
    scores, _ = dc.align(passages, stretches)
    assert scores == pytest.approx([plain_score(p, s) for p, s in zip(passages, stretches)])


def edited(words, rng, changes):
    words = list(words)
    for _ in range(changes):
        at = rng.randrange(len(words))
        kind = rng.randrange(3)
        words[at:at + (kind != 0)] = [rng.choice(VOCABULARY)] if kind != 1 else []
    return words


def test_copies_and_edited_copies_are_found(spark):
    rng = random.Random(2)
    text = lambda n: [rng.choice(VOCABULARY) for _ in range(n)]
    items = {i: text(rng.randint(12, 150)) for i in range(12)}
    docs, expected = [], set()
    for doc_id in range(80):
        words = text(rng.randint(0, 400))
        if doc_id % 2:
            item = rng.randrange(12)
            at = rng.randint(0, len(words))
            words[at:at] = edited(items[item], rng, len(items[item]) // 10)
            expected.add((doc_id, item))
        docs.append((doc_id, " ".join(words), "x"))
    # One item leaked into most documents is still found.
    docs += [(100 + i, " ".join(text(20) + items[0]), "x") for i in range(200)]
    expected |= {(100 + i, 0) for i in range(200)}
    frame = spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(4)
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    found = dc.contaminated(frame, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    kept = dc.drop_contaminated(frame, benchmark)
    assert kept.schema == frame.schema
    assert {r.doc_id for r in kept.collect()} == {d[0] for d in docs} - {d for d, _ in expected}


def test_an_edited_copy_in_many_documents_is_found_beside_a_verbatim_one(spark, monkeypatch):
    rng = random.Random(3)
    text = lambda n: [rng.choice(VOCABULARY) for _ in range(n)]
    item = text(38)
    changed = [f"new{i}" if i in (5, 14, 22, 31) else w for i, w in enumerate(item)]
    docs = [(0, " ".join(text(50) + item))] + [(i, " ".join(text(50) + changed + text(i % 3))) for i in range(1, 31)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(text(40)))], "item_id long, text string")
    expected = sorted((i, 1, 88, 1 if i == 0 else pytest.approx(30 / 38)) for i in range(31))
    found = lambda: sorted((r.doc_id, r.item_id, r.end_word, r.score) for r in dc.contaminated(frame, benchmark).collect())
    assert found() == expected
    # The same in several passes over the items.
    monkeypatch.setattr(dc, "HELD_WORDS", 20)
    assert found() == expected


def test_odd_rows(spark):
    leak = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(None, leak), (1, None), (2, ""), (3, leak), (3, leak), (4, (leak + " filler ") * 5000)],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, leak), (7, leak), (8, None), (9, "one two"), (None, "")], "item_id long, text string")
    found = dc.contaminated(docs, benchmark)
    assert sorted(((r.doc_id, r.item_id, r.score) for r in found.collect()), key=str) == [(3, 7, 1.0), (4, 7, 1.0), (None, 7, 1.0)]
    assert dc.contaminated(docs.limit(0), benchmark).count() == 0
    assert dc.contaminated(docs, benchmark.limit(0)).count() == 0
    assert dc.drop_contaminated(docs, benchmark.limit(0)).count() == 6
    # Rows without id go too if they hold an item.
    more = docs.union(spark.createDataFrame([(None, "nothing of it")], docs.schema))
    assert sorted(((r.doc_id, r.text) for r in dc.drop_contaminated(more, benchmark).collect()), key=str) == [
        (1, None), (2, ""), (None, "nothing of it")]


def test_an_item_without_spaces_is_found_inside_a_longer_text(spark):
    # Made-up sentences.
    item = "三只小船在黎明前离开了安静的港口"
    docs = spark.createDataFrame([(1, f"昨天晚上大家都说{item}然后天气变得很冷"), (2, "昨天晚上天气变得很冷而且没有船"), (3, f"note: {item[:9]}x{item[9:]}")],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, item)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in dc.contaminated(docs, benchmark).collect()} == {(1, 5), (3, 5)}
    assert dc.split_words("Zwei Wörter 港口x") == ["zwei", "wörter", "港", "口", "x"]
