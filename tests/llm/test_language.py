"""Language identification on made-up words and, for accuracy, on held-out documents."""

import pytest
from pyspark.sql import functions as F

from pillbox.llm import language

COUNTS = {"aa": {"the": 90, "ring": 10, "thing": 10, "sing": 10}, "bb": {"der": 80, "the": 1, "sagung": 20, "regung": 10}}


def test_known_words_come_first_then_the_longest_grams():
    model = language.LanguageModel(COUNTS)
    assert model.predict("The THE ring")[0] == "aa"
    assert model.predict("der")[0] == "bb"
    assert model.predict("hegung")[0] == "bb"
    assert model.predict("kling")[0] == "aa"
    assert "ging>" not in model.grams and "ing>" in model.grams


@pytest.mark.parametrize("text", [None, "", "12 34 !!", " \n", "_", "½ ²"])
def test_texts_without_letters(text):
    assert language.LanguageModel(COUNTS).predict(text) == ("und", 0.0)


def test_a_full_cache_changes_nothing(monkeypatch):
    model = language.LanguageModel(COUNTS)
    texts = [f"ab{i}ing the der ung{i}" for i in range(50)]
    whole = [model.predict(t) for t in texts]
    monkeypatch.setattr(language, "CACHED_WORDS", 1)
    assert [model.predict(t) for t in texts] == whole


def test_odd_rows_and_other_columns(spark):
    rows = [(None, "der sagung", "bb", 1), (3, None, "aa", 2), (3, None, "aa", 2), (4, "the thing " * 9999, None, 3), (5, "the ring", "aa", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    found = language.identify(docs, language.fit(docs))
    assert found.columns == ["doc_id", "lang", "lang_pred", "score"]
    assert sorted((str(r.doc_id), r.lang_pred) for r in found.collect()) == [
        ("3", "und"), ("3", "und"), ("4", "aa"), ("5", "aa"), ("None", "bb")]
    kept = language.keep_identified(docs)
    assert kept.schema == docs.schema
    assert sorted(r.score for r in kept.collect()) == [1, 3, 4]


def test_a_rare_language_is_learned_beside_a_large_one(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_DOCUMENTS", 100)
    monkeypatch.setattr(language, "KNOWN_WORDS", 40)
    # Made-up words: 50 of the large language, 30 of the rare one.
    rows = [(i, " ".join(f"{'abcde'[(i + k) % 5]}{'fghijklmno'[(i // 5 + k) % 10]}ing" for k in range(20)), "aa") for i in range(3000)]
    rare = [f"{a}{b}ung" for a in "pqrst" for b in "uvwxyz"]
    rows += [(5000 + i, " ".join(rare), "bb") for i in range(6)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb"]
    assert set(rare) <= set(model.words) and len(model.words) == 70
    assert [model.predict(t)[0] for t in (rows[0][1], rare[0])] == ["aa", "bb"]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, lang string")
    assert language.identify(docs, language.fit(docs)).first().lang_pred == "und"
    assert language.identify(docs.limit(0), language.fit(docs.limit(0))).count() == 0


def test_held_out_accuracy(spark, sf001):
    found = language.languages_job(spark, sf001).where("held_out")
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
