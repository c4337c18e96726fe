"""Language identification: word frequencies first, character n-grams for unseen words."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pillbox.llm.sampling import bounded_sample_per_label, in_fold

UNDETERMINED = "und"
# At most about so many labelled documents of each language are learned from, and
# so many of its most frequent words are kept.
SAMPLE_DOCUMENTS = 20_000
KNOWN_WORDS = 30_000
LONGEST_GRAM = 5
CACHED_WORDS = 400_000
# The least score with which the filter keeps a document.
KEPT_SCORE = 0.5

WORD = re.compile(r"[^\W\d_]+")


def grams(word: str, n: int) -> list[str]:
    """The n-grams of a word between its edge marks."""
    marked = f"<{word}>"
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


class LanguageModel:
    """Log probabilities of each language given a word, from counts per language."""

    def __init__(self, counts: dict[str, dict[str, int]]):
        self.languages = sorted(counts)
        words, pieces = defaultdict(dict), defaultdict(dict)
        for k, language in enumerate(self.languages):
            in_language = Counter()
            for word, n in counts[language].items():
                words[word][k] = n
                for size in range(1, LONGEST_GRAM + 1):
                    for gram in grams(word, size):
                        in_language[gram] += n
            for gram, n in in_language.items():
                pieces[gram][k] = n
        # Rows of one table: known words, n-grams, then (per process) unseen words.
        self.words = {word: row for row, word in enumerate(words)}
        self.grams = {gram: len(words) + row for row, gram in enumerate(pieces)}
        self.table = np.concatenate([self._log_shares(words, lambda _: 0), self._log_shares(pieces, len)])
        self.seen: _Seen | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"seen": None}

    def _log_shares(self, entries: dict[str, dict[int, int]], level) -> np.ndarray:
        """Per entry the log of each language's share, its frequency taken within its level."""
        rates = np.full((len(entries), len(self.languages)), 0.5)
        for row, by_language in enumerate(entries.values()):
            for k, n in by_language.items():
                rates[row, k] += n
        levels = np.fromiter(map(level, entries), np.int64, len(entries))
        for one in np.unique(levels):
            rates[levels == one] /= rates[levels == one].sum(0)
        return np.log(rates / rates.sum(1, keepdims=True)).astype(np.float32)

    def backed_off(self, word: str) -> np.ndarray:
        """An unseen word's log shares: the mean of its longest known n-grams'."""
        known = self.grams
        for n in range(LONGEST_GRAM, 0, -1):
            if rows := [known[g] for g in grams(word, n) if g in known]:
                return np.add.reduce(self.table.take(rows, 0), 0) / len(rows)
        return np.zeros(len(self.languages), np.float32)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most probable language and its probability."""
        words = WORD.findall((text or "").lower())
        # Number signs such as '½' are words to the pattern, but no letters.
        if not self.languages or not any(c.isalpha() for w in words for c in w):
            return UNDETERMINED, 0.0
        if self.seen is None or len(self.seen) > CACHED_WORDS:
            self.seen = _Seen(self)
        rows = np.fromiter(map(self.seen.__getitem__, words), np.int64, len(words))
        total = self.seen.table[rows].sum(0, np.float64)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


class _Seen(dict):
    """Rows of the words met so far, the known ones among them, in a growing table."""

    def __init__(self, model: LanguageModel):
        super().__init__(model.words)
        self.model, self.used, self.table = model, len(model.table), model.table

    def __missing__(self, word: str) -> int:
        if self.used == len(self.table):
            self.table = np.concatenate([self.table, np.empty_like(self.table, shape=(self.used + 1000, self.table.shape[1]))])
        self.table[self.used] = self.model.backed_off(word)
        self[word] = self.used
        self.used += 1
        return self.used - 1


def fit(labelled: DataFrame, text_column: str = "text", label_column: str = "lang", id_column: str = "doc_id") -> LanguageModel:
    """Learn from a bounded sample of each language's rows, so rare languages are learned too."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                counts.update((label, w) for w in WORD.findall((text.as_py() or "").lower()))
        labels, words = zip(*counts) if counts else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(labels, pa.string()), pa.array(words, pa.string()),
                                          pa.array(counts.values(), pa.int64())], ["label", "word", "n"])

    sample = bounded_sample_per_label(labelled.select(id_column, text_column, label_column), id_column, label_column, SAMPLE_DOCUMENTS)
    # The sample bounds how many words a language has here, whatever the size of the table.
    by_frequency = Window.partitionBy("label").orderBy(F.desc("n"), "word")
    rows = (sample.select(text_column, label_column).mapInArrow(count, "label string, word string, n long")
            .groupBy("label", "word").agg(F.sum("n").alias("n"))
            .withColumn("place", F.row_number().over(by_frequency)).where(F.col("place") <= KNOWN_WORDS)
            .orderBy("label", "place").collect())
    counts = defaultdict(dict)
    for r in rows:
        counts[r.label][r.word] = r.n
    return LanguageModel(counts)


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Adds lang_pred and score (0 to 1) to the other columns of `docs`, without its text.

    A null text or one without letters is `und` with score 0.  Columns with
    the new names are replaced.
    """
    kept = [c for c in docs.columns if c not in (text_column, "lang_pred", "score")]

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [*batch.schema.names[1:], "lang_pred", "score"])

    rows = docs.select(text_column, *kept)
    schema = StructType(rows.schema.fields[1:]).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(predict, schema)


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language is certain enough, learned from their own labels."""
    model = fit(docs)
    found = identify(docs.select("text", F.struct(*docs.columns).alias("row")), model)
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= KEPT_SCORE)).select("row.*")


def languages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("held_out", in_fold("doc_id", 4, 2))
    model = fit(docs.where("doc_id is not null and not held_out"))
    return identify(docs.select("doc_id", "text", "held_out"), model)
