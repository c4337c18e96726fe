"""Finding test items, also edited or paraphrased ones, inside training documents."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillbox.lineage import reliable_checkpoint
from pillbox.session import checkpoint_root

SEED_WORDS = 4
# Items are compared in passages of up to so many words.
PASSAGE_WORDS = 64
# Share of the best possible alignment score from which a passage counts as contained.
LEAST_SCORE = 0.5
MATCH, MISMATCH, GAP = 1.0, -1.0, -1.0
# Slots of the table that tells which n-grams can occur in an item at all (1 MB).
FILTER_SLOTS = 1 << 20
CACHED_WORDS = 500_000
ALIGNED_PAIRS = 2000
# Items of about so many words are held at once; more are searched for in several passes.
HELD_WORDS = 1_000_000

# Scripts written without spaces: Thai, Lao, Burmese, Khmer, kana and Han.
SPACELESS = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
HAS_SPACELESS = re.compile(f"[{SPACELESS}]")
WORD = re.compile(r"\w+")
WORD_OR_CHARACTER = re.compile(rf"[{SPACELESS}]|[^\W{SPACELESS}]+")
# Odd multipliers that combine the hashes of a seed's words by place.
PLACES = np.array([2 * xxhash.xxh64_intdigest(str(i), 1) + 1 & (1 << 64) - 1 for i in range(SEED_WORDS)], np.uint64)


class _Hashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def seeds(hashed: np.ndarray) -> np.ndarray:
    """Signed 64-bit hashes of the word n-grams at each position; a text with fewer words has none."""
    if len(hashed) < SEED_WORDS:
        return np.empty(0, np.int64)
    total = len(hashed) - SEED_WORDS + 1
    mixed = sum(hashed[i:i + total] * PLACES[i] for i in range(SEED_WORDS))
    return (mixed ^ mixed >> np.uint64(29)).view(np.int64)


def split_words(text: str | None) -> list[str]:
    """Lower-case words; in scripts written without spaces each character is one."""
    text = (text or "").lower()
    return (WORD if text.isascii() or not HAS_SPACELESS.search(text) else WORD_OR_CHARACTER).findall(text)


def item_passages(benchmark: DataFrame) -> DataFrame:
    """item_id and words of each passage that is long enough to have a seed."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = split_words(text.as_py())
                parts = max(1, -(-len(words) // PASSAGE_WORDS))
                rows += [(item_id, part.tolist()) for part in np.array_split(np.array(words, object), parts) if len(part) >= SEED_WORDS]
            ids, parts = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(parts, pa.list_(pa.string()))], ["item_id", "words"])

    return benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(cut, "item_id long, words array<string>")


class Passages:
    """Passages of test items, found in a text by any seed they share with it."""

    def __init__(self, item_ids: list[int | None], words: list[list[str]]):
        self.item_ids, self.words = item_ids, words
        hashes = _Hashes()
        hashed = [hashes.of(w) for w in words]
        found = [np.unique(seeds(h)) for h in hashed]
        every = np.concatenate([np.empty(0, np.int64), *found])
        order = np.argsort(every, kind="stable")
        self.seeds, self.owners = every[order], np.repeat(np.arange(len(words)), [len(f) for f in found])[order]
        self.slots = np.zeros(FILTER_SLOTS, bool)
        self.slots[every % FILTER_SLOTS] = True
        self.hashed = np.concatenate([np.empty(0, np.uint64), *hashed])
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def shared(self, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passage and place in the text of every seed that both hold, in this order."""
        values = seeds(hashed)
        places = np.flatnonzero(self.slots[values % FILTER_SLOTS])
        first, last = (np.searchsorted(self.seeds, values[places], side) for side in ("left", "right"))
        counts = last - first
        at = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
        owners, places = self.owners[at], np.repeat(places, counts)
        order = np.lexsort((places, owners))
        return owners[order], places[order]

    def common_words(self, passages: np.ndarray, hashed: np.ndarray) -> np.ndarray:
        """How many words of each passage occur anywhere in the text: no alignment can match more."""
        lengths = self.lengths[passages]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1]) + np.repeat(self.starts[passages] - ends + lengths, lengths)
        return np.add.reduceat(np.isin(self.hashed[at], hashed), ends - lengths, dtype=np.int64)

    def stretches(self, hashed: np.ndarray, least_score: float) -> Iterator[tuple[int, int, int]]:
        """Passage, start and end of the stretches of a text that may hold the passage.

        A stretch reaches a passage's length to both sides of a shared seed, and half
        more for insertions.  Only those that lack too many of the passage's words are left out.
        """
        owners, places = self.shared(hashed)
        if not len(owners):
            return
        reach = PASSAGE_WORDS * 3 // 2
        passages, firsts = np.unique(owners, return_index=True)
        enough = self.common_words(passages, hashed) >= least_score * self.lengths[passages]
        lasts = np.append(firsts[1:], len(places))
        for passage, first, last in zip(passages[enough], firsts[enough], lasts[enough]):
            near = places[first:last]
            while len(near):
                # Seeds within one reach of the first share its stretch.
                size = int(np.searchsorted(near, near[0] + reach))
                start, end = max(0, int(near[0]) - reach), int(near[size - 1]) + reach
                if self.common_words(np.array([passage]), hashed[start:end])[0] >= least_score * self.lengths[passage]:
                    yield int(passage), start, end
                near = near[size:]

    def find(self, texts: Iterable[str | None], hashes: _Hashes, least_score: float) -> Iterator[tuple[int, int | None, float, int]]:
        """Number of the text, item_id, score and end_word of every alignment that scores enough."""
        # Equal stretches are aligned once for all places they stand at.
        waiting: dict[tuple, list[tuple[int, int]]] = {}

        def aligned() -> Iterator[tuple[int, int | None, float, int]]:
            if waiting:
                scores, ends = align([self.words[p] for p, _ in waiting], [w for _, w in waiting])
                for (passage, _), at, score, end in zip(waiting, waiting.values(), scores.tolist(), ends.tolist()):
                    if score >= least_score:
                        yield from ((row, self.item_ids[passage], score, start + end) for row, start in at)
                waiting.clear()

        for row, text in enumerate(texts):
            words = split_words(text)
            for passage, start, end in self.stretches(hashes.of(words), least_score):
                waiting.setdefault((passage, tuple(words[start:end])), []).append((row, start))
                if len(waiting) >= ALIGNED_PAIRS:
                    yield from aligned()
        yield from aligned()


def held_passages(benchmark: DataFrame) -> Iterator[Passages]:
    """All passages of the items, in parts that fit into a worker's memory."""
    checkpoint_root(benchmark.sparkSession)
    items = reliable_checkpoint(item_passages(benchmark).distinct())
    parts = -(-(items.agg(F.sum(F.size("words"))).first()[0] or 0) // HELD_WORDS)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(parts)) == part).toArrow()
        yield Passages(rows["item_id"].to_pylist(), rows["words"].to_pylist())


def align(passages: list[list[str]], stretches: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman over words, for all pairs at once: the best local score as a
    share of the passage's length, and the position after the alignment's last word."""
    ids: dict[str, int] = {}
    number = lambda words: [ids.setdefault(w, len(ids) + 1) for w in words]
    longest, widest = max(map(len, passages)), max(map(len, stretches))
    rows, columns = np.zeros((len(passages), longest), np.int32), np.full((len(passages), widest), -1, np.int32)
    for i, (p, s) in enumerate(zip(passages, stretches)):
        rows[i, :len(p)], columns[i, :len(s)] = number(p), number(s)
    slope = np.arange(1, widest + 1, dtype=np.float32) * -GAP
    above = np.zeros((len(passages), widest + 1), np.float32)
    best, end = np.zeros(len(passages), np.float32), np.zeros(len(passages), np.int64)
    for word in rows.T:
        step = np.where(word[:, None] == columns, MATCH, MISMATCH)
        here = np.maximum(np.maximum(above[:, :-1] + step, above[:, 1:] + GAP), 0)
        # A run of gaps along the stretch costs the same per word, so a running maximum settles it.
        above[:, 1:] = np.maximum.accumulate(here + slope, 1) - slope
        top = above[:, 1:].argmax(1)
        score = above[np.arange(len(top)), top + 1]
        end = np.where(score > best, top + 1, end)
        best = np.maximum(best, score)
    return best / np.array([max(1, len(p)) for p in passages]) / MATCH, end


def contaminated(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Documents that contain a test item: doc_id, item_id, score and end_word.

    Every stretch of a document that shares a seed (a word n-gram) with a passage
    is aligned with it, however common the seed, unless it lacks too many of the
    passage's words to score enough; the best alignment per document and item is returned if
    its score reaches `least_score` of a full copy's.  Items with fewer words than a seed
    cannot be found; null texts count as empty, rows without id are found under a null doc_id.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, score double, end_word long"

    def search(passages: Passages) -> DataFrame:
        def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes = _Hashes()
            for batch in batches:
                found = list(passages.find((t.as_py() for t in batch.column(1)), hashes, least_score))
                numbers, items, scores, ends = zip(*found) if found else ((),) * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(numbers, pa.int64())), pa.array(items, pa.int64()),
                     pa.array(scores, pa.float64()), pa.array(ends, pa.int64())], ["doc_id", "item_id", "score", "end_word"])

        return rows.mapInArrow(find, schema)

    aligned = docs.sparkSession.createDataFrame([], schema)
    for passages in held_passages(benchmark):
        aligned = aligned.union(search(passages))
    best = aligned.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", -F.col("end_word"))).alias("best"))
    return best.select("doc_id", "item_id", "best.score", (-F.col("best.col2")).alias("end_word"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no test item; each row is judged by its own text, with or without id."""

    def clean(passages: Passages):
        def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes = _Hashes()
            for batch in batches:
                stays = np.ones(batch.num_rows, bool)
                stays[[row for row, *_ in passages.find((t.as_py() for t in batch["text"]), hashes, LEAST_SCORE)]] = False
                yield batch.filter(pa.array(stays))

        return keep

    kept = docs
    for passages in held_passages(benchmark):
        kept = kept.mapInArrow(clean(passages), docs.schema)
    return kept


def contamination_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents that contain an item of the benchmark."""
    return contaminated(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
