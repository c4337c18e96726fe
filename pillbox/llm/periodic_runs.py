"""Runs of words that repeat with a period, such as looping output or copied table rows.

A run is a stretch of words with smallest period q (words q apart are equal)
that neither neighbour extends.  They are found through a dictionary of basic
factors: for each power of two b, equal stretches of b words share a name.
Two occurrences of one stretch that lie within 2b words start at most b apart,
and there all occurrences form one arithmetic progression whose step is the
stretch's period.  So wherever the next occurrence follows at the same step d for a
row of neighbouring positions, those positions belong to one run of period d, which
ends b + d words after the last of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH = 24
LEAST_REPEATS = 3
# Texts are worked on together until they hold this many words; a longer text goes alone.
SLICE_WORDS = 1 << 19

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_runs(codes: np.ndarray, longest: int, least_length: int = LEAST_LENGTH,
              least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """Rows (start, length, period) of all runs in `codes`, by start, then period.

    Several texts may stand one after another if no code occurs in two of
    them; `longest` is the length of the longest.  A run has `least_length`
    words and `least_repeats` (3 or more) periods at least.
    """
    names, at = _shared_names(codes, np.arange(len(codes)))
    found = [np.empty((0, 3), np.int64)]
    b = 1
    while len(at):
        found.append(_progressions(names, at, b, least_length, least_repeats))
        # A run of a period over b has more than 3b words, so longer stretches matter only in longer texts.
        if least_repeats * b >= longest:
            break
        name_at = np.full(len(codes) + b, -1)
        name_at[at] = names
        follower = name_at[at + b]
        both = follower >= 0
        names, at = _shared_names(names[both] * len(codes) + follower[both], at[both])
        b *= 2
    return np.unique(np.concatenate(found), axis=0)[:, [0, 2, 1]]


def _shared_names(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers for the keys that occur more than once, with their positions, by number and position."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.r_[True, keys[1:] != keys[:-1]][:len(keys)]
    names = np.cumsum(new) - 1
    shared = np.bincount(names)[names] > 1 if len(keys) else new
    return names[shared], at[order][shared]


def _progressions(names: np.ndarray, at: np.ndarray, b: int, least_length: int, least_repeats: int) -> np.ndarray:
    """Rows (start, period, length) of the runs that the stretches of b words show."""
    step = np.diff(at)
    close = (names[1:] == names[:-1]) & (step <= b)
    start, step = at[:-1][close], step[close]
    order = np.argsort(start)
    start, step = start[order], step[order]
    first = np.flatnonzero(np.r_[True, (np.diff(start) != 1) | (np.diff(step) != 0)][:len(start)])
    positions = np.diff(np.r_[first, len(start)])
    start, step = start[first], step[first]
    length = positions - 1 + b + step
    keep = length >= np.maximum(least_length, least_repeats * step)
    return np.stack([start, step, length], 1)[keep]


def _runs_of_texts(texts: list[list[bytes]], least_length: int, least_repeats: int) -> list[np.ndarray]:
    """The runs of each text, given as its words."""
    lengths = np.array([len(words) for words in texts])
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    codes = np.fromiter((numbers[w] for words in texts for w in words), np.int64, lengths.sum())
    codes += np.repeat(np.arange(len(texts)), lengths) * len(numbers)
    runs = find_runs(codes, lengths.max(initial=0), least_length, least_repeats)
    bases = np.cumsum(lengths) - lengths
    owners = np.searchsorted(bases + lengths, runs[:, 0], "right")
    runs[:, 0] -= bases[owners]
    return np.split(runs, np.searchsorted(owners, np.arange(1, len(texts))))


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that repeat the first period of a run."""
    if not len(runs):
        return words
    dropped = np.zeros(len(words), bool)
    for start, length, period in runs:
        dropped[start + period:start + length] = True
    return [w for w, gone in zip(words, dropped) if not gone]


def periodic_runs(docs: DataFrame, least_length: int = LEAST_LENGTH, least_repeats: int = LEAST_REPEATS,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: doc_id, n_words, runs (array of start, length, period in words, by start, then
    period) and collapsed, the text with every run cut to its first period and one space
    between words.

    Words are separated by ASCII white space.  A null or blank text has no
    words and no runs; null ids stay null and repeated rows are all returned.
    """
    if least_repeats < 3:
        raise ValueError("a run needs at least three periods")
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("collapsed", pa.string())])

    def result(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        runs = _runs_of_texts(texts, least_length, least_repeats)
        rows = pa.StructArray.from_arrays(list(np.concatenate(runs).T), fields=list(RUN))
        offsets = np.cumsum([0, *map(len, runs)]).astype(np.int32)
        kept = [b" ".join(collapse(words, r)) for words, r in zip(texts, runs)]
        return pa.RecordBatch.from_arrays([
            pa.array(ids, pa.int64()), pa.array([len(words) for words in texts], pa.int64()),
            pa.ListArray.from_arrays(offsets, rows), pa.array(kept, pa.binary()).cast(pa.string())], schema=schema)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                # Bytes are split at exactly the six ASCII white-space characters.
                words = (text.as_py() or b"").split()
                if texts and size + len(words) > SLICE_WORDS:
                    yield result(ids, texts)
                    ids, texts, size = [], [], 0
                ids.append(doc_id)
                texts.append(words)
                size += len(words)
            if texts:
                yield result(ids, texts)

    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
            .mapInArrow(search, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"))


def strongest(runs: Column) -> Column:
    """The run with the most periods, the first of equals; null if there is none."""
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (periodic_runs(docs).withColumn("best", strongest(F.col("runs")))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
