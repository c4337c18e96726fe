"""Toxicity scores from a small bidirectional gated recurrent network, in numpy.

Each word enters the network as its own vector joined to the mean vector of its
character trigrams, so words outside the vocabulary still carry their spelling.
Forward and backward gated recurrent layers read a window of words, attention
pools their states, and a text scores as its highest-scoring window.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pillbox.llm.sampling import bounded_sample, in_fold

# Words per window and between the starts of windows: any 32 words in a row lie whole in one.
WINDOW, STEP = 64, 32
# Vector sizes of words, trigrams, each direction's state and the attention layer.
WORD_SIZE, GRAM_SIZE, STATE_SIZE, ATTENTION_SIZE = 8, 8, 8, 8
# At most about so many clean and so many toxic labelled documents, and only
# texts of up to so many characters, are learned from.
SAMPLE_DOCUMENTS = (3_000, 1_000)
SAMPLE_CHARACTERS = 20_000
KNOWN_WORDS, KNOWN_GRAMS = 20_000, 5_000
LEAST_DOCUMENTS = 4
EPOCHS, BATCH, RATE, DECAY, WORD_DROP = 6, 128, 0.01, 1e-4, 0.1
# Small samples are gone through more often: about so many batches are learned in all.
USUAL_BATCHES, MOST_EPOCHS = 250, 30
TOXIC_SCORE = 0.7
CACHED_WORDS = 300_000
# Windows that pass through the network together when scoring.
SCORED_WINDOWS = 2048

WORD = re.compile(r"[^\W_]+")
PAD, UNKNOWN = 0, 1


def trigrams(word: str) -> list[str]:
    marked = f"<{word}>"
    return [marked[i:i + 3] for i in range(len(marked) - 2)]


def window_starts(length: int) -> range:
    """Where the windows of a text of so many words start; the last one reaches its end."""
    return range(0, max(1, length - WINDOW + STEP), STEP)


def sums(rows: np.ndarray | list[int], values: np.ndarray, size: int) -> np.ndarray:
    """The values added up by row number."""
    return np.stack([np.bincount(rows, column, size) for column in values.T], 1).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """The parameters, and the forward and backward pass over a batch of windows."""

    def __init__(self, words: dict[str, int], grams: dict[str, int], seed: int = 0):
        rng = np.random.default_rng(seed)
        random = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        size, both = WORD_SIZE + GRAM_SIZE, 2 * STATE_SIZE
        self.words, self.grams = words, grams
        self.p = {"words": random(len(words) + 2, WORD_SIZE) * 0.3, "grams": random(len(grams) + 1, GRAM_SIZE) * 0.3,
                  "attention": random(both, ATTENTION_SIZE), "query": random(ATTENTION_SIZE),
                  "out": random(both), "bias": np.full(1, -2, np.float32)}
        for way in "fb":
            self.p |= {f"in_{way}": random(size, 3 * STATE_SIZE), f"state_{way}": random(STATE_SIZE, 3 * STATE_SIZE),
                       f"bias_{way}": np.zeros(3 * STATE_SIZE, np.float32)}

    def inputs(self, rows: np.ndarray, gram_rows: list[list[int]]) -> np.ndarray:
        """The input vectors of words, given their rows and those of their trigrams."""
        lengths = np.array([max(1, len(g)) for g in gram_rows])
        flat = np.fromiter((x for g in gram_rows for x in g or (0,)), np.int64, lengths.sum())
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        means = np.add.reduceat(self.p["grams"][flat], starts) / lengths[:, None] if len(lengths) else self.p["grams"][:0]
        return np.concatenate([self.p["words"][rows], means.astype(np.float32)], 1)

    def known_grams(self, word: str) -> list[int]:
        return [self.grams[g] for g in trigrams(word) if g in self.grams]

    def direction(self, way: str, projected: np.ndarray, mask: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States (time, window, size) of one layer; masked steps keep the state before them."""
        steps, windows = mask.shape
        h, n = np.zeros((windows, STATE_SIZE), np.float32), STATE_SIZE
        states = np.empty((steps, windows, n), np.float32)
        for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
            x, u = projected[t], h @ self.p[f"state_{way}"]
            gates = sigmoid(x[:, :2 * n] + u[:, :2 * n])
            keep = np.where(mask[t][:, None], gates[:, :n], 1)
            new = np.tanh(x[:, 2 * n:] + gates[:, n:] * u[:, 2 * n:])
            if trace is not None:
                trace.append((t, h, u, gates, keep, new))
            h = keep * h + (1 - keep) * new
            states[t] = h
        return states

    def pooled(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
        hidden = np.tanh(states @ self.p["attention"])
        weights = np.exp(np.where(mask, hidden @ self.p["query"], -1e9))
        weights /= np.maximum(weights.sum(0), 1e-30)
        summary = np.einsum("tw,tws->ws", weights, states)
        return summary @ self.p["out"] + self.p["bias"], hidden, weights, summary

    def score(self, ids: np.ndarray, tables: dict[str, np.ndarray]) -> np.ndarray:
        """Probabilities of windows (window, time) of ids, whose projected inputs are in `tables`."""
        ids = np.ascontiguousarray(ids.T)
        mask = ids != PAD
        states = np.concatenate([self.direction(w, tables[w][ids], mask) for w in "fb"], 2)
        return sigmoid(self.pooled(states, mask)[0])

    def project(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        return {w: inputs @ self.p[f"in_{w}"] + self.p[f"bias_{w}"] for w in "fb"}

    def gradients(self, ids: np.ndarray, rows: np.ndarray, gram_rows: list[list[int]], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy; `ids` point into `rows` and `gram_rows`."""
        ids = np.ascontiguousarray(ids.T)
        mask, n, g = ids != PAD, STATE_SIZE, {k: np.zeros_like(v) for k, v in self.p.items()}
        inputs = self.inputs(rows, gram_rows)
        projected, traces = self.project(inputs), {"f": [], "b": []}
        states = np.concatenate([self.direction(w, projected[w][ids], mask, traces[w]) for w in "fb"], 2)
        logits, hidden, weights, summary = self.pooled(states, mask)
        d_logit = (sigmoid(logits) - labels) / len(labels)
        g["out"], g["bias"] = d_logit @ summary, d_logit.sum(keepdims=True)
        d_summary = d_logit[:, None] * self.p["out"]
        d_weight = np.einsum("ws,tws->tw", d_summary, states)
        d_score = weights * (d_weight - (weights * d_weight).sum(0))
        d_hidden = d_score[..., None] * self.p["query"] * (1 - hidden ** 2)
        g["query"] = np.einsum("tw,twa->a", d_score, hidden)
        g["attention"] = np.einsum("tws,twa->sa", states, d_hidden)
        d_states = weights[..., None] * d_summary + d_hidden @ self.p["attention"].T
        d_inputs = np.zeros_like(inputs)
        for k, way in enumerate("fb"):
            d_h, at_step, recurrent = 0, np.empty((*ids.shape, 3 * n), np.float32), self.p[f"state_{way}"]
            for t, h, u, gates, keep, new in reversed(traces[way]):
                d_h = d_h + d_states[t][:, k * n:(k + 1) * n]
                d_new = d_h * (1 - keep) * (1 - new ** 2)
                d_keep = np.where(mask[t][:, None], d_h * (h - new) * keep * (1 - keep), 0)
                d_reset = d_new * u[:, 2 * n:] * gates[:, n:] * (1 - gates[:, n:])
                d_u = np.concatenate([d_keep, d_reset, d_new * gates[:, n:]], 1)
                g[f"state_{way}"] += h.T @ d_u
                at_step[t] = np.concatenate([d_keep, d_reset, d_new], 1)
                d_h = d_h * keep + d_u @ recurrent.T
            table = sums(ids.ravel(), at_step.reshape(-1, 3 * n), len(inputs))
            g[f"in_{way}"], g[f"bias_{way}"] = inputs.T @ table, table.sum(0)
            d_inputs += table @ self.p[f"in_{way}"].T
        g["words"] = sums(rows, d_inputs[:, :WORD_SIZE], len(g["words"]))
        lengths = np.array([len(x) for x in gram_rows])
        shares = d_inputs[:, WORD_SIZE:] / np.maximum(lengths, 1)[:, None]
        flat = np.array([x for found in gram_rows for x in found], np.int64)
        g["grams"] = sums(flat, np.repeat(shares, lengths, 0), len(g["grams"]))
        return g


def train(texts: list[str], labels: list[int], epochs: int = EPOCHS, seed: int = 0) -> Network:
    """Fit a network to whole-text labels.

    Only some passage of a toxic text need be toxic, so each text teaches
    through one window: at first the one with the word most typical of toxic
    texts, later the one that the network itself scores highest; clean texts
    add a random window.
    """
    split = [WORD.findall(t.lower()) for t in texts]
    toxic, labels = sum(labels), np.array(labels, np.float32)
    found = [Counter(), Counter()]
    for words, label in zip(split, labels):
        found[int(label)].update(set(words))
    documents = found[0] + found[1]
    words = {w: i + 2 for i, (w, n) in enumerate(documents.most_common(KNOWN_WORDS)) if n >= LEAST_DOCUMENTS}
    gram_counts = Counter(g for w, n in documents.items() if n >= 2 for g in trigrams(w))
    network = Network(words, {g: i + 1 for i, (g, _) in enumerate(gram_counts.most_common(KNOWN_GRAMS))}, seed)

    distinct = ["", *documents]
    place = {w: i for i, w in enumerate(distinct)}
    rows = np.array([PAD, *(words.get(w, UNKNOWN) for w in distinct[1:])])
    gram_rows = [network.known_grams(w) if w else [] for w in distinct]
    typical = np.zeros(len(distinct))
    for w, i in place.items():
        if found[1][w] >= LEAST_DOCUMENTS:
            typical[i] = np.log((found[1][w] / max(1, toxic)) / ((found[0][w] + 0.5) / (len(labels) - toxic + 1)))
    windows, owners = windowed([[place[w] for w in words] for words in split])
    if not len(windows):
        return network

    rng, moments, step = np.random.default_rng(seed), {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in network.p.items()}, 0
    scores = typical[windows].max(1)
    for _ in range(max(epochs, min(MOST_EPOCHS, USUAL_BATCHES * BATCH // (2 * len(texts))))):
        order = np.lexsort((rng.random(len(windows)), scores, owners))
        best = order[np.append(np.flatnonzero(np.diff(owners[order])), len(order) - 1)]
        clean = np.flatnonzero(labels[owners] == 0)
        chosen = np.concatenate([best, rng.choice(clean, min(len(clean), len(best)), replace=False)])
        rng.shuffle(chosen)
        for batch in np.array_split(chosen, max(1, len(chosen) // BATCH)):
            used, ids = np.unique(np.append(windows[batch], PAD), return_inverse=True)
            dropped = np.where(rng.random(len(used)) < WORD_DROP, np.minimum(rows[used], UNKNOWN), rows[used])
            gradients = network.gradients(ids[:-1].reshape(len(batch), -1), dropped, [gram_rows[i] for i in used], labels[owners[batch]])
            step += 1
            for k, d in gradients.items():
                first, second = moments[k]
                first += 0.1 * (d - first)
                second += 0.01 * (d * d - second)
                network.p[k] -= RATE * (first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6) + DECAY * network.p[k])
        tables = network.project(network.inputs(rows, gram_rows))
        scores = np.concatenate([network.score(w, tables) for w in np.array_split(windows, len(windows) // SCORED_WINDOWS + 1)])
    return network


def windowed(texts: list[list[int]] | list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, padded, and the number of the text each is from."""
    counts = [len(window_starts(len(t))) if len(t) else 0 for t in texts]
    windows, at = np.full((sum(counts), WINDOW), PAD, np.int64), 0
    for text in texts:
        for start in window_starts(len(text)) if len(text) else ():
            part = text[start:start + WINDOW]
            windows[at, :len(part)] = part
            at += 1
    return windows, np.repeat(np.arange(len(texts)), counts)


class _Seen(dict):
    """Rows of the words met so far in growing tables of projected inputs."""

    def __init__(self, network: Network):
        super().__init__()
        self.network, self.new = network, []
        self.tables = network.project(network.inputs(np.array([PAD]), [[]]))

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = row = len(self) + 1
        return row

    def projected(self) -> dict[str, np.ndarray]:
        """The tables, with the words added since the last call."""
        if self.new:
            rows = np.array([self.network.words.get(w, UNKNOWN) for w in self.new])
            more = self.network.project(self.network.inputs(rows, [self.network.known_grams(w) for w in self.new]))
            self.tables = {k: np.concatenate([v, more[k]]) for k, v in self.tables.items()}
            self.new = []
        return self.tables


def score_texts(network: Network, texts: Iterable[str | None], seen: _Seen | None = None) -> list[float]:
    """The highest window score of each text; without words, that of an empty window."""
    seen = _Seen(network) if seen is None else seen
    ids = [np.fromiter(map(seen.__getitem__, w), np.int64, len(w)) for w in (WORD.findall((t or "").lower()) for t in texts)]
    tables = seen.projected()
    best = np.full(len(ids), sigmoid(network.p["bias"])[0], np.float64)
    has_words = np.array([len(x) > 0 for x in ids], bool)
    best[has_words] = 0
    windows, owners = windowed(ids)
    for at in range(0, len(windows), SCORED_WINDOWS):
        np.maximum.at(best, owners[at:at + SCORED_WINDOWS], network.score(windows[at:at + SCORED_WINDOWS], tables))
    return best.tolist()


def fit(docs: DataFrame, labels: DataFrame) -> Network:
    """Learn from a bounded sample of labelled documents (`toxic` 0 or 1)."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null")
    sample = [bounded_sample(known.where(F.col("toxic") == label), "doc_id", most) for label, most in enumerate(SAMPLE_DOCUMENTS)]
    rows = (docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARACTERS)
            .join(sample[0].union(sample[1]), "doc_id").select("doc_id", "text", "toxic").collect())
    rows.sort()
    return train([r.text for r in rows], [r.toxic for r in rows])


def score(docs: DataFrame, network: Network, text_column: str = "text") -> DataFrame:
    """Adds score (0 to 1) to the other columns of `docs`, without its text.

    All windows of the whole text are scored.  Null and empty texts get the
    network's score of no words, which is low.  A column named score is replaced.
    """
    rows = docs.select(text_column, *(c for c in docs.columns if c not in (text_column, "score")))

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _Seen(network)
        for batch in batches:
            scores = []
            for at in range(0, batch.num_rows, 500):
                scores += score_texts(network, batch.column(0)[at:at + 500].to_pylist(), seen)
                if len(seen) > CACHED_WORDS:
                    seen = _Seen(network)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(scores, pa.float64())], [*batch.schema.names[1:], "score"])

    return rows.mapInArrow(compute, StructType(rows.schema.fields[1:]).add("score", "double"))


def keep_clean(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the toxic threshold, learned from `labels`."""
    found = score(docs.select("text", F.struct(*docs.columns).alias("row")), fit(docs, labels))
    return found.where(F.col("score") < TOXIC_SCORE).select("row.*")


def toxicity_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("held_out", in_fold("doc_id", 3, 1))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~in_fold("doc_id", 3, 1))
    found = score(docs.select("doc_id", "text", "held_out"), fit(docs, labels))
    return found.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
