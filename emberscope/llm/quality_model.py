"""Quality scores from random-indexing word vectors and a small neural network.

Each word of the training texts has a sparse random index vector; its word
vector adds up the index vectors of the words found around it. A document is
the mean of the vectors of its words, and how many of them are known.

Next to the words themselves stand their forms: runs of upper-case letters,
other letters and digits become one sign each, other characters stay, and a
word that repeats the one before is marked. The forms have vectors of the same
kind. They describe texts whose words were never seen, in any language.

Both pools go into a network with one hidden layer, and a temperature fitted
on documents set aside turns its output into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberscope.llm.tables import held_out, read_table, text_slices

DIMENSIONS = 64
NONZERO = 6  # entries of an index vector
REACH = 2  # words to either side that count as context
TRAINING_DOCS = 4000  # labelled documents to learn from, at most
TRAINING_CHARS = 20_000  # of a longer document, a piece of this length is learned from
MOST_WORDS = 20_000  # words that get a vector, the most frequent ones
HIDDEN = 32
STEPS = 1500
GOOD = 0.7

_UPPER = re.compile("[" + "".join(re.escape(chr(c)) for c in range(0x250) if chr(c).isupper()) + "]+")
_LETTERS, _DIGITS = re.compile(r"[^\W\d_]+"), re.compile(r"\d+")
_REPEATED = "="


def word_forms(text: str) -> tuple[list[str], np.ndarray]:
    """The form of each word, and whether it repeats the word before."""
    words = text.split()
    same = np.fromiter(map(eq, words[1:], words), dtype=bool, count=max(len(words) - 1, 0))
    forms = _DIGITS.sub("\x03", _LETTERS.sub("\x02", _UPPER.sub("\x01", text))).split()
    return forms, np.concatenate([np.zeros(min(len(words), 1), dtype=bool), same])


def index_vector(form: str, dimensions: int = DIMENSIONS) -> np.ndarray:
    """A sparse vector of -1 and 1 that depends on the form alone."""
    draw = np.random.default_rng(list(form.encode("utf-8", "surrogatepass")) or [0])
    vector = np.zeros(dimensions)
    vector[draw.choice(dimensions, NONZERO, replace=False)] = draw.choice([-1.0, 1.0], NONZERO)
    return vector


class WordVectors:
    """Vectors of lower-case words, learned from their neighbours."""

    def __init__(self, texts: list[str], most_words: int = MOST_WORDS):
        words = [text.lower().split() for text in texts]
        held = Counter(w for of_text in words for w in set(of_text))  # a word of one text says nothing of others
        common = sorted((w for w, n in held.items() if n > 1), key=lambda w: (-held[w], w))[:most_words]
        self.number = {word: i for i, word in enumerate(common)}
        index = np.array([index_vector(w) for w in common]).reshape(-1, DIMENSIONS)
        scaled = index / np.sqrt(np.array([held[w] for w in common])).reshape(-1, 1)
        around = np.zeros_like(index)
        for of_text in words:
            at = np.array([self.number.get(w, -1) for w in of_text], dtype=np.int64)
            for step in range(1, REACH + 1):
                left, right = at[:-step], at[step:]
                known = (left >= 0) & (right >= 0)
                left, right = left[known], right[known]
                np.add.at(around, left, scaled[right])
                np.add.at(around, right, scaled[left])
        norms = np.maximum(np.linalg.norm(around, axis=1, keepdims=True), 1e-9)
        self.vectors = around / norms + index / NONZERO ** 0.5

    def pool(self, text: str) -> np.ndarray:
        """The mean vector of the known words of a text, and their share of all words."""
        words = text.lower().split()
        at = np.array([i for i in map(self.number.get, words) if i is not None], dtype=np.int64)
        if not len(at):
            return np.zeros(DIMENSIONS + 1)
        counts = np.bincount(at)
        used = np.flatnonzero(counts)
        return np.append(counts[used] @ self.vectors[used] / len(at), len(at) / len(words))


class FormVectors:
    """Vectors of word forms, learned from their neighbours. Unknown forms have just their index vector."""

    def __init__(self, texts: list[str], most_forms: int = 5000):
        around: dict[str, Counter] = {}
        for text in texts:
            forms, same = word_forms(text)
            forms = [f + _REPEATED if s else f for f, s in zip(forms, same)]
            for step in range(1, REACH + 1):
                for pair, n in Counter(zip(forms, forms[step:])).items():
                    around.setdefault(pair[0], Counter())[pair[1]] += n
                    around.setdefault(pair[1], Counter())[pair[0]] += n
        common = sorted(around, key=lambda f: (-sum(around[f].values()), f))[:most_forms]
        self.number = {form: i for i, form in enumerate(common)}
        vectors = []
        for form in common:
            context = sum(np.log1p(n) * index_vector(f) for f, n in around[form].items())
            vectors.append(self._unit(context) + self._unit(index_vector(form)))
        self.vectors = np.array(vectors).reshape(-1, DIMENSIONS)

    @staticmethod
    def _unit(vector: np.ndarray) -> np.ndarray:
        return vector / max(np.linalg.norm(vector), 1e-9)

    def pool(self, text: str) -> np.ndarray:
        """Mean and spread of the vectors of all words of a text, and the logarithm of their number."""
        forms, same = word_forms(text)
        counts = Counter(forms)
        counts.subtract(repeated := Counter(f for f, s in zip(forms, same) if s) if same.any() else Counter())
        counts.update({f + _REPEATED: n for f, n in repeated.items()})
        total, squares = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS)
        known = [(self.number[f], n) for f, n in counts.items() if n and f in self.number]
        if known:
            at, n = np.array(known).T
            total, squares = n @ self.vectors[at], n @ self.vectors[at] ** 2
        for form, n in counts.items():
            if n and form not in self.number:
                vector = self._unit(index_vector(form))
                total, squares = total + n * vector, squares + n * vector ** 2
        mean = total / max(len(forms), 1)
        return np.concatenate([mean, np.sqrt(np.maximum(squares / max(len(forms), 1) - mean ** 2, 0)),
                               [np.log1p(len(forms))]])


@dataclass
class QualityModel:
    """The vectors of words and forms, the two layers and the temperature."""

    pools: tuple[WordVectors, FormVectors]
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def score(self, texts: list[str]) -> np.ndarray:
        pooled = _pooled(self.pools, texts)
        return _chance(_logits((pooled - self.centre) / self.scale, self.layers) / self.temperature)


def _pooled(pools: tuple[WordVectors, FormVectors], texts: list[str]) -> np.ndarray:
    return np.array([np.concatenate([pool.pool(t) for pool in pools]) for t in texts])


def _chance(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -60, 60)))


def _logits(x: np.ndarray, layers: tuple[np.ndarray, ...]) -> np.ndarray:
    w1, b1, w2, b2 = layers
    return np.maximum(x @ w1 + b1, 0) @ w2 + b2[0]


def train(texts: list[str], labels: list[int], steps: int = STEPS, hidden: int = HIDDEN) -> QualityModel:
    """Fit the vectors and the network; every fifth text only sets the temperature."""
    pools = WordVectors(texts), FormVectors(texts)
    x, y = _pooled(pools, texts), np.array(labels, dtype=float)
    centre, scale = x.mean(axis=0), x.std(axis=0) + 0.05
    x = (x - centre) / scale
    aside = np.arange(len(y)) % 5 == 4
    inner, target = x[~aside], y[~aside]
    draw = np.random.default_rng(11)
    layers = [draw.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden),
              draw.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    first, second = ([np.zeros_like(p) for p in layers] for _ in range(2))
    for step in range(1, steps + 1):
        rows = draw.integers(0, len(target), 256)
        a, t = inner[rows], target[rows]
        h = np.maximum(a @ layers[0] + layers[1], 0)
        error = (_chance(h @ layers[2] + layers[3][0]) - t) / len(t)
        back = np.outer(error, layers[2]) * (h > 0)
        slopes = [a.T @ back, back.sum(axis=0), h.T @ error, np.array([error.sum()])]
        for i, slope in enumerate(slopes):
            slope = slope + 1e-4 * layers[i]
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope ** 2
            layers[i] = layers[i] - 0.005 * (first[i] / (1 - 0.9 ** step)) / (
                np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    temperature = 1.0
    if aside.any():
        logits = _logits(x[aside], tuple(layers))
        loss = lambda t: np.logaddexp(0, np.where(y[aside] == 1, -logits, logits) / t).mean()
        temperature = float(min(np.geomspace(0.05, 20, 90), key=loss))
    return QualityModel(pools, centre, scale, tuple(layers), temperature)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id",
                   text: str = "text", most_docs: int = TRAINING_DOCS,
                   most_chars: int = TRAINING_CHARS) -> list[tuple[str, int]]:
    """At most ``most_docs`` labelled texts, drawn by a hash of their id. Of a text with over ``most_chars``
    characters, a piece of that length is taken, which begins where the hash says."""
    drawn = (labels.filter(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("id")).agg(F.min(label).alias("label"))
                   .orderBy(F.xxhash64(F.lit("quality sample"), "id"), "id").limit(most_docs))
    start = F.pmod(F.xxhash64(key), F.greatest(F.length(text) - most_chars, F.lit(0)) + 1) + 1
    piece = F.substring(F.col(text), start.cast("int"), F.lit(most_chars))
    rows = docs.filter(F.col(text).isNotNull()).select(F.col(key).alias("id"), piece.alias("text"))
    rows = rows.join(F.broadcast(drawn), "id").groupBy("id").agg(F.min("text").alias("text"), F.min("label").alias("label"))
    return [(r["text"], r["label"]) for r in sorted(rows.collect(), key=lambda r: r["id"])]


def score_quality(docs: DataFrame, model: QualityModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, score)`` per row: the probability that the whole text is good.

    Null and empty texts are scored as texts without words. Without a model,
    as when there are no labels, every score is 0.5. Repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch, "text"):
                scores = np.full(len(texts), 0.5) if shared.value is None else shared.value.score(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(scores, pa.float64())], names=["key", "score"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(score, rows.select("key").schema.add("score", "double")).withColumnRenamed("key", key)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from labels outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    sample = labelled_texts(docs, read_table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id"))))
    model = train(*map(list, zip(*sample))) if sample else None
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))
