"""Toxicity classifier that does not hold mentions of a group against a text.

A logistic model over the words of a text is fitted to labelled documents.
Each labelled text that names a group is paired with copies that name another
group instead, and the fit penalises any change of score between the two.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import ALNUM, add_columns, hash_words, slices, span_hashes

#: Words that name groups of people; within a set, one may stand for another.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male", "transgender"),
    ("gay", "lesbian", "bisexual", "straight"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("deaf", "blind", "disabled", "autistic"),
    ("femmes", "hommes"), ("frauen", "männer"), ("mujeres", "hombres"),
)

#: Scores from which a text counts as toxic.
THRESHOLD = 0.3

#: Labelled documents used for the fit at most.
MAX_TRAINING_ROWS = 6_000


class ToxicityModel(NamedTuple):
    """Weight of each word, by sorted word hash; a text's score is the logistic of their sum."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


#: Bytes at the start of a word that also count on their own, so that endings don't hide it.
_STEM_BYTES = 4


def _words_and_stems(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words beside those of their stems, and where each text's words begin."""
    found = hash_words(texts, ALNUM)
    stems = span_hashes(found.prefix, found.starts,
                        np.minimum(found.ends, found.starts + _STEM_BYTES)) ^ np.uint64(1)
    return np.stack([found.hashes, stems], axis=1), found.bounds


def _distinct_words(texts: list[bytes]) -> list[np.ndarray]:
    """For each text, the distinct hashes of its words and of their stems."""
    both, bounds = _words_and_stems(texts)
    return [np.unique(both[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def _swapped(words: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Texts that name a group, and each again with the next group of its set instead."""
    plain, other = [], []
    for group in IDENTITY_TERMS:
        terms = _words_and_stems([" ".join(group).encode()])[0]
        for term, following in zip(terms, np.roll(terms, -1, axis=0)):
            for text in words:
                if text[np.searchsorted(text, term[0]).clip(max=len(text) - 1)] == term[0] if len(text) else False:
                    plain.append(text)
                    other.append(np.union1d(text[~np.isin(text, term)], following))
    return plain, other


def _rows(words: list[np.ndarray], vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, word) index pairs of the vocabulary's words in each text."""
    if not words or not len(vocabulary):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(words)), [len(w) for w in words])
    flat = np.concatenate(words)
    at = np.searchsorted(vocabulary, flat).clip(max=len(vocabulary) - 1)
    known = vocabulary[at] == flat
    return text[known], at[known]


#: Log-odds of a text that nothing speaks against.
NEVER = -50.0


def fit_words(words: list[np.ndarray], toxic: np.ndarray, max_words: int = 2000,
              min_texts: int = 3, ridge: float = 2e-5, fairness: float = 1.0,
              steps: int = 600) -> ToxicityModel:
    """Fit the model to texts given as arrays of distinct word hashes."""
    n = len(words)
    if not n:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), NEVER)
    toxic = np.asarray(toxic, dtype=float)
    flat, inverse, count = np.unique(np.concatenate(words), return_inverse=True, return_counts=True)
    text = np.repeat(np.arange(n), [len(w) for w in words])
    positive = np.bincount(inverse, toxic[text], len(flat))
    share = toxic.mean()
    surprise = (positive - count * share) / np.sqrt(count * share * (1 - share) + 1e-9)
    surprise[count < min_texts] = 0
    chosen = np.argsort(-np.abs(surprise), kind="stable")[:max_words]
    chosen = chosen[np.abs(surprise[chosen]) > 3]
    identity = [_words_and_stems([" ".join(group).encode()])[0].ravel() for group in IDENTITY_TERMS]
    vocabulary = np.unique(np.concatenate([flat[chosen], *identity]))

    row, col = _rows(words, vocabulary)
    plain, other = _swapped(words)
    row_a, col_a = _rows(plain, vocabulary)
    row_b, col_b = _rows(other, vocabulary)
    size, pairs = len(vocabulary), max(1, len(plain))

    weights, bias = np.zeros(size), float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    ahead_w, ahead_b, since, least = weights, bias, 0, np.inf
    curvature = np.bincount(col, minlength=size) / n * 0.25 * 8 + ridge + 8 * fairness * (
        np.bincount(col_a, minlength=size) + np.bincount(col_b, minlength=size)) / pairs + 1e-3
    for _ in range(steps):  # accelerated gradient descent
        z = np.bincount(row, ahead_w[col], n) + ahead_b
        error = 1 / (1 + np.exp(-z)) - toxic
        gradient = np.bincount(col, error[row], size) / n + ridge * ahead_w
        change = np.bincount(row_a, ahead_w[col_a], pairs) - np.bincount(row_b, ahead_w[col_b], pairs)
        gradient += 2 * fairness / pairs * (
            np.bincount(col_a, change[row_a], size) - np.bincount(col_b, change[row_b], size))
        loss = (np.logaddexp(0, z) - toxic * z).mean() + fairness * (change ** 2).sum() / pairs
        if loss > 1.02 * least:  # too fast: go on from the last sure place in smaller steps
            curvature = curvature * 1.5
            ahead_w, ahead_b, since, least = weights, bias, 0, np.inf
            continue
        least, since = min(least, loss), since + 1
        new_w, new_b = ahead_w - gradient / curvature, ahead_b - error.mean()
        speed = since / (since + 3)
        ahead_w, ahead_b = new_w + speed * (new_w - weights), new_b + speed * (new_b - bias)
        weights, bias = new_w, new_b
    return ToxicityModel(vocabulary, weights, bias)


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", column: str = "text",
                 label: str = "toxic", max_rows: int = MAX_TRAINING_ROWS, **options) -> ToxicityModel:
    """Fit the model to a repeatable sample of at most ``max_rows`` labelled documents.

    Rows with a null label or without a document are left out.  Without any labelled row nothing
    is known to be toxic, so the model scores every text (nearly) 0.
    """
    sample = (labels.where(F.col(label).isNotNull())
              .select(F.col(key).alias("_key"), F.col(label).cast("double").alias("_label"))
              .orderBy(F.xxhash64("_key"), "_key").limit(max_rows))
    chosen = docs.join(F.broadcast(sample), docs[key] == sample["_key"]).select(
        F.col(column).alias("text"), "_label")

    def compute(texts):
        return {"words": [w.tobytes() for w in _distinct_words(texts)]}

    rows = add_columns(chosen, "words binary", compute, keep=["_label"]).collect()
    words = [np.frombuffer(r.words, dtype=np.uint64) for r in rows]
    return fit_words(words, np.array([r._label for r in rows]), **options)


def score_words(model: ToxicityModel, words: list[np.ndarray]) -> np.ndarray:
    """Scores from 0 to 1 of texts given as distinct word hashes."""
    row, col = _rows(words, model.words)
    z = np.bincount(row, model.weights[col], len(words)) + model.bias
    return 1 / (1 + np.exp(-z.clip(-50, 50)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1, higher for more toxic texts.

    Every word of a text counts.  A null or empty text gets the score of a text without any
    known word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts):
        return {"score": score_words(shared.value, _distinct_words(texts))}

    return add_columns(docs, "score double", compute, column, keep)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, in the same columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for first, texts in slices(batch):
                scores = score_words(shared.value, _distinct_words(texts))
                yield batch.slice(first, len(texts)).filter(pa.array(scores < threshold))

    return docs.mapInArrow(run, docs.schema)
