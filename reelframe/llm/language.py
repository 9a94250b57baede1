"""Language identification by rank-order profiles of character n-grams.

Each language is described by its most frequent n-grams in order.  A document's
own most frequent n-grams are compared with every profile by the out-of-place
distance: the sum of how far each n-gram is from its place in the profile.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text import add_columns

#: N-grams that a profile holds, and that count in a document.
PROFILE_SIZE = 400

#: Labelled documents per language that profiles are learned from at most.
MAX_ROWS_PER_LANGUAGE = 1000

#: Characters handled at once when n-grams are counted.
_PIECE = 1 << 16

_letters = np.zeros(0x110000, dtype=bool)


def _is_letter() -> np.ndarray:
    if not _letters[65]:
        _letters[:] = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _letters


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 1- to 3-grams of a text's lower-cased words, and how often each occurs.

    Words are runs of letters with one blank on either side.  An n-gram is up to three
    21-bit code points in one integer.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _is_letter()[codes]
    codes = np.where(letter, codes, 32).astype(np.int64)
    codes = np.concatenate([[32], codes[letter | np.concatenate([[True], letter[:-1]])], [32]])
    found, counts = [], []
    for at in range(0, len(codes) - 2, _PIECE):
        piece = codes[at:at + _PIECE + 2]
        pairs = piece[:-1] << 21 | piece[1:]
        grams = np.concatenate([piece[1:-1], pairs[:-1], pairs[:-1] << 21 | piece[2:]])
        grams = grams[grams != 32]
        values, number = np.unique(grams, return_counts=True)
        found.append(values)
        counts.append(number)
    if len(found) == 1:
        return found[0], counts[0]
    values, inverse = np.unique(np.concatenate(found or [np.zeros(0, np.int64)]), return_inverse=True)
    return values, np.bincount(inverse, np.concatenate(counts or [np.zeros(0)]), len(values))


def top_ngrams(values: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties by code."""
    if len(values) > size:
        least = np.partition(counts, -size)[-size]
        values, counts = values[counts >= least], counts[counts >= least]
    return values[np.lexsort((values, -counts))][:size]


class Profiles:
    """Ranked n-grams of each language."""

    def __init__(self, ranked: dict[str, np.ndarray]):
        self.languages = sorted(ranked)
        self.ngrams = np.unique(np.concatenate([np.zeros(0, np.int64), *ranked.values()]))
        self.rank = np.full((len(self.languages), len(self.ngrams) + 1), PROFILE_SIZE, dtype=np.int64)
        for row, language in enumerate(self.languages):
            at = np.searchsorted(self.ngrams, ranked[language])
            self.rank[row, at] = np.arange(len(at))

    def predict(self, text: str) -> tuple[str, float]:
        """The nearest language and how sure it is: 0 for a tie, 1 for a perfect match."""
        own = top_ngrams(*count_ngrams(text))
        if not len(own) or not self.languages:
            return "und", 0.0
        at = np.searchsorted(self.ngrams, own).clip(max=max(0, len(self.ngrams) - 1))
        at[self.ngrams[at] != own] = len(self.ngrams)
        rank = self.rank[:, at]
        places = np.where(rank < PROFILE_SIZE, np.abs(rank - np.arange(len(own))), PROFILE_SIZE)
        distance = places.sum(axis=1) / (PROFILE_SIZE * len(own))
        order = np.argsort(distance, kind="stable")
        best = distance[order[0]]
        second = distance[order[1]] if len(order) > 1 else 1.0
        return self.languages[order[0]], float(1 - best / second) if second > 0 else 0.0


def learn_profiles(docs: DataFrame, column: str = "text", language: str = "lang",
                   key: str = "doc_id", max_rows: int = MAX_ROWS_PER_LANGUAGE) -> Profiles:
    """Learn profiles from a repeatable sample of at most ``max_rows`` documents per language.

    Rows with a null language or text are left out.  The n-gram counts are summed on the
    executors; only the profiles reach the driver.
    """
    known = docs.where(F.col(language).isNotNull() & F.col(column).isNotNull())
    sizes = known.groupBy(F.col(language).alias("_language")).count()
    # Keep each row with the chance that gives about max_rows, by a hash of its key.
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) / 1_000_000
    sample = (known.join(F.broadcast(sizes), known[language] == sizes["_language"])
              .where(place * F.col("count") < max_rows).select("_language", F.col(column).alias("text")))

    def compute(texts):
        counted = [count_ngrams(t.decode()) for t in texts]
        return {"gram": [c[0] for c in counted], "n": [c[1].astype(np.int64) for c in counted]}

    grams = (add_columns(sample, "gram array<long>, n array<long>", compute, keep=["_language"])
             .select("_language", F.inline(F.arrays_zip("gram", "n")))
             .groupBy("_language", "gram").agg(F.sum("n").alias("n")))
    place = Window.partitionBy("_language").orderBy(F.desc("n"), "gram")
    top = (grams.withColumn("place", F.row_number().over(place)).where(F.col("place") <= PROFILE_SIZE)
           .orderBy("_language", "place").collect())
    ranked: dict[str, list[int]] = {}
    for row in top:
        ranked.setdefault(row._language, []).append(row.gram)
    return Profiles({k: np.array(v, dtype=np.int64) for k, v in ranked.items()})


def identify_language(docs: DataFrame, profiles: Profiles, column: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the language of each whole text in ``lang_pred`` and a ``score`` from 0 to 1.

    The language is ``und`` with score 0 if a text is null or has no letter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def compute(texts):
        found = [shared.value.predict(t.decode()) for t in texts]
        return {"lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

    return add_columns(docs, "lang_pred string, score double", compute, column, keep)
