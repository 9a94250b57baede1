"""Score documents by how well their words fit together.

A small network predicts every word from the two words on either side of it.
The sum of the log chances it gives to a document's words is the document's
pseudo-likelihood.  The network is written in NumPy and trained inside tasks:
each task continues from the same start over all of its documents, and the
resulting weights are averaged by Spark.

The network knows the most frequent words one by one and all others by their
endings.  Among the words of one ending, each has a chance by how often it
occurs, and a word too rare for that by how it is spelled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import ALNUM, Words, add_columns, hash_words, slices, span_hashes

#: Words are predicted in two steps, a class and a word in it, of this many choices each.
CLASSES = 32

#: Places of the words that a prediction sees, relative to the predicted word.
WINDOW = (-2, -1, 1, 2)

_WIDTH = 24
_SIZE = CLASSES * CLASSES  # numbers that the network tells apart
_ENDINGS = 256  # the first of them stand for endings, the others for one word each
_ENDING_BYTES = 3
_SHAPES = {"seen": (len(WINDOW), _SIZE + 1, _WIDTH), "bias": (_WIDTH,),
           "class": (_WIDTH + 1, CLASSES), "word": (CLASSES, _WIDTH + 1, CLASSES)}
_BATCH = 4096

#: Words that occur less often are judged by their spelling.
MIN_COUNT = 5

#: Documents on which the common start of all tasks is trained, at most.
START_DOCUMENTS = 600


#: Symbols of folded words: 0 between words, then digits, letters and the bytes of other characters.
_SYMBOLS = np.zeros(256, dtype=np.int64)
_SYMBOLS[sorted(set(ALNUM) - {0})] = np.arange(1, len(set(ALNUM)))
_ALPHABET = len(set(ALNUM))


def _endings(words: Words) -> np.ndarray:
    """Number of each word's ending."""
    starts = np.maximum(words.starts, words.ends - _ENDING_BYTES)
    return (span_hashes(words.prefix, starts, words.ends) % np.uint64(_ENDINGS)).astype(np.int64)


def _spellings(texts: list[bytes]) -> np.ndarray:
    """For each byte of the joined texts: its symbol after the two before it in its word, as one number."""
    symbols = _SYMBOLS[np.frombuffer(b"\0".join(texts).translate(ALNUM) + b"\0", dtype=np.uint8)]
    before = np.concatenate([[0], symbols[:-1]])
    earlier = np.where(before == 0, 0, np.concatenate([[0], before[:-1]]))
    return (earlier * _ALPHABET + before) * _ALPHABET + symbols


class Vocabulary:
    """Every word that occurs :data:`MIN_COUNT` times or more, by its hash, and how others are spelled.

    ``endings`` has how many words of the corpus each number of an ending stands for, and
    ``rare`` how many of all words are not in the vocabulary.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, endings: np.ndarray, rare: int):
        """``hashes`` and ``counts`` are sorted by falling count."""
        own = hashes[:_SIZE - _ENDINGS].view(np.uint64)
        order = np.argsort(own)
        self.own = own[order]
        self.numbers = np.append(order + _ENDINGS, 0)
        order = np.argsort(hashes.view(np.uint64))
        self.words = hashes.view(np.uint64)[order]
        self.counts = np.append(np.log(counts[order]), 0).astype(np.float32)
        self.endings = np.log(endings + 1.0)
        self.rare = np.log(rare + 1.0)
        self.spelling = _log_spelling(np.zeros(_ALPHABET ** 3))

    def numbered(self, words: Words) -> np.ndarray:
        """What the network knows each word by."""
        at = _find(self.own, words.hashes)
        return np.where(at < 0, _endings(words), self.numbers[at])

    def tokens(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all words of the texts, and where each text's words begin."""
        words = hash_words(texts, ALNUM)
        return self.numbered(words), words.bounds

    def shares(self, texts: list[bytes], words: Words, numbers: np.ndarray) -> np.ndarray:
        """Log chance of each word among all that have its number.

        A word outside the vocabulary counts as often as its spelling lets expect.
        """
        at = _find(self.words, words.hashes)
        spelled = np.concatenate([[0.0], np.cumsum(self.spelling[_spellings(texts)], dtype=float)])
        expected = self.rare + spelled[words.ends + 1] - spelled[words.starts]
        counts = np.where(at < 0, expected, self.counts[at])
        grouped = numbers < _ENDINGS
        return np.where(grouped, np.minimum(counts - self.endings[np.where(grouped, numbers, 0)], 0), 0)


def _find(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of ``hashes`` in the sorted ``words``, -1 for those not among them."""
    if not len(words):
        return np.full(len(hashes), -1)
    at = np.searchsorted(words, hashes).clip(max=len(words) - 1)
    at[words[at] != hashes] = -1
    return at


def _log_spelling(counts: np.ndarray) -> np.ndarray:
    """Log chance of each symbol after every two others; rare pairs lean on the second symbol alone."""
    counts = counts.reshape(_ALPHABET, _ALPHABET, _ALPHABET)
    single = counts.sum(axis=(0, 1)) + 1
    pairs = counts.sum(axis=0) + 20 * single / single.sum()
    pairs /= pairs.sum(axis=1, keepdims=True)
    chances = counts + 20 * pairs
    return np.log(chances / chances.sum(axis=2, keepdims=True)).astype(np.float32).ravel()


def count_words(docs: DataFrame) -> Vocabulary:
    """The vocabulary of all ``docs`` (text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, texts in slices(batch):
                words = hash_words(texts, ALNUM)
                hashes, firsts, n = np.unique(words.hashes, return_index=True, return_counts=True)
                found.append((hashes, _endings(words)[firsts], n))
            if found:
                hashes, endings, n = map(np.concatenate, zip(*found))
                words, firsts, inverse = np.unique(hashes, return_index=True, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.view(np.int64)), pa.array(endings[firsts].astype(np.int32)),
                     pa.array(np.bincount(inverse, n, len(words)).astype(np.int64))], names=["word", "ending", "n"])

    counted = (docs.select("text").mapInArrow(run, "word long, ending int, n long").groupBy("word", "ending")
               .agg(F.sum("n").alias("n")))
    # Words that are too rare leave only the sum of each ending.
    known = F.when(F.col("n") >= MIN_COUNT, F.col("word"))
    found = counted.groupBy(known.alias("word"), "ending").agg(F.sum("n").alias("n")).toArrow()
    hashes, endings, n = (found.column(c).combine_chunks() for c in ("word", "ending", "n"))
    rare = np.asarray(hashes.is_null())
    hashes, endings, n = np.asarray(hashes.fill_null(0)), np.asarray(endings), np.asarray(n)
    order = np.lexsort((hashes, -n))
    order = order[~rare[order]]
    grouped = np.concatenate([order[_SIZE - _ENDINGS:], np.flatnonzero(rare)])
    vocabulary = Vocabulary(hashes[order], n[order], np.bincount(endings[grouped], n[grouped], _ENDINGS),
                            int(n[rare].sum()))
    vocabulary.spelling = _log_spelling(count_spellings(docs, vocabulary))
    return vocabulary


def count_spellings(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each symbol follows every two others in the words outside the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_ALPHABET ** 3, dtype=np.int64)
        for batch in batches:
            for _, texts in slices(batch):
                words = hash_words(texts, ALNUM)
                rare = _find(shared.value, words.hashes) < 0
                codes = _spellings(texts)
                inside = np.zeros(len(codes) + 1, dtype=np.int8)
                inside[words.starts[rare]] += 1
                inside[words.ends[rare] + 1] -= 1  # the end of a word is a symbol too
                np.add.at(total, codes[np.cumsum(inside[:-1], dtype=np.int8) > 0], 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["code", "n"])

    found = docs.select("text").mapInArrow(run, "code int, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(_ALPHABET ** 3)
    out[np.asarray(found.column("code").combine_chunks())] = np.asarray(found.column("n").combine_chunks())
    return out


def contexts(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The words around each word, one row per place of the window; texts don't touch."""
    gap = max(map(abs, WINDOW))
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = np.arange(len(tokens)) + gap * (text + 1)
    spread = np.full(len(tokens) + gap * (len(bounds) + 1), _SIZE)
    spread[place] = tokens
    return np.stack([spread[place + k] for k in WINDOW])


class Network:
    """Chances of a word given the words around it."""

    def __init__(self, weights: np.ndarray | None = None):
        total = sum(int(np.prod(s)) for s in _SHAPES.values())
        if weights is None:
            weights = np.random.default_rng(0).normal(0, 0.1, total)
        self.flat = np.array(weights, dtype=np.float32)
        self.squares = np.full(total, 1e-3, dtype=np.float32)
        self.parts = self._parts(self.flat)

    @staticmethod
    def _parts(flat: np.ndarray) -> dict[str, np.ndarray]:
        out, at = {}, 0
        for name, shape in _SHAPES.items():
            n = int(np.prod(shape))
            out[name] = flat[at:at + n].reshape(shape)
            at += n
        return out

    def run(self, around: np.ndarray, tokens: np.ndarray, learn: bool = False,
            rate: float = 0.2) -> np.ndarray:
        """Log chance of each token given the words ``around`` it; with ``learn``, then a step."""
        p, n = self.parts, len(tokens)
        hidden = np.tanh(sum(p["seen"][k][around[k]] for k in range(len(WINDOW))) + p["bias"])
        state = np.concatenate([hidden, np.ones((n, 1), np.float32)], axis=1)
        group, word = tokens // CLASSES, tokens % CLASSES
        rows = np.arange(n)
        chance = _softmax(state @ p["class"])
        out = np.log(chance[rows, group])
        order = np.argsort(group, kind="stable")
        ends = np.cumsum(np.bincount(group, minlength=CLASSES))
        if learn:
            step = np.zeros_like(self.flat)
            g = self._parts(step)
            chance[rows, group] -= 1
            g["class"] += state.T @ chance
            back = chance @ p["class"].T
        for c in range(CLASSES):
            mine = order[ends[c - 1] if c else 0:ends[c]]
            if not len(mine):
                continue
            inner = _softmax(state[mine] @ p["word"][c])
            at = np.arange(len(mine)), word[mine]
            out[mine] += np.log(inner[at])
            if learn:
                inner[at] -= 1
                g["word"][c] += state[mine].T @ inner
                back[mine] += inner @ p["word"][c].T
        if learn:
            back = back[:, :-1] * (1 - hidden ** 2)
            g["bias"] += back.sum(axis=0)
            for k in range(len(WINDOW)):
                by_word = np.argsort(around[k], kind="stable")
                seen = around[k][by_word]
                firsts = np.flatnonzero(np.diff(seen, prepend=-1))
                g["seen"][k][seen[firsts]] += np.add.reduceat(back[by_word], firsts)
            step /= n
            self.squares += step ** 2
            self.flat -= rate * step / np.sqrt(self.squares)
        return out


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True) + np.float32(1e-9)


def _batches(tokens: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    around = contexts(tokens, bounds)
    for at in range(0, len(tokens), _BATCH):
        yield around[:, at:at + _BATCH], tokens[at:at + _BATCH]


def train_network(docs: DataFrame, vocabulary: Vocabulary, start_documents: int = START_DOCUMENTS,
                  start_rounds: int = 4) -> Network:
    """Train the network on every text of ``docs`` (text).

    The start is trained on at most ``start_documents`` texts.  Then each task goes once over all
    of its own, and the weights are averaged by the number of words each task has seen.
    """
    words = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network()
        tokens = [words.value.tokens(texts) for batch in batches for _, texts in slices(batch)]
        for _ in range(start_rounds):
            for part in tokens:
                for around, own in _batches(*part):
                    network.run(around, own, learn=True)
        yield pa.RecordBatch.from_arrays([pa.array([network.flat.tobytes()]), pa.array([network.squares.tobytes()])],
                                         names=["flat", "squares"])

    first = (docs.select("text").limit(start_documents).coalesce(1)
             .mapInArrow(begin, "flat binary, squares binary").first())
    start = Network(np.frombuffer(first.flat, dtype=np.float32) if first else None)
    if first:
        start.squares = np.frombuffer(first.squares, dtype=np.float32)
    shared = docs.sparkSession.sparkContext.broadcast((start.flat, start.squares))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, squares = shared.value
        network, seen = Network(flat), 0
        network.squares = squares + 1e-3
        for batch in batches:
            for _, texts in slices(batch):
                for around, tokens in _batches(*words.value.tokens(texts)):
                    network.run(around, tokens, learn=True)
                    seen += len(tokens)
        if seen:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(network.flat.astype(float) * seen),
                 pa.array(np.full(len(flat), seen, dtype=np.int64))], names=["place", "value", "n"])

    found = (docs.select("text").mapInArrow(run, "place int, value double, n long").groupBy("place")
             .agg((F.sum("value") / F.sum("n")).alias("value")).toPandas())
    flat = start.flat.copy()
    flat[found["place"].to_numpy(dtype=np.int64)] = found["value"]
    return Network(flat)


def score_likelihood(docs: DataFrame, vocabulary: Vocabulary, network: Network, column: str = "text",
                     keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``log_likelihood`` (summed over all words) and its mean per word.

    A null text or one without words has no words, a sum of 0 and a null mean.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, network.flat))

    def compute(texts):
        vocabulary, flat = shared.value
        words = hash_words(texts, ALNUM)
        tokens, bounds = vocabulary.numbered(words), words.bounds
        network = Network(flat)
        scores = [network.run(a, t).astype(float) for a, t in _batches(tokens, bounds)]
        scores = np.concatenate([np.zeros(0), *scores]) + vocabulary.shares(texts, words, tokens)
        total = np.concatenate([[0.0], np.cumsum(scores)])[bounds]
        sums, n = np.diff(total), np.diff(bounds)
        return {"n_words": n, "log_likelihood": sums,
                "mean_log_likelihood": [s / k if k else None for s, k in zip(sums.tolist(), n.tolist())]}

    return add_columns(docs, "n_words long, log_likelihood double, mean_log_likelihood double",
                       compute, column, keep)
