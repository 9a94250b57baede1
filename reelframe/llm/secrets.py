"""Find secrets in texts: by known formats, and by how random a string looks.

Two character Markov models, one of random keys and one of ordinary
identifiers, give every long string a log-likelihood ratio.  A string that
the model of keys explains better is reported beside the known formats.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import add_columns

#: Kinds of spans in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     rb"""([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(rb"[0-9a-f]{32,}")
_LONG = re.compile(rb"[A-Za-z0-9+/_=-]{16,}")
_DIGIT = re.compile(rb"[0-9]")
_LETTER = re.compile(rb"[A-Za-z]")

#: Samples of each kind used to train the models at most.
MAX_SAMPLES = 20_000

#: About as many documents are searched for samples.
SAMPLE_DOCUMENTS = 20_000


class MarkovRatio(NamedTuple):
    """Log-likelihood ratio of every pair of neighbouring bytes, keys against identifiers."""

    pairs: np.ndarray
    threshold: float

    def score(self, value: bytes) -> float:
        """Mean log-likelihood ratio per character."""
        codes = np.frombuffer(b"\0" + value, dtype=np.uint8).astype(np.int64)
        return float(self.pairs[codes[:-1], codes[1:]].mean()) if value else 0.0


def _log_chances(samples: list[bytes]) -> np.ndarray:
    """Smoothed log chance of each byte after each byte; a zero byte stands for the start."""
    codes = np.frombuffer(b"\0" + b"\0".join(samples), dtype=np.uint8).astype(np.int64)
    pairs = np.bincount(codes[:-1] << 8 | codes[1:], minlength=1 << 16).reshape(256, 256) + 0.0
    pairs[:, 0] = 0
    single = pairs.sum(axis=0) + 0.1
    # Each row leans on the overall frequencies where it has seen little.
    pairs += 20 * single / single.sum()
    return np.log(pairs / pairs.sum(axis=1, keepdims=True))


def train_markov(samples: DataFrame, value: str = "value", secret: str = "secret",
                 max_samples: int = MAX_SAMPLES) -> MarkovRatio:
    """Train both models on labelled strings: ``secret`` is true for keys, false for identifiers.

    At most ``max_samples`` strings of each kind are used, chosen repeatably by hash.  The
    threshold leaves one identifier in a thousand of the sample above it, and is at least 0.
    Without samples of both kinds nothing counts as random.
    """
    kinds = []
    for kind in (True, False):
        rows = (samples.where(F.col(secret) == kind).select(F.col(value).alias("value")).distinct()
                .orderBy(F.xxhash64("value"), "value").limit(max_samples).collect())
        kinds.append([r.value.encode() for r in rows if r.value])
    if not all(kinds):
        return MarkovRatio(np.zeros((256, 256)), np.inf)
    ratio = MarkovRatio(_log_chances(kinds[0]) - _log_chances(kinds[1]), 0.0)
    ordinary = [ratio.score(v) for v in kinds[1]]
    return ratio._replace(threshold=max(0.0, float(np.quantile(ordinary, 0.999))))


def known_spans(text: bytes) -> list[tuple[int, int, int]]:
    """Spans of known formats as (start, kind, end), in bytes.

    assign: a name such as ``password`` or ``api_key``, ``=`` or ``:`` and a value of 8
    characters or more.  access: an ``AKIA`` key of 16 or more.  hex: 32 hex digits or more.
    """
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end() - m.start(1) >= 8]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def random_spans(text: bytes, known: list[tuple[int, int, int]],
                 ratio: MarkovRatio) -> list[tuple[int, int, int]]:
    """Other strings of 16 characters or more, with letters and digits, that look like keys."""
    found = []
    for m in _LONG.finditer(text):
        value = m.group()
        if (_DIGIT.search(value) and _LETTER.search(value)
                and not any(a < m.end() and m.start() < b for a, _, b in known)
                and ratio.score(value) > ratio.threshold):
            found.append((m.start(), 3, m.end()))
    return found


def code_points(text: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans of bytes as spans of characters."""
    if text.isascii():
        return spans
    return [(len(text[:a].decode()), kind, len(text[:b].decode())) for a, kind, b in spans]


def find_secrets(docs: DataFrame, ratio: MarkovRatio, column: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``secrets``: an array of (kind, start, end) sorted by start, then kind.

    Positions are characters, the end exclusive.  A null or empty text has no secrets.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratio)

    def compute(texts):
        out = []
        for text in texts:
            known = known_spans(text)
            spans = sorted(known + random_spans(text, known, shared.value))
            out.append([{"kind": KINDS[k], "start": a, "end": b}
                        for a, k, b in code_points(text, spans)])
        return {"secrets": out}

    return add_columns(docs, "secrets array<struct<kind: string, start: long, end: long>>",
                       compute, column, keep)


def labelled_strings(docs: DataFrame, key: str = "doc_id", column: str = "text",
                     sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Strings of about ``sample`` documents labelled by known formats: (value, secret).

    Values of known formats are keys.  Words of 8 or more letters, digits or ``_`` elsewhere in
    the text are identifiers; strings of 16 or more with a digit are left out, as they may be keys.
    """
    def compute(texts):
        values, flags = [], []
        for text in texts:
            known = known_spans(text)
            keys = {m.group(1) for m in _ASSIGN.finditer(text) if m.end() - m.start(1) >= 8}
            keys |= {text[a:b] for a, kind, b in known if kind}
            plain = {w for w in re.findall(rb"(?<![^\s])[A-Za-z0-9_]{8,}(?![^\s.,;:!?])", text)
                     if len(w) < 16 or not _DIGIT.search(w)} - keys
            values.append([v.decode() for v in [*keys, *plain]])
            flags.append([True] * len(keys) + [False] * len(plain))
        return {"value": values, "secret": flags}

    share = sample / max(1, docs.count())
    chosen = docs.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000)
    found = add_columns(chosen.select(column), "value array<string>, secret array<boolean>", compute,
                        column, keep=[])
    return found.select(F.inline(F.arrays_zip("value", "secret")))
