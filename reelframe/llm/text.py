"""Text helpers shared by the operators of this package.

Documents reach Python as Arrow batches.  The helpers here hash all words of a
slice of documents at once with NumPy, so no Python code runs per word.
Slices are bounded by bytes, not rows: memory follows the longest single text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Bytes of text handled at once inside a task.
SLICE_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def learning_rows(key: str = "doc_id"):
    """True for rows that models may learn from; a fixed quarter by key is held out."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 != 2


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random-looking 64-bit value for every byte.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES * 2), base, dtype=np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash; see :func:`span_hashes`."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end) that depend on their bytes only."""
    return mix((prefix[ends] - prefix[starts]) * powers(_INVERSE, len(prefix))[starts])


def fold_table(word_bytes) -> bytes:
    """Translation table: word bytes with A-Z lower-cased, all others to zero.

    A zero byte that belongs to words becomes 255, which UTF-8 never uses.
    """
    table = bytearray(256)
    for b in range(256):
        low = b + 32 if 65 <= b <= 90 else b
        table[b] = (low or 255) if word_bytes(low) else 0
    return bytes(table)


#: ASCII letters and digits and every non-ASCII character belong to words.
ALNUM = fold_table(lambda b: 48 <= b <= 57 or 97 <= b <= 122 or b >= 128)
#: Everything but ASCII white space (space, \t to \r) belongs to words.
NOT_SPACE = fold_table(lambda b: b not in (9, 10, 11, 12, 13, 32))


class Words(NamedTuple):
    """All words of some texts; those of text ``i`` are ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray  # byte positions in the texts joined by one byte
    ends: np.ndarray
    firsts: np.ndarray  # where each text starts there
    prefix: np.ndarray  # running hash of the joined, folded texts for span_hashes()


def hash_words(texts: list[bytes], fold: bytes) -> Words:
    """Find and hash the words of ``texts``, folded by a table of :func:`fold_table`."""
    # A space parts texts, as no table counts it among word bytes.
    data = np.frombuffer(b" ".join(texts).translate(fold) + b"\0", dtype=np.uint8)
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[1:] = data != 0
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    firsts = np.concatenate([[0], np.cumsum(lengths + 1)])
    prefix = prefix_hashes(data)
    return Words(span_hashes(prefix, starts, ends), np.searchsorted(starts, firsts),
                 starts, ends, firsts, prefix)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words; one hash of the whole if there are fewer."""
    size = min(size, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        total = (total + words[i:len(words) - size + 1 + i]) * np.uint64(_BASE)
    return mix(total + np.uint64(size))


def slices(batch: pa.RecordBatch, column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Row ranges of a batch as (first row, texts in UTF-8), up to ``limit`` bytes each.

    A null text counts as empty; a longer single text forms a slice of its own.
    """
    column = batch.column(column)
    if not pa.types.is_binary(column.type):
        column = column.cast(pa.binary() if column.type == pa.string() else pa.large_binary())
    texts: list[bytes] = []
    size = first = 0
    for i, value in enumerate(column):
        value = value.as_py() or b""
        if texts and size + len(value) > limit:
            yield first, texts
            texts, size, first = [], 0, i
        texts.append(value)
        size += len(value)
    if texts:
        yield first, texts


def add_columns(docs: DataFrame, fields: str,
                compute: Callable[[list[bytes]], dict[str, list]],
                column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with columns that ``compute`` derives from slices of their texts.

    ``fields`` is the DDL of the new columns and ``compute`` returns a list per column.
    ``keep`` names the columns of ``docs`` to return (all by default); a new column takes
    the place of an old one of the same name.
    """
    new = T.StructType.fromDDL(fields)
    names = {f.name.lower() for f in new}
    kept = [f for f in docs.schema if f.name.lower() not in names
            and (keep is None or f.name in keep)]
    passed = [f.name for f in kept]
    types = [(f.name, to_arrow_type(f.dataType)) for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch, column):
                part = batch.slice(first, len(texts))
                found = compute(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(n) for n in passed]
                    + [pa.array(found[n], type=t) for n, t in types],
                    names=passed + [n for n, _ in types])

    needed = docs.select(*dict.fromkeys([*passed, column]))
    return needed.mapInArrow(run, T.StructType(kept + list(new)))
