"""Pack tokenised documents into training sequences of fixed length.

Documents longer than a sequence are first cut into full windows.  What is
left is packed by best-fit decreasing: pieces are placed from the longest to
the shortest, each into the open window with the least room that still holds
it.  A segment tree over the remaining capacities finds that window.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .text import slices

#: Tokens packed together inside a task: the bound of its memory.
BLOCK_TOKENS = 8_000_000

#: Words whose tokens a worker remembers at most.
CACHED_WORDS = 1_200_000

#: The steps of a tokenizer for which texts may be split into words before it sees them.
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: The same split for texts of white space, printable ASCII and Latin-1 letters.
_PLAIN_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+")
_NOT_PLAIN = re.compile(r"[^\t\n\r -~À-ÖØ-öø-ÿ]")


class Encoder:
    """Token ids of texts, as little-endian 32-bit integers, with a memory of words seen.

    If the tokenizer's file declares the word split that this class knows, each distinct word
    is tokenised once; other tokenizers and texts with rare characters or special tokens go through
    it whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_str(definition)
        stated = json.loads(definition)
        whole = [re.escape(t["content"]) for t in stated.get("added_tokens") or []]
        #: Tokens that the tokenizer finds before it splits a text, in any case.
        self.whole_tokens = re.compile("|".join(whole) or r"(?!)", re.IGNORECASE)
        steps = (stated.get("normalizer") or {}).get("normalizers", [])
        split = (stated.get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0]
        self.by_word = ([s["type"] for s in steps] == _NORMALIZERS
                        and split.get("pattern", {}).get("Regex") == _SPLIT)
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: level.pre_tokenize_str(chr(c))[0][0] for c in range(33, 256) if chr(c).strip()}
        self.known: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        if not self.by_word or _NOT_PLAIN.search(text) or self.whole_tokens.search(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        words = _PLAIN_SPLIT.findall(text.lower())
        try:
            return b"".join([self.known[w] for w in words])
        except KeyError:
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            model, letters, known = self.tokenizer.model, self.letters, self.known
            for word in words:
                if word not in known:
                    spelled = word if word.isascii() else word.translate(letters)
                    known[word] = array("I", [t.id for t in model.tokenize(spelled)]).tobytes()
            return b"".join([known[w] for w in words])


class Windows:
    """Open windows by their room left, held in a segment tree over 1 to ``size`` tokens."""

    def __init__(self, size: int):
        self.width = 1 << size.bit_length()
        self.open: list[list[int]] = [[] for _ in range(self.width)]
        self.count = [0] * (2 * self.width)  # windows below each node

    def _change(self, room: int, by: int) -> None:
        node = room + self.width
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, window: int, room: int) -> None:
        if room:
            self.open[room].append(window)
            self._change(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the window with the least room for ``length`` tokens; (window, room) or None."""
        node = length + self.width
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.width:
                node *= 2
                if not self.count[node]:
                    node += 1
        room = node - self.width
        self._change(room, -1)
        return self.open[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The window and the place in it of each piece; lengths are 1 to ``size``."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    windows, made = Windows(size), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = windows.take_tightest(length)
        if found is None:
            found = made, size
            made += 1
        window[i], offset[i] = found[0], size - found[1]
        windows.add(found[0], found[1] - length)
    return window, offset


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_token: int = 1,
                   key: str = "doc_id", column: str = "text") -> DataFrame:
    """Pieces of all documents and their places in sequences of at most ``size`` tokens.

    ``tokenizer`` is the JSON file of a tokenizer that the driver can read.  Each document's
    tokens are followed by ``end_token``; a null or empty text has that token only.

    Returns per piece ``key``, ``start`` (tokens of the document before it), ``length``,
    ``tokens`` (array), ``doc_tokens``, ``sequence_id`` and ``offset`` (its place there,
    without gaps).  Sequences are made inside each task, from :data:`BLOCK_TOKENS` tokens at a
    time, so no text or token is shuffled; their ids are unique but not dense.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    key_type = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        encode = Encoder(definition.value)
        end = array("I", [end_token]).tobytes()
        sequence = TaskContext.get().partitionId() << 40
        keys, tokens, held = [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            total = np.array([len(t) // 4 for t in tokens], dtype=np.int64)
            pieces = -(-total // size)
            doc = np.repeat(np.arange(len(tokens)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
            length = np.minimum(size, total[doc] - start)
            window, offset = best_fit_decreasing(length, size)
            ids = np.frombuffer(b"".join(tokens), dtype=np.uint32).astype(np.int32)
            for at in range(0, len(doc), 2000):
                part = slice(at, at + 2000)
                first = int(total[:doc[at]].sum() + start[at])
                bounds = np.concatenate([[0], np.cumsum(length[part])]).astype(np.int32)
                values = pa.ListArray.from_arrays(bounds, ids[first:first + int(bounds[-1])])
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays(keys).take(pa.array(doc[part])), pa.array(start[part]),
                     pa.array(length[part]), values, pa.array(total[doc[part]]),
                     pa.array(window[part] + sequence), pa.array(offset[part])],
                    names=["key", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"])
            sequence += int(window.max()) + 1

        for batch in batches:
            for first, texts in slices(batch, column):
                keys.append(batch.column(key).slice(first, len(texts)))
                tokens += [encode(t.decode()) + end for t in texts]
                held += sum(map(len, tokens[-len(texts):])) // 4
                if held >= BLOCK_TOKENS:
                    yield from packed()
                    keys, tokens, held = [], [], 0
        if tokens:
            yield from packed()

    pieces = docs.select(*dict.fromkeys([key, column])).mapInArrow(
        run, f"key {key_type}, start long, length long, tokens array<int>, doc_tokens long, "
             "sequence_id long, offset long")
    return pieces.withColumnRenamed("key", key)
