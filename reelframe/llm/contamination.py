"""Find and remove benchmark passages in training documents.

The benchmark's items are held in a suffix automaton over words: an automaton
of all word sequences that occur in any item.  Documents stream through it,
which gives at every word the longest item passage that ends there.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import ALNUM, add_columns, hash_words, shingle_hashes

#: Item text held by one automaton, in bytes; a larger benchmark is split into several.
BLOCK_BYTES = 2 << 20
_FILTER_BITS = 20
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class SuffixAutomaton:
    """All word sequences of a set of items, and which windows belong to which items.

    A window is ``window`` consecutive words of an item, or the whole of a shorter one.
    """

    def __init__(self, items: list[tuple[str | None, list[int]]], window: int):
        self.length, self.link, self.next = [0], [-1], [{}]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.windows: dict[int, set[tuple[int, str | None]]] = defaultdict(set)
        for name, words in items:
            size = min(window, len(words))
            for end, (state, _) in enumerate(self.walk(words)):
                if end + 1 >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    self.windows[state].add((size, name))
        self.shortest = min((min(window, len(w)) for _, w in items), default=0)

    def _add(self, length: int, link: int, following: dict) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The state reached from ``state`` by ``word``, made to end right there."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def walk(self, words: list[int]):
        """At each word, the state and length of the longest item passage ending there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield state, length

    def search(self, words: list[int]):
        """Item windows that occur in ``words``, as (end, size, item)."""
        for end, (state, length) in enumerate(self.walk(words), 1):
            while length >= self.shortest and state > 0:
                for size, name in self.windows.get(state, ()):
                    if size <= length:
                        yield end, size, name
                state = self.link[state]


def _matcher(items: list[tuple[str | None, bytes]], window: int):
    """A function from texts to the leaked word spans and items of each."""
    sequences = []
    for name, text in items:
        words = hash_words([text], ALNUM).hashes
        if len(words):
            sequences.append((name, words))
    automaton = SuffixAutomaton([(n, w.tolist()) for n, w in sequences], window)
    # Word pairs that no item has end a match; most words are ruled out by them.
    step = min(2, automaton.shortest) or 1
    mask = np.uint64((1 << _FILTER_BITS) - 1)
    known = np.zeros(1 << _FILTER_BITS, dtype=bool)
    for _, words in sequences:
        known[shingle_hashes(words, step) & mask] = True

    def match(texts: list[bytes]) -> dict[str, list]:
        words = hash_words(texts, ALNUM)
        n = len(texts)
        leaks: list[list] = [[] for _ in range(n)]
        names: list[set] = [set() for _ in range(n)]
        if sequences and len(words.hashes) >= step:
            hit = np.zeros(len(words.hashes) + 3 - step, dtype=np.int8)
            hit[1:-1] = known[shingle_hashes(words.hashes, step) & mask]
            edges = np.flatnonzero(np.diff(hit))
            firsts, ends = edges[::2], edges[1::2] + step - 1
            long = ends - firsts >= automaton.shortest
            for first, end in zip(firsts[long].tolist(), ends[long].tolist()):
                row = int(np.searchsorted(words.bounds, first, side="right")) - 1
                while first < end:  # a run may reach over several texts
                    stop = min(end, int(words.bounds[row + 1]))
                    base = first - int(words.bounds[row])
                    for at, size, name in automaton.search(words.hashes[first:stop].tolist()):
                        leaks[row].append((base + at - size, base + at))
                        names[row].add(name)
                    first, row = stop, row + 1
        return {"n_words": np.diff(words.bounds), "leaks": leaks, "leaked_items": names}

    return match


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted, disjoint spans that cover the same positions."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((first, end))
    return out


def item_blocks(items: DataFrame, item_id: str, text: str) -> list[list[tuple[str | None, bytes]]]:
    """The items in blocks of about :data:`BLOCK_BYTES`, each small enough to broadcast."""
    table = items.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text"))
    size = table.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // BLOCK_BYTES) or 1
    block = F.pmod(F.xxhash64("id", "text"), F.lit(count))
    return [[(r.id, (r.text or "").encode()) for r in table.where(block == i).collect()]
            for i in range(count)]


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10, column: str = "text",
               item_id: str = "item_id", item_text: str = "text",
               keep: list[str] | None = None) -> DataFrame:
    """Word spans of ``docs`` that occur in benchmark ``items``.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased.  A
    passage counts from ``window`` words on; of a shorter item, the whole has to occur.

    Adds ``n_words``, ``leaks`` (sorted, disjoint word spans [start, stop)) and
    ``leaked_items`` (sorted ids of the items found; an item without an id marks words but is
    not listed).  A null or empty text has no words.  With no items nothing is found.
    """
    fields = "n_words long, leaks array<struct<start: long, stop: long>>, leaked_items array<string>"
    found = None
    for number, block in enumerate(item_blocks(items, item_id, item_text)):
        shared = docs.sparkSession.sparkContext.broadcast(block)
        matchers: list = []

        def compute(texts, shared=shared, matchers=matchers):
            if not matchers:
                matchers.append(_matcher(shared.value, window))
            out = matchers[0](texts)
            out["leaks"] = [[{"start": a, "stop": b} for a, b in merge_spans(x)] if x else []
                            for x in out["leaks"]]
            out["leaked_items"] = [sorted(x - {None}) for x in out["leaked_items"]]
            return out

        if number == 0:
            found = add_columns(docs, fields, compute, column,
                                None if keep is None else [*keep, column])
            continue
        renamed = fields.replace("n_words", "_n").replace("leaks", "_leaks").replace("leaked_items", "_items")

        def again(texts, compute=compute):
            out = compute(texts)
            return {"_n": out["n_words"], "_leaks": out["leaks"], "_items": out["leaked_items"]}

        found = (add_columns(found, renamed, again, column)
                 .withColumn("leaks", _merged(F.concat("leaks", "_leaks")))
                 .withColumn("leaked_items", F.array_sort(F.array_union("leaked_items", "_items")))
                 .drop("_n", "_leaks", "_items"))
    return found if keep is None or column in keep else found.drop(column)


def _merged(spans):
    """:func:`merge_spans` as a column expression."""
    span = "array<struct<start: long, stop: long>>"

    def add(done, x):
        last = F.element_at(done, -1)
        return F.when((F.size(done) > 0) & (x["start"] <= F.try_element_at(done, F.lit(-1))["stop"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1),
                               F.array(F.struct(last["start"].alias("start"),
                                                F.greatest(last["stop"], x["stop"]).alias("stop"))))
                      ).otherwise(F.concat(done, F.array(x)))

    return F.aggregate(F.array_sort(spans), F.array().cast(span), add)


def leaked_words(leaks="leaks"):
    """Number of words inside the spans of a ``leaks`` column."""
    return F.aggregate(leaks, F.lit(0).cast("long"), lambda n, x: n + x["stop"] - x["start"])


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = 10,
                 max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages, in the same columns.

    Every passage found by :func:`find_leaks` is cut from ``text`` and ``n_chars`` follows it.
    A document is dropped when passages make up more than ``max_coverage`` of its words.
    Documents without a passage are returned as they are.
    """
    found = find_leaks(docs, items, window).where(
        leaked_words() <= max_coverage * F.col("n_words"))

    @F.udf("string")
    def cut(text, leaks):
        if not leaks:
            return text
        data = text.encode()
        words = [m.span() for m in _WORD.finditer(data)]
        for span in reversed(leaks):
            data = data[:words[span.start][0]] + data[words[span.stop - 1][1]:]
        return data.decode()

    out = found.withColumn(
        "text", F.when(F.size("leaks") > 0, cut("text", "leaks")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        changed = F.when(F.size("leaks") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
        out = out.withColumn("n_chars", changed.otherwise(F.col("n_chars")))
    return out.select(*docs.columns)
