"""Remove every stretch of text that occurred before, down to single bytes.

A stretch counts as repeated if it belongs to a string of ``length`` bytes that
also starts earlier in the corpus.  To find such strings without bringing all
texts together, each string is assigned to one short anchor inside it, chosen
by the string's content alone.  Equal strings therefore share their anchor.
The strings of one anchor lie in one cell of text; only different cells with
the same anchor need their suffixes sorted to see what they have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .contamination import merge_spans
from .setjoin import compare_parts, id_filter, passes, stored
from .text import prefix_hashes, slices, span_hashes

#: Bytes of an anchor.
ANCHOR = 24

#: Bytes of a long text that are searched at once, and bits that hold a place in them.
_PIECE = 1 << 18
_PLACE_BITS = 20


def suffix_array(text: bytes) -> list[int]:
    """Starts of all suffixes of ``text`` in order of the suffixes, by linear grouping.

    Suffixes are first grouped by their Lyndon prefix.  Groups are visited from the highest
    down.  Each suffix extends the prefix of the previous smaller one to its left, which moves up
    into a group of its own.  Then groups are filled in order: a suffix takes the next place in
    its group when the suffix behind its Lyndon prefix is emitted.
    """
    n = len(text)
    by_byte: dict[int, list[int]] = {}
    for i, byte in enumerate(text):
        by_byte.setdefault(byte, []).append(i)
    members = [by_byte[b] for b in sorted(by_byte)]
    lower, upper = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    length = [1] * len(members)
    group = [0] * n
    for g, suffixes in enumerate(members):
        for i in suffixes:
            group[i] = g
    top = len(members) - 1
    upper[top:] = [-1]
    visited = []
    smaller = [-2] * n  # previous smaller suffix; -2 until the suffix's group is visited
    while top >= 0:
        repeats: dict[int, int] = {}
        for i in members[top]:
            if group[i] == top:
                p = i - 1
                while p >= 0 and smaller[p] != -2:
                    p = smaller[p]
                smaller[i] = p
                if p >= 0:
                    repeats[p] = repeats.get(p, 0) + 1
        visited.append(top)
        moves: dict[tuple[int, int], list[int]] = {}
        for p, times in repeats.items():
            moves.setdefault((group[p], times), []).append(p)
        last: dict[int, int] = {}
        for old, times in sorted(moves):  # the more repeats follow a prefix, the higher it moves
            new, under = len(members), last.get(old, old)
            members.append(moves[old, times])
            length.append(length[old] + times * length[top])
            lower.append(under)
            upper.append(upper[under])
            lower[upper[under]] = new
            upper[under] = last[old] = new
            for p in moves[old, times]:
                group[p] = new
        top = lower[top]

    size = [0] * len(members)
    behind: list[list[int]] = [[] for _ in range(n + 1)]
    for i, g in enumerate(group):
        size[g] += 1
        behind[i + length[g]].append(i)
    place, at = [0] * len(members), 0
    for g in reversed(visited):
        place[g] = at
        at += size[g]
    out = [0] * n
    for rank in range(-1, n):
        for i in behind[out[rank] if rank >= 0 else n]:
            out[place[group[i]]] = i
            place[group[i]] += 1
    return out


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def find_cells(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    """Cells of the texts: stretches whose strings of ``length`` bytes share an anchor.

    Each string's anchor is the short piece in it with the least hash.  Returns arrays: the
    ``text`` of each cell, its ``start`` and ``end`` there, the hash of its ``anchor`` and of its
    whole content (``id``).
    """
    found: dict[str, list[np.ndarray]] = {k: [] for k in ("text", "start", "end", "anchor", "id")}
    long = len(texts) == 1 and len(texts[0]) > 2 * _PIECE
    pieces = ([(at, [texts[0][at:at + _PIECE + length - 1]]) for at in
               range(0, len(texts[0]) - length + 1, _PIECE)] if long else [(0, texts)])
    for shift, parts in pieces:
        data = np.frombuffer(b"".join(parts), dtype=np.uint8)
        if len(data) < length:
            continue
        sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        owner = np.repeat(np.arange(len(parts)), sizes)
        firsts = np.cumsum(sizes) - sizes
        prefix = prefix_hashes(data)
        at = np.arange(len(data) - ANCHOR + 1)
        hashes = span_hashes(prefix, at, at + ANCHOR)
        # The place in the low bits breaks ties in favour of the first and tells where it was.
        low = np.uint64((1 << _PLACE_BITS) - 1)
        chosen = _least(hashes & ~low | at.astype(np.uint64), length - ANCHOR + 1) & low
        starts = np.flatnonzero(owner[:len(chosen)] == owner[length - 1:])
        if not len(starts):
            continue
        chosen = chosen[starts].astype(np.int64)
        cut = np.flatnonzero(np.concatenate([[True], (np.diff(chosen) != 0) | (np.diff(starts) != 1)]))
        first = starts[cut]
        end = starts[np.append(cut[1:], len(starts)) - 1] + length
        text = owner[first]
        found["text"].append(text)
        found["start"].append(first - firsts[text] + shift)
        found["end"].append(end - firsts[text] + shift)
        found["anchor"].append((hashes[chosen[cut]] >> np.uint64(1)).view(np.int64))
        found["id"].append((span_hashes(prefix, first, end) >> np.uint64(1)).view(np.int64))
    return {k: np.concatenate([np.zeros(0, np.int64), *v]) for k, v in found.items()}


def repeats_between(cells: list[bytes], order: list[tuple], length: int) -> list[tuple[int, int, int]]:
    """Parts of each cell made of strings of ``length`` bytes that occur in an earlier cell.

    ``order`` has a tuple per cell that ends with the cell's start in its text; strings are
    compared by it and their place in the cell.  Returns (cell, first byte, end) triples.
    """
    if len(cells) < 2:
        return []
    joined = b"".join(cells)
    owner = [c for c, cell in enumerate(cells) for _ in cell]
    firsts, total = [], 0
    for cell in cells:
        firsts.append(total)
        total += len(cell)
    runs: list[list[tuple]] = []
    before = None
    for i in suffix_array(joined):
        c = owner[i]
        if i + length > firsts[c] + len(cells[c]):
            continue
        string = joined[i:i + length]
        where = (*order[c][:-1], order[c][-1] + i - firsts[c])
        if string != before:
            runs.append([])
            before = string
        runs[-1].append((where, c, i - firsts[c]))
    starts = sorted({(c, at) for run in runs if len(run) > 1
                     for first in [min(run)[0]] for where, c, at in run if where > first})
    out: list[tuple[int, int, int]] = []
    for c, at in starts:
        if out and out[-1][0] == c and at <= out[-1][2]:
            out[-1] = (c, out[-1][1], at + length)
        else:
            out.append((c, at, at + length))
    return out


def _found_cells(batches: Iterator[pa.RecordBatch], anchors: np.ndarray, length: int) -> Iterator[tuple]:
    """Cells whose anchor passes the filter, by slices: (batch, its first row, texts, cells)."""
    for batch in batches:
        for first, texts in slices(batch):
            found = find_cells(texts, length)
            keep = passes(anchors, found["anchor"])
            yield batch, first, texts, {k: v[keep] for k, v in found.items()}


def _none_before(seen: dict[int, tuple], found: dict[str, np.ndarray], keys: pa.Array, rows: pa.Array) -> np.ndarray:
    """Whether ``seen``, which learns the cells, holds no equal cell at an earlier place than each."""
    out = np.zeros(len(rows), dtype=bool)
    for i, (cell, *place) in enumerate(zip(found["id"].tolist(), keys.to_pylist(), rows.to_pylist(),
                                           found["start"].tolist())):
        before = seen.get(cell)
        if before is None or tuple(place) <= before:  # rows repeated in full share their places
            seen[cell] = tuple(place)
            out[i] = True
    return out


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Byte spans to remove, as rows (row, spans), for ``docs`` with row, key and text."""
    context = docs.sparkSession.sparkContext

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [find_cells(texts, length)["anchor"] for _, texts in slices(batch)]
            values, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *parts]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts.astype(np.int32))],
                                             names=["id", "n"])

    shared = docs.select("text").mapInArrow(anchors, "id long, n int").groupBy("id").agg(
        F.sum("n").alias("n")).where("n > 1")
    known = context.broadcast(id_filter(shared))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple] = {}
        for batch, first, _, found in _found_cells(batches, known.value, length):
            take = pa.array(found["text"] + first)
            keys, rows = batch.column("key").take(take), batch.column("row").take(take)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found["id"]), pa.array(found["anchor"]), keys, rows, pa.array(found["start"]),
                 pa.array(found["end"]), pa.array(_none_before(seen, found, keys, rows))],
                names=["id", "root", "key", "row", "start", "end", "fresh"])

    # A cell that repeats one of its own task is settled.  The others meet those of their anchor, once.
    placed = docs.mapInArrow(cells, "id long, root long, key long, row long, start long, end long, fresh boolean")
    placed = placed.withColumn("root", F.when(F.col("fresh"), F.col("root")).otherwise(F.xxhash64("row", "start")))
    same, anchor = Window.partitionBy("root", "id").orderBy("key", "row", "start"), Window.partitionBy("root")
    marked = placed.repartition("root").select(
        "root", "row", "start", "end", (~F.col("fresh") | (F.rank().over(same) > 1)).alias("again"),
        (F.min("id").over(anchor) < F.max("id").over(anchor)).alias("several"))
    marked = stored(marked.where("again or several"))
    again = marked.where("again").select("row", "start", "end")
    groups = marked.where("several and not again")
    wanted = context.broadcast(id_filter(groups.select(F.col("root").alias("id"))))

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple] = {}
        for batch, first, texts, found in _found_cells(batches, wanted.value, length):
            take = pa.array(found["text"] + first)
            keys, rows = batch.column("key").take(take), batch.column("row").take(take)
            fresh = np.flatnonzero(_none_before(seen, found, keys, rows))
            values = [texts[t][a:b] for t, a, b in zip(*(found[n][fresh].tolist() for n in ("text", "start", "end")))]
            chosen = pa.array(fresh)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found["id"][fresh]), pa.array(values, pa.binary()), pa.array(found["anchor"][fresh]),
                 keys.take(chosen), rows.take(chosen), pa.array(found["start"][fresh])],
                names=["id", "elements", "part", "key", "row", "start"])

    def compare(ids, elements, keys, rows, starts):
        found = repeats_between(elements, list(zip(keys, rows, starts)), length)
        return {"row": pa.array([rows[c] for c, _, _ in found], pa.int64()),
                "start": pa.array([starts[c] + a for c, a, _ in found], pa.int64()),
                "end": pa.array([starts[c] + b for c, _, b in found], pa.int64())}

    place = ["key", "row", "start"]
    sizes = groups.groupBy(F.col("root").alias("part")).agg(F.sum(F.col("end") - F.col("start")).alias("size"))
    partly = compare_parts(
        docs.mapInArrow(contents, "id long, elements binary, part long, key long, row long, start long"), sizes,
        "row long, start long, end long", compare, place, place)
    return again.union(partly).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 100, key: str = "doc_id", column: str = "text") -> DataFrame:
    """What is left of each text without strings of ``length`` bytes that also start earlier.

    Texts are compared as UTF-8 bytes, ordered by ``key`` (an integer) and place; overlapping
    repeats count, and strings are judged on the input.  Returns ``key``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed stretches) and ``kept`` (binary, as a cut may split a
    character).  A null text is empty.  Rows repeated in full are treated as one.
    """
    row = F.xxhash64(F.col(key), F.col(column))
    numbered = docs.select(F.col(key).alias("_id"), row.alias("row"), F.col(column).alias("text"),
                           F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("key"))
    spans = repeated_spans(numbered.select("row", "key", "text"), length)
    joined = numbered.select("_id", "row", "text").join(spans, "row", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch):
                out = []
                for text, found in zip(texts, batch.column("spans").slice(first, len(texts)).to_pylist()):
                    spans = merge_spans([(s["start"], s["end"]) for s in found or ()])
                    kept = b"".join(text[a:b] for a, b in zip([0, *(e for _, e in spans)],
                                                              [*(s for s, _ in spans), len(text)]))
                    out.append((len(text), len(text) - len(kept), len(spans), kept))
                counts = [pa.array([o[i] for o in out], pa.int64()) for i in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_id").slice(first, len(texts)), *counts, pa.array([o[3] for o in out], pa.binary())],
                    names=["_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema[key].dataType.simpleString()
    return joined.mapInArrow(cut, f"_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
                             ).withColumnRenamed("_id", key)
