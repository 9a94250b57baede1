"""Remove lines that repeat an earlier line of the corpus, exactly or nearly.

A line's tokens are its distinct words.  The exact join of similar token sets
orders tokens by rarity and lists each line under as many of its rarest as any
similar line has to share one of.  The lists are sorted by token and place in
the corpus and cut into ranges, so a long list is dealt to many tasks.  There a
line meets the lines before it, and lengths, the places of the shared token and
a bitmap of the words tell which of them can be similar.

The closest of those is compared word by word.  That settles nearly every copy
without all pairs of its group.  Lines that it leaves open are then compared
with everything else they share a rare token with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .setjoin import id_filter, passes, set_ids, stored
from .text import NOT_SPACE, hash_words, mix, slices

#: Lines before it in a list that a line is compared with at first.
WINDOW = 1024

_BUCKETS = 1 << 20
_TOKEN_BITS = 44
_CLASS_BITS = 6


def line_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Distinct words of each line as (line, token) pairs in order, and each text's number of lines."""
    lines, counts = [], []
    for text in texts:
        parts = text.split(b"\n")
        lines += parts
        counts.append(len(parts))
    words = hash_words(lines, NOT_SPACE)
    owner = np.repeat(np.arange(len(lines)), np.diff(words.bounds))
    owner, token = _sorted(owner, words.hashes >> np.uint64(64 - _TOKEN_BITS))
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (token[1:] != token[:-1])
    return owner[new], token[new], counts


def _sorted(owner: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs sorted by owner, then value; values have :data:`_TOKEN_BITS` bits."""
    if len(owner) and int(owner.max()) >> (64 - _TOKEN_BITS):  # a text of more than a million lines
        order = np.lexsort((value, owner))
        return owner[order], value[order]
    both = np.sort(owner.astype(np.uint64) << np.uint64(_TOKEN_BITS) | value)
    return (both >> np.uint64(_TOKEN_BITS)).astype(np.int64), both & np.uint64((1 << _TOKEN_BITS) - 1)


def _grouped(owner: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines that have tokens, the number of tokens of each and the id of each set."""
    firsts = np.flatnonzero(np.diff(owner, prepend=-1))
    sizes = np.diff(firsts, append=len(owner))
    return owner[firsts], sizes, set_ids(tokens, sizes)


def token_classes(docs: DataFrame) -> np.ndarray:
    """How common the tokens of each hash bucket are over all documents, on a logarithmic scale."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, texts in slices(batch):
                np.add.at(total, (line_tokens(texts)[1] & np.uint64(_BUCKETS - 1)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])],
                                         names=["bucket", "n"])

    found = docs.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).toArrow()
    out = np.zeros(_BUCKETS, dtype=np.uint8)
    out[found["bucket"].to_numpy()] = np.minimum(np.log2(found["n"].to_numpy()) * 1.5, (1 << _CLASS_BITS) - 1)
    return out


def _bitmaps(tokens: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit words for each set: sets that differ in n tokens differ in n bits at most."""
    bit = np.uint64(1) << (tokens & np.uint64(63))
    high = (tokens >> np.uint64(6) & np.uint64(1)).astype(bool)
    return (np.bitwise_xor.reduceat(np.where(high, np.uint64(0), bit), firsts).view(np.int64),
            np.bitwise_xor.reduceat(np.where(high, bit, np.uint64(0)), firsts).view(np.int64))


def describe_lines(docs: DataFrame, percent: int) -> DataFrame:
    """One row per line that has words: where it is, its set's id, size and bitmap, and its rarest tokens.

    Within a task, only the first of equal sets lists tokens.
    """
    classes = docs.sparkSession.sparkContext.broadcast(token_classes(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple[int, int]] = {}
        for batch in batches:
            for first, texts in slices(batch):
                owner, tokens, counts = line_tokens(texts)
                if not len(owner):
                    continue
                line, sizes, ids = _grouped(owner, tokens)
                ends = np.cumsum(counts)
                text = np.searchsorted(ends, line, side="right")
                number = line - (ends - counts)[text]
                take = pa.array(first + text)
                keys = batch.column("key").take(take)
                fresh = np.zeros(len(ids), dtype=bool)
                for i, place in enumerate(zip(ids.tolist(), keys.to_pylist(), number.tolist())):
                    before = seen.get(place[0])
                    if before is None or place[1:] < before:
                        seen[place[0]] = place[1:]
                        fresh[i] = True
                starts = np.cumsum(sizes) - sizes
                low, high = _bitmaps(tokens, starts)
                common = classes.value[(tokens & np.uint64(_BUCKETS - 1)).astype(np.int64)].astype(np.uint64)
                ordered = _sorted(owner, common << np.uint64(_TOKEN_BITS - _CLASS_BITS)
                                  | tokens >> np.uint64(_CLASS_BITS))[1]
                listed = np.where(fresh, sizes - (sizes * percent + 99) // 100 + 1, 0)
                chosen = np.arange(len(tokens)) - np.repeat(starts, sizes) < np.repeat(listed, sizes)
                rare = (mix(ordered[chosen]) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(take), keys, pa.array(number.astype(np.int32)), pa.array(ids),
                     pa.array(sizes.astype(np.int32)), pa.array(low), pa.array(high),
                     pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(listed)]).astype(np.int32), rare)],
                    names=["row", "key", "line", "id", "size", "low", "high", "tokens"])

    return stored(docs.mapInArrow(run, "row long, key long, line int, id long, size int, low long, high long, "
                                       "tokens array<int>"))


def token_lists(lines: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """A row for each listed token of each line, ``at`` its place by rarity; only ``wanted`` tokens, if given."""
    known = None if wanted is None else lines.sparkSession.sparkContext.broadcast(wanted)
    names = ["key", "line", "id", "size", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            lengths = np.diff(tokens.offsets.to_numpy())
            values = tokens.flatten().to_numpy()
            owner = np.repeat(np.arange(len(lengths)), lengths)
            at = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            if known is not None:
                keep = passes(known.value, values.astype(np.int64))
                owner, at, values = owner[keep], at[keep], values[keep]
            take = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values), pa.array(at.astype(np.int32)), *(batch.column(n).take(take) for n in names)],
                names=["token", "at", *names])

    return lines.select(*names, "tokens").where(F.size("tokens") > 0).mapInArrow(
        run, "token int, at int, key long, line int, id long, size int, low long, high long")


def closest_before(rows: dict[str, np.ndarray], start: int, cut: bool, percent: int,
                   window: int = WINDOW) -> dict[str, np.ndarray]:
    """For rows from ``start`` on, the closest line before them in the same list that may be similar.

    ``rows`` are sorted by token and place; ``cut`` says that the first list began earlier.  Returns
    ``id``, ``other`` (the id itself if there is none), ``token`` and ``open``: whether there may be more.
    Rows with neither are left out.
    """
    token, ids, size, at = (rows[n] for n in ("token", "id", "size", "at"))
    n = len(token)
    begins = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
    begin = np.repeat(begins, np.diff(begins, append=n))
    place = np.arange(n)
    best, distance = ids.copy(), np.full(n, 1 << 40)
    more = (place - begin > window) | ((begin == 0) & cut)
    alive = place[start:]
    for step in range(1, window + 1):
        alive = alive[alive - step >= begin[alive]]
        if not len(alive):
            break
        x, y = alive, alive - step
        both = size[x] + size[y]
        needed = -(-percent * both // (100 + percent))
        fits = np.minimum(size[x] - at[x], size[y] - at[y]) >= needed
        x, y, spare = x[fits], y[fits], (both - 2 * needed)[fits]
        apart = (np.bitwise_count(rows["low"][x] ^ rows["low"][y]).astype(np.int64)
                 + np.bitwise_count(rows["high"][x] ^ rows["high"][y]))
        fits = (apart <= spare) & (ids[x] != ids[y])
        x, y, apart = x[fits], y[fits], apart[fits]
        more[x] |= (best[x] != ids[x]) & (best[x] != ids[y])
        nearer = apart < distance[x]
        best[x[nearer]], distance[x[nearer]] = ids[y[nearer]], apart[nearer]
    keep = np.flatnonzero((best != ids) | more)
    keep = keep[keep >= start]
    return {"id": ids[keep], "other": best[keep], "token": token[keep], "open": more[keep]}


def _candidates(lists: DataFrame, percent: int, window: int) -> DataFrame:
    """:func:`closest_before` over all lists, in tasks that each hold a range of tokens and places."""
    names = ["token", "at", "id", "size", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] | None = None
        cut = True  # the first list may have begun in the range before
        for batch in batches:
            new = {n: batch.column(n).to_numpy().astype(np.int64) for n in names}
            if not len(new["id"]):
                continue
            rows = new if held is None else {n: np.concatenate([held[n], new[n]]) for n in names}
            start = len(rows["id"]) - len(new["id"])
            found = closest_before(rows, start, cut, percent, window)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found["id"]), pa.array(found["other"]), pa.array(found["token"].astype(np.int32)),
                 pa.array(found["open"])], names=["id", "other", "token", "open"])
            last = np.searchsorted(rows["token"], rows["token"][-1])
            first = max(last, len(rows["id"]) - window)
            cut = first > last or (cut and last == 0)
            held = {n: rows[n][first:] for n in names}

    return (lists.repartitionByRange("token", "key", "line").sortWithinPartitions("token", "key", "line")
            .select(*names).mapInArrow(run, "id long, other long, token int, open boolean"))


def _similar(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of set ids whose Jaccard similarity is ``percent`` / 100 or more."""
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b"))
    wanted = docs.sparkSession.sparkContext.broadcast(id_filter(ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, texts in slices(batch):
                owner, tokens, _ = line_tokens(texts)
                _, sizes, ids = _grouped(owner, tokens)
                chosen = passes(wanted.value, ids)
                chosen[chosen] = [i not in seen and not seen.add(i) for i in ids[chosen].tolist()]
                offsets = np.concatenate([[0], np.cumsum(sizes[chosen])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[chosen]),
                     pa.ListArray.from_arrays(offsets, tokens[np.repeat(chosen, sizes)].view(np.int64))],
                    names=["id", "words"])

    sets = (docs.select("text").mapInArrow(run, "id long, words array<long>")
            .join(ids.distinct(), "id", "left_semi").dropDuplicates(["id"]))
    shared = F.size(F.array_intersect("words", "others"))
    return (pairs.join(sets.withColumnRenamed("id", "a"), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("words").alias("others")), "b")
            .where(shared * (100 + percent) >= (F.size("words") + F.size("others")) * percent).select("a", "b"))


def repeated_lines(docs: DataFrame, percent: int = 80, window: int = WINDOW) -> DataFrame:
    """Numbers of the lines to remove: rows (row, lines array<int>), for documents that have any.

    ``docs`` has ``row`` (identifies a row), ``key`` (long) and ``text``.  ``window`` is how many
    lines before it in a list a line is compared with at first; the result does not depend on it.
    """
    lines = describe_lines(docs, percent)
    first = stored(lines.groupBy("id").agg(F.min(F.struct("key", "line", "row")).alias("first"),
                                           F.count("*").alias("n")))

    def later(pairs: DataFrame) -> DataFrame:
        """Ids of sets that are similar to one that occurs first before them."""
        a = first.select(F.col("id").alias("a"), F.col("first").alias("first_a"))
        b = first.select(F.col("id").alias("b"), F.col("first").alias("first_b"))
        return stored(_similar(docs, pairs, percent).join(a, "a").join(b, "b").select(
            F.when(F.col("first_a") > F.col("first_b"), F.col("a")).otherwise(F.col("b")).alias("id")).distinct())

    found = stored(_candidates(token_lists(lines), percent, window))
    pairs = found.where("id != other").select(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b"))
    similar = later(stored(pairs.distinct()))

    left = stored(found.where("open").select("token", "id").distinct().join(similar, "id", "left_anti"))
    if not left.isEmpty():
        lists = token_lists(lines, id_filter(left.select(F.col("token").cast("long").alias("id"))))
        x = lists.join(left, ["token", "id"], "left_semi").alias("x")
        both = F.expr("x.size + y.size")
        needed = F.ceil(both * percent / (100 + percent))
        apart = F.expr("bit_count(x.low ^ y.low) + bit_count(x.high ^ y.high)")
        pairs = x.join(lists.alias("y"), F.expr("x.token = y.token and x.id != y.id "
                                                "and (y.key, y.line) <= (x.key, x.line)")
                       & (F.expr("least(x.size - x.at, y.size - y.at)") >= needed) & (apart <= both - 2 * needed))
        pairs = pairs.select(F.expr("greatest(x.id, y.id)").alias("a"), F.expr("least(x.id, y.id)").alias("b"))
        similar = similar.union(later(stored(pairs.distinct()))).distinct()

    judged = first.join(similar.withColumn("similar", F.lit(True)), "id", "left").where("n > 1 or similar")
    gone = lines.select("row", "key", "line", "id").join(judged, "id").where(
        F.col("similar").isNotNull() | (F.struct("key", "line", "row") != F.col("first")))
    return gone.groupBy("row").agg(F.collect_set("line").alias("lines"))


@F.pandas_udf(T.StringType())
def _without(texts: pd.Series, lines: pd.Series) -> pd.Series:
    """Texts without the lines of the given numbers."""
    def cut(text, numbers):
        if text is None or numbers is None:
            return text
        gone = set(numbers.tolist())
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([cut(*pair) for pair in zip(texts, lines)], dtype=object)


def remove_repeated_lines(docs: DataFrame, percent: int = 80, key: str = "doc_id",
                          column: str = "text") -> DataFrame:
    """``docs`` without the lines that repeat an earlier line; adds ``removed_lines`` (int).

    A line goes if a line before it, by ``key`` (an integer) and place in the text, has the same
    words or a Jaccard similarity of ``percent`` / 100 of the sets of words.  Words are what ASCII
    white space separates, A-Z lower-cased; their order does not count.  Blank lines stay, and so do
    rows repeated in full.  A null text stays null.
    """
    row = F.xxhash64(F.col(key), F.col(column))
    numbered = docs.select(row.alias("row"), F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("key"),
                           F.col(column).alias("text"))
    gone = repeated_lines(numbered, percent).select(F.col("row").alias("_row"), F.col("lines").alias("_lines"))
    changed = F.col("_lines").isNotNull()
    return (docs.withColumn("_row", row).join(gone, "_row", "left")
            .withColumn("_cut", _without(F.when(changed, F.col(column)), F.col("_lines")))
            .withColumn(column, F.when(changed, F.col("_cut")).otherwise(F.col(column)))
            .withColumn("removed_lines", F.when(changed, F.size("_lines")).otherwise(F.lit(0)))
            .select(*[c for c in docs.columns if c.lower() != "removed_lines"], "removed_lines"))
