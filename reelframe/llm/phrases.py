"""Find collocations: phrases whose words occur together far more often than apart.

Every phrase is the beginning of some suffix of the text, cut after a few words.  A tree of all
those suffixes would not fit into one task, so it is partitioned vertically: suffixes go to groups
by their first word, and where one word begins too many of them, by more words, until no group
exceeds its memory budget.  Each group builds its subtrees on its own, one word deeper at a time,
and reads the count of a phrase from the total of the leaves below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.vectors import shuffle_partitions
from .setjoin import stored
from .text import mix, prefix_hashes, slices, span_hashes

#: Bytes of text that are cut into suffixes at once; equal suffixes among them travel as one.
TEXT_BYTES = 3 << 20
#: Suffixes that a group may hold, and the number of groups at least and at most.
GROUP_SUFFIXES, LEAST_GROUPS, MOST_GROUPS = 1 << 21, 64, 1 << 14
#: Bits of the largest filter of frequent words; beyond it more rare words pass, which costs only time.
_FILTER_BITS = 27

_END = b"."
_FOLD = bytes(ord(_END) if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b
              for b in range(256))
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Tokens(NamedTuple):
    """The words of some texts in one language, with an end mark between pieces."""

    codes: np.ndarray
    words: pa.Array  # by code
    hashes: np.ndarray  # by code; they depend on language and word only
    end: int  # code of the end mark


def read_tokens(texts: list[bytes], language: str) -> Tokens:
    joined = b".".join(texts).translate(_FOLD).replace(_END, b" . ")
    found = pa.array([_END, *joined.split()], pa.binary()).dictionary_encode()
    words = found.dictionary
    offsets = np.frombuffer(words.buffers()[1], dtype=np.int32)[:len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2], dtype=np.uint8)[:offsets[-1]]
    salt = int.from_bytes(language.encode()[:8], "little")
    hashes = mix(span_hashes(prefix_hashes(data), offsets[:-1], offsets[1:]) + np.uint64(salt))
    return Tokens(found.indices.to_numpy()[1:], words, hashes, 0)


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Tokens]]:
    """The tokens of each language in a task's texts, some megabytes at a time."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        languages = batch.column("lang").to_pylist()
        for first, texts in slices(batch):
            for language, text in zip(languages[first:], texts):
                held.setdefault(language, []).append(text)
                sizes[language] = sizes.get(language, 0) + len(text)
                if sizes[language] >= TEXT_BYTES:
                    yield language, read_tokens(held.pop(language), language)
                    del sizes[language]
            if sum(sizes.values()) > 2 * TEXT_BYTES:  # many languages with little text each
                language = max(sizes, key=sizes.get)
                yield language, read_tokens(held.pop(language), language)
                del sizes[language]
    for language, texts in held.items():
        yield language, read_tokens(texts, language)


def _documents(docs: DataFrame, column: str, language: str) -> DataFrame:
    return docs.select(F.col(column).alias("text"), F.coalesce(F.col(language), F.lit("und")).alias("lang"))


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, ``hash`` and ``n`` of every word in ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, tokens in _by_language(batches):
            counts = np.bincount(tokens.codes, minlength=len(tokens.words))
            counts[tokens.end] = 0
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(some), pa.string()), tokens.words.take(pa.array(some)).cast(pa.string()),
                 pa.array(tokens.hashes[some].view(np.int64)), pa.array(counts[some])],
                names=["lang", "word", "hash", "n"])

    parts = docs.mapInArrow(count, "lang string, word string, hash long, n long")
    return parts.groupBy("lang", "word", "hash").agg(F.sum("n").alias("n"))


def word_filter(words: DataFrame) -> np.ndarray:
    """A bitmap that tells which word hashes may be among ``words``; its size follows their number."""
    bits = min(_FILTER_BITS, max(10, int(words.count() * 16).bit_length()))
    place = F.col("hash").bitwiseAND((1 << bits) - 1)
    rows = (words.groupBy(F.shiftright(place, 6).alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).toArrow())
    out = np.zeros(1 << (bits - 6), dtype=np.int64)
    out[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return np.unpackbits(out.view(np.uint8), bitorder="little").view(bool)


class Suffixes(NamedTuple):
    """Suffixes of two or more frequent words, each as the positions of its words."""

    starts: np.ndarray
    lengths: np.ndarray
    prefixes: list[np.ndarray]  # hashes of the first 1, 2, ... words


def read_suffixes(tokens: Tokens, frequent: np.ndarray, depth: int) -> Suffixes:
    """Suffixes end at the end of a piece, before a rare word, or after ``depth`` words.

    No phrase with a rare word can be frequent.
    """
    usable = frequent[(tokens.hashes & np.uint64(len(frequent) - 1)).astype(np.int64)]
    usable[tokens.end] = False
    good = usable[tokens.codes]
    n = len(good)
    stop = np.where(good, n, np.arange(n))
    length = np.minimum(np.minimum.accumulate(stop[::-1])[::-1] - np.arange(n), depth)
    starts = np.flatnonzero(length >= 2)
    length = length[starts]
    hashed = tokens.hashes[tokens.codes]
    prefixes = [hashed[starts]]
    for i in range(1, depth):
        longer = mix(prefixes[-1] * _STEP + hashed[np.minimum(starts + i, n - 1)])
        prefixes.append(np.where(length > i, longer, prefixes[-1]))
    return Suffixes(starts, length, prefixes)


def heavy_prefixes(docs: DataFrame, words: DataFrame, frequent, share: float, depth: int) -> np.ndarray:
    """Hashes of the prefixes that begin more than ``share`` of all suffixes, sorted.

    A task reports a prefix if it begins half that share of some text.  So none is missed, and at
    most about ``2 * depth / share`` are returned.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, tokens in _by_language(batches):
            found = read_suffixes(tokens, frequent.value, depth)
            least = max(2, share * len(tokens.codes) / 2)
            alive = np.ones(len(found.starts), dtype=bool)
            for i, prefix in enumerate(found.prefixes[:-1]):
                alive &= found.lengths > i
                hashes, at, counts = np.unique(prefix[alive], return_inverse=True, return_counts=True)
                heavy = counts >= least
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[heavy].view(np.int64)), pa.array(counts[heavy])], names=["hash", "n"])
                alive[alive] = heavy[at]

    total = words.agg(F.sum("n")).first()[0] or 0
    counted = docs.mapInArrow(report, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    found = counted.where(F.col("n") > share * total / 2).select("hash").toArrow()
    return np.sort(found["hash"].to_numpy().view(np.uint64))


def _is_in(hashes: np.ndarray, listed: np.ndarray) -> np.ndarray:
    if not len(listed):
        return np.zeros(len(hashes), dtype=bool)
    return listed[np.minimum(np.searchsorted(listed, hashes), len(listed) - 1)] == hashes


def _lists(values, sizes: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), values)


def _packed(row: pa.RecordBatch) -> bytes:
    """One row, compressed; sorted codes take a fraction of their size."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, row.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(row)
    return sink.getvalue().to_pybytes()


def group_suffixes(docs: DataFrame, frequent, heavy, groups: int, depth: int) -> DataFrame:
    """Suffixes of every stretch of text, a row (``lang``, ``part``, ``suffixes``) per group.

    ``suffixes`` packs lists: the group's ``words``, and for each suffix its length, how often it occurs,
    its route and, in the list of each level, the number of its word there.  A beginning of fewer words
    than the route says is heavy, so its suffixes lie in several groups.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, tokens in _by_language(batches):
            found = read_suffixes(tokens, frequent.value, depth)
            if not len(found.starts):
                continue
            _, first, counts = np.unique(found.prefixes[-1], return_index=True, return_counts=True)
            lengths = found.lengths[first]
            route, part = np.ones(len(first), dtype=np.int8), found.prefixes[0][first].copy()
            for i in range(1, depth):
                deeper = (route == i) & _is_in(part, heavy.value)
                part[deeper] = found.prefixes[i][first][deeper]  # of a shorter suffix: all of it, as before
                route[deeper] += 1
            part = (part >> np.uint64(20)).astype(np.int64) % groups
            order = np.lexsort((found.prefixes[1][first], found.prefixes[0][first], part))
            starts, part, lengths = found.starts[first][order], part[order], lengths[order]
            ids, rows = np.unique(part, return_counts=True)
            levels = [np.flatnonzero(lengths > i) for i in range(depth)]
            # Each group lists its words once: number the pairs of group and word.
            pair, local = np.unique(np.concatenate([part[at] << 32 | tokens.codes[starts[at] + i]
                                                    for i, at in enumerate(levels)]), return_inverse=True)
            edges = np.searchsorted(pair, ids << 32)
            sizes = np.diff(np.append(edges, len(pair)))
            small = np.uint16 if sizes.max() <= 1 << 16 else np.uint32
            columns = {"words": _lists(tokens.words.take(pa.array(pair & 0xFFFFFFFF)), sizes),
                       "length": _lists(pa.array(lengths.astype(np.int8)), rows),
                       "count": _lists(pa.array(counts[order].astype(np.int32)), rows),
                       "route": _lists(pa.array(route[order]), rows)}
            for i, (at, codes) in enumerate(zip(levels, np.split(local, np.cumsum([len(x) for x in levels])[:-1]))):
                home = np.searchsorted(ids, part[at])
                columns[f"level{i + 1}"] = _lists(pa.array((codes - edges[home]).astype(small)),
                                                  np.bincount(home, minlength=len(ids)))
            table = pa.RecordBatch.from_pydict(columns)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(ids), pa.string()), pa.array(ids),
                 pa.array([_packed(table.slice(i, 1)) for i in range(len(ids))], pa.binary())],
                names=["lang", "part", "suffixes"])

    return docs.mapInArrow(deal, "lang string, part long, suffixes binary")


def count_phrases(packed: list[bytes], least: int, depth: int) -> list[tuple[str, int, int]]:
    """(phrase, words, count) of a group's suffixes, from a subtree built one word deeper at a time.

    Only branches that reach ``least`` grow on.  A heavy beginning lies in several groups; it is
    returned with the part of its count that is here, however small.
    """
    stretches = [pa.ipc.open_stream(p).read_all() for p in packed]

    def column(name: str) -> list[pa.Array]:
        return [s[name].combine_chunks().flatten() for s in stretches]

    words = column("words")
    bases = np.cumsum([0, *map(len, words)])
    listed = pa.concat_arrays(words).dictionary_encode()
    number_of, names = listed.indices.to_numpy(), listed.dictionary
    lengths, routes, counts = (np.concatenate([x.to_numpy() for x in column(n)]) for n in ("length", "route", "count"))
    row, node, texts, out = np.arange(len(lengths)), np.zeros(len(lengths), dtype=np.int64), [""], []
    for level in range(1, depth + 1):
        codes = np.concatenate([number_of[x.to_numpy().astype(np.int64) + base]
                                for x, base in zip(column(f"level{level}"), bases)])
        place = np.cumsum(lengths >= level) - 1
        longer = lengths[row] >= level
        row, node = row[longer], node[longer]
        branches, first, at = np.unique(node << 32 | codes[place[row]], return_index=True, return_inverse=True)
        totals = np.bincount(at, weights=counts[row], minlength=len(branches)).astype(np.int64)
        grown = (totals >= least) | (routes[row[first]] > level)
        last = names.take(pa.array(branches[grown] & 0xFFFFFFFF)).cast(pa.string()).to_pylist()
        texts = [f"{texts[parent]} {word}" if level > 1 else word
                 for parent, word in zip((branches[grown] >> 32).tolist(), last)]
        if level > 1:
            out += zip(texts, [level] * len(texts), totals[grown].tolist())
        row, node = row[grown[at]], (np.cumsum(grown) - 1)[at][grown[at]]
    return out


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """Words and phrases of ``text`` that occur ``least`` times or more, and word totals, per ``lang``.

    The first table has ``lang``, ``phrase``, ``words`` (how many it has) and ``f`` (its occurrences,
    overlapping ones included); the second ``lang`` and ``n``.
    """
    spark = docs.sparkSession
    words = stored(count_words(docs))
    common = words.where(F.col("n") >= least)
    total = words.agg(F.sum("n")).first()[0] or 0
    groups = min(MOST_GROUPS, max(LEAST_GROUPS, total // GROUP_SUFFIXES))
    frequent = spark.sparkContext.broadcast(word_filter(common))
    heavy = spark.sparkContext.broadcast(heavy_prefixes(docs, words, frequent, 0.5 / groups, longest))
    dealt = group_suffixes(docs, frequent, heavy, groups, longest)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []

        def done() -> pa.RecordBatch:
            found = count_phrases(held, least, longest)
            phrases, sizes, counts = map(list, zip(*found)) if found else ([], [], [])
            return pa.RecordBatch.from_arrays(
                [pa.array([key[0]] * len(phrases), pa.string()), pa.array(phrases, pa.string()),
                 pa.array(sizes, pa.int32()), pa.array(counts, pa.int64())], names=["lang", "phrase", "words", "f"])

        for batch in batches:
            for language, part, packed in zip(*(batch.column(n).to_pylist() for n in ("lang", "part", "suffixes"))):
                if (language, part) != key:
                    if held:
                        yield done()
                    key, held = (language, part), []
                held.append(packed)
        if held:
            yield done()

    phrases = (dealt.repartition(max(groups, shuffle_partitions(spark)), "lang", "part")
               .sortWithinPartitions("lang", "part")
               .mapInArrow(build, "lang string, phrase string, words int, f long")
               .groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).where(F.col("f") >= least))
    found = common.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("words"), F.col("n").alias("f"))
    return stored(found.union(phrases)), words.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, column: str = "text",
                 language: str = "lang") -> DataFrame:
    """The ``top`` collocations of each language: phrases that occur more often than their parts suggest.

    Texts are lower-cased (A-Z), end a piece at ``. , ; : ! ?`` and line breaks, and split into words at
    spaces and tabs.  Candidates have 2 to ``longest`` words and occur ``a >= least`` times within pieces.
    Cut in two, with parts that occur ``l`` and ``r`` times among ``n`` words, a phrase scores
    ``floor(1000 * a * n / (l * r))``; its lowest cut counts, the earliest of equal ones.  A phrase that
    never occurs outside some longer candidate is left out.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``, ordered by
    score, then ``a``, then phrase.  A null language counts as ``und``; null texts are empty.
    """
    counts, totals = frequent_phrases(_documents(docs, column, language), least, longest)
    phrases = counts.where("words > 1")

    def part(name: str, count: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))

    # A phrase inside a longer one as frequent is also inside one that is a single word longer.
    shorter = F.array(F.expr("substr(phrase, 1, length(phrase) - length(substring_index(phrase, ' ', -1)) - 1)"),
                      F.expr("substr(phrase, length(substring_index(phrase, ' ', 1)) + 2)"))
    covered = phrases.where("words > 2").select("lang", F.explode(shorter).alias("phrase"), "f")
    kept = phrases.join(covered, ["lang", "phrase", "f"], "left_anti")

    cut = kept.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
    cut = cut.withColumn("head", F.expr("substring_index(phrase, ' ', cut)"))
    cut = cut.withColumn("tail", F.expr("substr(phrase, length(head) + 2)"))
    whole = cut.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"]).join(totals, "lang")
    score = F.expr("(cast(a as decimal(18, 0)) * cast(n as decimal(17, 0)) * 1000BD)"
                   " div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    least_cut = (whole.groupBy("lang", "phrase", "a", "n")
                 .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("c")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (least_cut.select("lang", "phrase", "a", "c.l", "c.r", "n", "c.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
