"""Link documents that share most of their word n-grams.

Within a group of candidate sets, the number of elements that a set shares
with every other one is its answer.  Index lists hold, for each element, the
sets that have it, ordered by size: the parts of a list whose sets are too
small or too large are skipped as blocks.  The answer of a set is derived from
that of the set before it, by the lists of the elements in which the two
differ; similar sets differ in few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .setjoin import (candidate_groups, compare_groups, components, id_filter, passes, saved, set_ids,
                      signatures, stored)
from .text import NOT_SPACE, add_columns, hash_words, shingle_hashes, slices


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first of the sets it is linked to, directly or over others.

    Sets are linked if 100 * intersection >= ``percent`` * union.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    by_size = np.argsort(sizes, kind="stable")
    ordered = sizes[by_size]
    flat = np.concatenate([sets[i] for i in by_size])
    _, codes = np.unique(flat, return_inverse=True)
    ends = np.cumsum(ordered)
    own = [codes[e - s:e] for s, e in zip(ordered, ends)]
    # Index lists: positions (in order of size) of the sets that hold each element.
    listed = np.repeat(np.arange(n), ordered)[np.argsort(codes, kind="stable")]
    first = np.concatenate([[0], np.cumsum(np.bincount(codes))])

    label = np.arange(n)
    shared = np.zeros(n, dtype=np.int64)
    low = high = 0  # the block of sets for which ``shared`` holds
    before = own[0][:0]
    # Sets with the same smallest elements tend to be similar, so they follow each other.
    for x in np.lexsort((np.arange(n), [o[-1] if len(o) else 0 for o in own], [o[0] if len(o) else 0 for o in own])):
        start = np.searchsorted(ordered, -(-ordered[x] * percent // 100))
        stop = np.searchsorted(ordered, ordered[x] * 100 // percent, side="right")
        added = np.setdiff1d(own[x], before, assume_unique=True)
        if start < low or stop > high or 2 * len(added) > len(own[x]):
            shared[:] = 0
            low, high, added, gone = start, stop, own[x], before[:0]
        else:
            gone = np.setdiff1d(before, own[x], assume_unique=True)
        for elements, by in ((added, 1), (gone, -1)):
            for element in elements.tolist():
                sets_with = listed[first[element]:first[element + 1]]
                if len(sets_with) > 64:
                    sets_with = sets_with[np.searchsorted(sets_with, low):np.searchsorted(sets_with, high)]
                shared[sets_with] += by
        before = own[x]
        block = slice(start, stop)
        similar = shared[block] * (100 + percent) >= percent * (ordered[block] + ordered[x])
        labels = np.unique(label[block][similar])
        if len(labels) > 1:
            label[np.isin(label, labels)] = labels[0]
    # Name each component by its first set in the order given.
    least = np.full(n, n)
    np.minimum.at(least, label, by_size)
    out = np.empty(n, dtype=np.int64)
    out[by_size] = least[label]
    return out


def _shingles(texts: list[bytes], size: int) -> list[np.ndarray]:
    words = hash_words(texts, NOT_SPACE)
    return [np.unique(shingle_hashes(words.hashes[a:b], size))
            for a, b in zip(words.bounds[:-1], words.bounds[1:])]


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id",
                    column: str = "text") -> DataFrame:
    """Connected groups of documents whose n-gram sets have a Jaccard similarity of ``percent`` / 100.

    Words are what ASCII white space separates, A-Z lower-cased; a text with fewer than ``size``
    words is one n-gram.

    Returns one row per document: ``key``, ``n_shingles`` and ``component_id``, the smallest key
    reachable by links.  Keys are integers.  A null or blank text has no n-grams and is linked
    with nothing.  Documents with equal sets are compared with others once.
    """
    def describe(texts):
        sets = _shingles(texts, size)
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        filled = np.flatnonzero(sizes)
        elements = np.concatenate([np.zeros(0, np.uint64), *sets])
        owner, found = signatures(elements, sizes[filled], percent)
        found = found.view(np.int64)[np.argsort(owner, kind="stable")]
        ends = np.cumsum(np.bincount(owner, minlength=len(filled)))
        ids: list = [None] * len(texts)
        signed: list = [None] * len(texts)
        for i, number, at, end in zip(filled.tolist(), set_ids(elements, sizes[filled]).tolist(),
                                      [0, *ends.tolist()], ends.tolist()):
            ids[i], signed[i] = number, found[at:end]
        return {"n_shingles": sizes, "id": ids, "signatures": signed}

    signed = saved(add_columns(docs.select(F.col(key).cast("long").alias("key"), F.col(column).alias("text")),
                               "n_shingles long, id long, signatures array<long>", describe, keep=["key"]))
    groups = candidate_groups(signed.select("id", F.explode("signatures").alias("signature")))
    wanted = docs.sparkSession.sparkContext.broadcast(id_filter(groups))

    def elements_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, texts in slices(batch):
                sets = [s for s in _shingles(texts, size) if len(s)]
                ids = set_ids(np.concatenate([np.zeros(0, np.uint64), *sets]),
                              np.array([len(s) for s in sets], dtype=np.int64))
                rows = [i for i in np.flatnonzero(passes(wanted.value, ids)).tolist()
                        if int(ids[i]) not in seen]
                seen.update(ids[rows].tolist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[rows]), pa.array([sets[i].tobytes() for i in rows], pa.binary())],
                    names=["id", "elements"])

    def compare(ids, elements):
        sets = [np.frombuffer(e, dtype=np.uint64) for e in elements]
        return {"a": ids, "b": ids[link_sets(sets, percent)]}

    sets = docs.select(F.col(column).alias("text")).mapInArrow(elements_of, "id long, elements binary")
    roots = components(compare_groups(sets, groups, "a long, b long", compare))
    members = signed.select("key", "n_shingles", "id").join(roots, "id", "left").select(
        "key", "n_shingles", F.coalesce("root", "id").alias("root"))
    least = members.groupBy("root").agg(F.min("key").alias("component_id"))
    return members.join(least, "root", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, that of the smallest ``doc_id``, of each group of near duplicates.

    Rows without a ``doc_id`` stay, and rows that share one stay or go together.
    """
    # Spark knows the size of a stored table, and moves no texts if it is small.
    repeats = stored(near_duplicates(docs, size, percent).where("doc_id > component_id").select("doc_id"))
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)
