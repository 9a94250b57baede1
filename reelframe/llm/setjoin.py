"""Bring similar sets together, so that tasks can compare them exactly.

Sets are stored as sorted 64-bit element hashes.  Two sets of Jaccard
similarity t or more differ in few elements.  The hash space is cut into an
eighth more ranges than that, so in some ranges both hold exactly the same
elements.  The hash of a range's elements is a signature that other pairs
almost never share, however common their single elements are.  Each set needs
just so many of them that every similar pair has one in common.

Sets linked by signatures form candidate groups.  All similar pairs lie inside
a group, where :func:`compare_groups` hands them to an exact join.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .text import mix

#: Bytes of sets that one task compares at once; larger groups are split into pairs of blocks.
GROUP_BYTES = 48 << 20

_FILTER_BITS = 24

#: Rounds after which linking gives up; the number needed grows with the log of a chain's length.
_MAX_ROUNDS = 60


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that nothing behind it runs again."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like :func:`saved`, but as Parquet: smaller, and later reads take only what they need."""
    path = f"{checkpoint_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def size_classes(largest: int) -> np.ndarray:
    """Lower ends of the size ranges within which sets use the same hash ranges."""
    ends = [1]
    while ends[-1] <= largest:
        ends.append(ends[-1] * 2)
    return np.array(ends, dtype=np.int64)


def signatures(elements: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of sets that share one with every set of similarity ``percent`` / 100 or more.

    ``elements`` holds the sorted hashes of all sets, one after the other; none is empty.
    Returns (index of the set, signature) pairs, for each set one more than a similar set can
    differ in.
    """
    largest = sizes * 100 // percent  # of the sets similar to each
    ends = size_classes(int(largest.max()) if len(sizes) else 1)
    home = np.searchsorted(ends, sizes, side="right") - 1
    reach = np.searchsorted(ends, largest, side="right") - 1
    owners, found = [], []
    for step in range(int((reach - home).max()) + 1 if len(sizes) else 0):
        row = np.flatnonzero(home + step <= reach)
        level = home[row] + step
        top = ends[level + 1] - 1
        ranges = (100 - percent) * 2 * top // (100 + percent) * 9 // 8 + 4
        length = sizes[row]
        most = (100 - percent) * (length + np.minimum(top, largest[row])) // (100 + percent)  # differences
        owner = np.repeat(np.arange(len(row)), length)
        firsts = np.cumsum(sizes) - sizes
        first = np.arange(len(owner)) - np.repeat(np.cumsum(length) - length, length)
        values = elements[first + firsts[row][owner]]
        place = ((values >> np.uint64(32)) * ranges[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        cut = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (place[1:] != place[:-1])]))
        total = np.add.reduceat(mix(values), cut)
        salt = level[owner[cut]] << 32 | place[cut]
        signed = mix(total + mix(salt.astype(np.uint64)))
        # At most ``most`` of a set's filled ranges differ in a similar set.  In an order that depends on
        # the ranges' content alone, the first range that both share is thus among the first ``most + 1``
        # of either.  Ranges of many elements come first, as few other sets share those.
        held = np.diff(np.append(cut, len(values)))
        order = np.lexsort((signed, -held, owner[cut]))
        filled = np.bincount(owner[cut], minlength=len(row))
        rank = np.arange(len(cut)) - np.repeat(np.cumsum(filled) - filled, filled)
        chosen = order[rank <= most[owner[cut]]]
        owners.append(row[owner[cut[chosen]]])
        found.append(signed[chosen])
        # The few sets with no more filled ranges than differences may share none.  They need their first
        # elements as signatures too, as many as leave one in common.
        prefix = length - (length * percent + 99) // 100 + 1
        spare = (filled <= most)[owner] & (first < prefix[owner])
        owners.append(row[owner[spare]])
        found.append(mix(values[spare] + np.uint64(1)))
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(owners), np.concatenate(found)


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: links (a, b) to rows (id, root).

    Each round moves all links of an id to its smallest neighbour, first for larger and then
    for smaller neighbours, until only links to roots are left.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                               F.least("a", "b").alias("b")).distinct())
    state = None
    for _ in range(_MAX_ROUNDS):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        links = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .union(least.where("root < a").select("a", F.col("root").alias("b"))).distinct())
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        moved = links.join(least, "a")
        links = saved(moved.where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
                      .union(least.select("a", F.col("root").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = links.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct()
            return links.select(F.col("a").alias("id"), F.col("b").alias("root")).union(roots)
        state = now
    raise RuntimeError("links did not settle")


def candidate_groups(rows: DataFrame) -> DataFrame:
    """Rows (id, root) that put every similar pair of sets together.

    ``rows`` has the ``id`` of a set and one ``signature`` of it each; equal sets share an id.
    Sets without a candidate partner are left out.
    """
    shared = (rows.groupBy("signature").agg(F.min("id").alias("first"), F.max("id").alias("last"))
              .where("first < last").select("signature", "first"))
    links = rows.join(shared, "signature").where("id > first")
    return saved(components(links.select(F.col("id").alias("a"), F.col("first").alias("b"))))


def id_filter(groups: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that tells which ids may be in ``groups``; see :func:`passes`."""
    place = F.col("id").bitwiseAND((1 << _FILTER_BITS) - 1)
    bit = F.expr("shiftleft(1L, cast(id & 63 as int))")
    words = groups.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).collect()
    out = np.zeros(1 << (_FILTER_BITS - 6), dtype=np.int64)
    out[[r.word for r in words]] = [r.bits for r in words]
    return out.view(np.uint64)


def passes(bitmap: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """False for ids that are certainly not among those of the filter."""
    place = ids & ((1 << _FILTER_BITS) - 1)
    return (bitmap[place >> 6] >> (ids & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def set_ids(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 63-bit id for each set, the same for equal sets; no set may be empty."""
    if not len(sizes):
        return np.zeros(0, np.int64)
    firsts = np.cumsum(sizes) - sizes
    total = np.add.reduceat(mix(elements ^ np.uint64(0x5851F42D4C957F2D)), firsts)
    return (mix(total + sizes.astype(np.uint64)) >> np.uint64(1)).view(np.int64)


def compare_groups(sets: DataFrame, groups: DataFrame, schema: str,
                   compare: Callable[..., dict[str, np.ndarray]], extra: list[str] | None = None) -> DataFrame:
    """Run ``compare`` on the ids and elements (bytes) of each candidate group.

    ``sets`` has the ``id`` and ``elements`` of each set, maybe more than once.  Columns of
    ``groups`` named in ``extra`` are passed on as lists.

    A group of more than :data:`GROUP_BYTES` is cut into blocks and ``compare`` sees every two
    blocks together, so it may get the same pair more than once.
    """
    extra = extra or []
    placed = sets.join(groups, "id").select("id", "elements", F.col("root").alias("part"), *extra)
    sizes = placed.groupBy("part").agg(F.sum(F.octet_length("elements")).alias("size"))
    return compare_parts(placed, sizes, schema, compare, extra)


def compare_parts(placed: DataFrame, sizes: DataFrame, schema: str, compare: Callable[..., dict[str, np.ndarray]],
                  extra: list[str], order: list[str] | None = None) -> DataFrame:
    """:func:`compare_groups` for sets that come with their group, ``part``, whose ``size`` in bytes is known.

    Of rows with the same id in a group, the first by the columns ``order`` counts.
    """
    blocks = F.ceil(F.col("size") / (GROUP_BYTES // 2)).cast("int")
    large = saved(sizes.where(F.col("size") > GROUP_BYTES).select("part", blocks.alias("blocks")))
    if large.isEmpty():
        placed = placed.withColumn("cell", F.lit(0))
    else:
        own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
        cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                            lambda i: F.greatest(own, i) * F.col("blocks") + F.least(own, i))
        placed = placed.join(F.broadcast(large), "part", "left").select(
            "id", "elements", "part", *extra, F.explode(F.coalesce(cells, F.array(F.lit(0)))).alias("cell"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, elements, others = None, [], [], []

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                compare(np.array(ids, dtype=np.int64), elements, *map(list, zip(*others))))

        for batch in batches:
            columns = [batch.column(n).to_pylist() for n in ("part", "cell", "id", "elements", *extra)]
            for part, cell, number, value, *other in zip(*columns):
                if (part, cell) == key and number == ids[-1]:
                    continue
                if (part, cell) != key:
                    if ids:
                        yield done()
                    key, ids, elements, others = (part, cell), [], [], []
                ids.append(number)
                elements.append(value)
                if extra:
                    others.append(other)
        if ids:
            yield done()

    return (placed.repartition("part", "cell").sortWithinPartitions("part", "cell", "id", *(order or []))
            .mapInArrow(run, schema))
