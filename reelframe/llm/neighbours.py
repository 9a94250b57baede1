"""Approximate nearest neighbours by largest inner product.

A tree of k-means clusters is fitted on a bounded sample and every row is put into its leaf.
A query walks the tree best bin first: a priority queue holds the branches not taken yet, and
the most promising one is opened next.  How many leaves a query has to visit is measured, not
guessed: sample queries are answered exactly, and visits are widened until the leaves seen hold
the wanted share of their true neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.vectors import compare_cells, finite, longest, matrix, once, shuffle_partitions
from .setjoin import stored

#: Rows that the tree is fitted on, at most; all rows are put into the tree.
SAMPLE_ROWS = 16_384
#: Queries that are answered exactly to measure recall.
TRIAL_QUERIES = 256
#: Rows that one task compares with queries at a time.
CELL_ROWS = 1_024
#: Sampled rows in a leaf, and branches of a node.
LEAF_SAMPLE, BRANCHES = 96, 8

#: Products are summed in another order to rank than to score; no rounding error is as large.
_ROUNDING = 1e-9


class Tree(NamedTuple):
    """Cluster nodes; the root is node 0 and a node without ``children`` is a leaf."""

    centres: np.ndarray
    spreads: np.ndarray  # how far a node's rows lie from its centre along one direction
    children: dict[int, np.ndarray]


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)


def _clusters(rows: np.ndarray, k: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    centres = rows[rng.choice(len(rows), k, replace=False)]
    for _ in range(8):
        member = (_nearest(rows, centres)[:, None] == np.arange(k)).astype(np.float64)
        sizes = member.sum(axis=0)[:, None]
        centres = np.where(sizes > 0, member.T @ rows / np.maximum(sizes, 1), centres)
    return centres, _nearest(rows, centres)


def fit_tree(sample: np.ndarray, seed: int = 42) -> Tree:
    """Split the sample into clusters, and those again, down to :data:`LEAF_SAMPLE` rows."""
    rng = np.random.default_rng(seed)
    centres, spreads, children = [sample.mean(axis=0)], [0.0], {}
    open_nodes = [(0, sample)]
    while open_nodes:
        node, rows = open_nodes.pop()
        spreads[node] = float(np.sqrt(((rows - centres[node]) ** 2).mean()))
        if len(rows) <= LEAF_SAMPLE:
            continue
        found, member = _clusters(rows, min(BRANCHES, -(-len(rows) // LEAF_SAMPLE)), rng)
        filled = np.unique(member)
        if len(filled) < 2:  # rows that are all alike
            continue
        children[node] = np.arange(len(centres), len(centres) + len(filled))
        for child, cluster in zip(children[node].tolist(), filled.tolist()):
            centres.append(found[cluster])
            spreads.append(0.0)
            open_nodes.append((child, rows[member == cluster]))
    return Tree(np.array(centres), np.array(spreads), children)


def leaf_of(tree: Tree, rows: np.ndarray) -> np.ndarray:
    """The leaf whose cluster each row belongs to."""
    node = np.zeros(len(rows), dtype=np.int64)
    waiting = [0] if 0 in tree.children else []
    while waiting:
        parent = waiting.pop()
        inside = np.flatnonzero(node == parent)
        below = tree.children[parent]
        node[inside] = below[_nearest(rows[inside], tree.centres[below])]
        waiting += [child for child in below.tolist() if child in tree.children]
    return node


def best_leaves(tree: Tree, query: np.ndarray) -> Iterator[int]:
    """All leaves, best bin first: always on from the most promising branch not taken yet."""
    promise = (-(tree.centres @ query) - 2 * np.linalg.norm(query) * tree.spreads).tolist()
    queue = [(promise[0], 0)]
    while queue:
        node = heapq.heappop(queue)[1]
        while node in tree.children:
            below = sorted((promise[child], child) for child in tree.children[node].tolist())
            for branch in below[1:]:
                heapq.heappush(queue, branch)
            node = below[0][1]
        yield node


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query, ranked from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _close_pairs(queries: np.ndarray, floors: np.ndarray, rows: np.ndarray, other: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, score) of each query's ``k`` best rows, ties at the end included.

    Only scores from the query's floor count, and pairs for which ``other`` is true.
    """
    products = np.where(other, queries @ rows.T, -np.inf)
    hit = (products >= floors[:, None] - _ROUNDING) & other
    for query in np.flatnonzero(hit.sum(axis=1) > k).tolist():
        least = np.partition(products[query], -k)[-k]
        hit[query] &= products[query] >= least - _ROUNDING
    query, row = np.nonzero(hit)
    # Summed row by row, so that equal vectors get equal scores wherever they lie.
    return query, row, (queries[query] * rows[row]).sum(axis=1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95,
                    key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product in double
    precision; equal scores go to the smaller key.  A row with the query's own key is no answer.
    Fewer than ``k`` rows are all returned.  ``recall`` is the share of true neighbours to find.

    Vectors that are null, all zero or hold null or non-finite components take no part, nor do
    rows without a key.  Missing last components of a shorter vector count as zero.  An exact
    repeat of a row counts once; of queries that share a key only the smallest vector is searched.
    """
    spark = vectors.sparkSession
    kind = "array<float>" if dict(vectors.dtypes)[column] == "array<float>" else "array<double>"

    def usable(df: DataFrame) -> DataFrame:
        return (df.where(F.col(key).isNotNull() & finite(column) & F.exists(column, lambda x: x != 0))
                .select(F.col(key).cast("long").alias("id"), F.col(column).cast(kind).alias("vector")))

    def doubles(vector: pa.Array) -> np.ndarray:
        return matrix(vector, width).astype(np.float64)

    rows = usable(vectors)
    total = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    asked = usable(queries).repartition(shuffle_partitions(spark), "id").groupBy("id").agg(F.min("vector").alias("vector"))
    if not total.n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = max(total.width, longest(asked, "vector"))
    share = min(1.0, 1.1 * SAMPLE_ROWS / total.n)
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = rows.where(drawn).distinct().limit(SAMPLE_ROWS).toArrow()
    sample_ids, sampled = sample["id"].to_numpy(), doubles(sample["vector"].combine_chunks())
    tree = fit_tree(sampled if len(sampled) else np.zeros((1, width)))
    known = spark.sparkContext.broadcast((tree, sample_ids, sampled, leaf_of(tree, sampled)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = leaf_of(known.value[0], doubles(batch.column("vector")))
            yield batch.append_column("leaf", pa.array(leaf))

    indexed = stored(rows.mapInArrow(place, f"id long, vector {kind}, leaf long"))
    visits = _calibrate(indexed, asked, tree, width, k, recall)

    # Leaves of many rows are cut into parts, so that no cluster has to fit into one task.
    sizes = {r.leaf: r for r in indexed.groupBy("leaf").agg(F.count("*").alias("n"), F.count_distinct("id").alias("ids"))
             .collect()}
    parts = {leaf: -(-r.n // CELL_ROWS) for leaf, r in sizes.items()}
    in_leaf = {leaf: r.ids for leaf, r in sizes.items()}
    cuts = spark.createDataFrame(list(parts.items()), "leaf long, parts long")
    cell = F.col("leaf") * (1 << 32) + F.pmod(F.xxhash64("id"), "parts")
    cells = indexed.join(F.broadcast(cuts), "leaf").select(cell.alias("cell"), "id", "vector")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, sample_ids, sampled, sample_leaf = known.value
        for batch in batches:
            ids = batch.column("id").to_numpy()
            asking = doubles(batch.column("vector"))
            for start in range(0, len(ids), 256):
                owner, target, floors = [], [], []
                for i, query in enumerate(asking[start:start + 256], start):
                    visited, seen = [], 0
                    for leaf in best_leaves(tree, query):
                        if len(visited) >= visits and seen > k:
                            break
                        visited.append(leaf)
                        seen += in_leaf.get(leaf, 0)
                    # The k-th best sampled row in these leaves bounds what can be among the k best.
                    open_leaves = np.zeros(len(tree.centres), dtype=bool)
                    open_leaves[visited] = True
                    inside = open_leaves[sample_leaf] & (sample_ids != ids[i])
                    floor = np.partition(sampled[inside] @ query, -k)[-k] if inside.sum() >= k else -np.inf
                    found = [(leaf << 32) + part for leaf in visited for part in range(parts.get(leaf, 0))]
                    target += found
                    owner += [i] * len(found)
                    floors += [floor] * len(found)
                rows_of = pa.array(owner, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(target, pa.int64()), batch.column("id").take(rows_of),
                     batch.column("vector").take(rows_of), pa.array(floors, pa.float64())],
                    names=["cell", "id", "vector", "floor"])

    visiting = asked.mapInArrow(walk, f"cell long, id long, vector {kind}, floor double")

    def prepare(table: pa.Table):
        ids, held = table["id"].to_numpy(), doubles(table["vector"].combine_chunks())
        kept = once(ids, held)
        return ids[kept], held[kept]

    def compare(held, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, stored_rows = held
        asking = batch.column("id").to_numpy()
        query, row, score = _close_pairs(doubles(batch.column("vector")), batch.column("floor").to_numpy(),
                                         stored_rows, asking[:, None] != ids, k)
        return pa.RecordBatch.from_arrays([pa.array(asking[query]), pa.array(ids[row]), pa.array(score)],
                                          names=["query_id", "vec_id", "score"])

    found = compare_cells(cells, visiting, "query_id long, vec_id long, score double", prepare, compare)
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def _calibrate(indexed: DataFrame, asked: DataFrame, tree: Tree, width: int, k: int, recall: float) -> int:
    """The fewest leaves that hold the share ``recall`` of the true neighbours of some trial queries."""
    trial = asked.orderBy(F.xxhash64("id"), "id").limit(TRIAL_QUERIES).toArrow().combine_chunks()
    if not len(trial):
        return 1
    known = indexed.sparkSession.sparkContext.broadcast(
        (trial["id"].to_numpy(), matrix(trial["vector"].combine_chunks(), width).astype(np.float64)))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = known.value
        for batch in batches:
            own = batch.column("id").to_numpy()
            query, row, score = _close_pairs(queries, np.full(len(ids), -np.inf),
                                             matrix(batch.column("vector"), width).astype(np.float64),
                                             ids[:, None] != own, k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(query), pa.array(own[row]), pa.array(score), batch.column("leaf").take(pa.array(row))],
                names=["query_id", "vec_id", "score", "leaf"])

    exact = _best(indexed.mapInArrow(answer, "query_id long, vec_id long, score double, leaf long"), k)
    visit = [{leaf: i for i, leaf in enumerate(best_leaves(tree, q))} for q in known.value[1]]
    needed = np.sort([visit[r.query_id][r.leaf] + 1 for r in exact.select("query_id", "leaf").collect()])
    return int(needed[int(np.ceil(recall * len(needed))) - 1]) if len(needed) else 1
