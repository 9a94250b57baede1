"""Mine hard negatives: rows of another label that are nearly as near to an anchor as a positive.

Anchors are compared with all rows, in blocks, by a vertical scan.  A block keeps each dimension
as one column.  For an anchor the dimensions are read in descending order of its own magnitudes,
so that a few columns settle most of a score.  The least and greatest values of the columns not
read yet bound what a row can still gain or lose; rows that can no longer matter leave the
candidate bitmap, and only the rest are summed to the end.  Scores are whole numbers, so they
are exact.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.vectors import compare_cells, longest, matrix, once
from .setjoin import stored

#: Rows of a block at most, and blocks at least (for small tables, to use several tasks).
BLOCK_ROWS, LEAST_BLOCKS = 8_192, 48
#: Columns that are read before the bitmap is looked at again.
STEP = 8


class Block(NamedTuple):
    """Rows by column, with the least and greatest value of each column."""

    ids: np.ndarray
    labels: np.ndarray
    columns: np.ndarray  # dimensions x rows
    least: np.ndarray
    greatest: np.ndarray


def make_block(ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> Block:
    columns = np.ascontiguousarray(rows.T)
    return Block(ids, labels, columns, columns.min(axis=1), columns.max(axis=1))


def scan(block: Block, anchor: np.ndarray, wanted: np.ndarray, low: int | None, high: int | None,
         best: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Positions and exact scores of the ``wanted`` rows that can matter for an anchor.

    Those are the rows that score from ``low`` to ``high`` (if given) and, if ``best`` is given,
    at least as much as the row of that rank.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    gain = np.maximum(anchor * block.least, anchor * block.greatest)[order]
    loss = np.minimum(anchor * block.least, anchor * block.greatest)[order]
    gain = np.concatenate([np.cumsum(gain[::-1])[::-1], [0]])  # what the columns left can add at most
    loss = np.concatenate([np.cumsum(loss[::-1])[::-1], [0]])
    alive = np.flatnonzero(wanted)
    score = np.zeros(len(alive), dtype=np.int64)
    for start in range(0, len(order), STEP):
        if not len(alive):
            break
        read = order[start:start + STEP]
        score += anchor[read] @ block.columns[np.ix_(read, alive)]
        done = start + len(read)
        least = low
        if best is not None and len(alive) > best:
            reached = int(np.partition(score, -best)[-best] + loss[done])
            least = reached if low is None else max(low, reached)
        keep = np.ones(len(alive), dtype=bool)
        if least is not None:
            keep &= score + gain[done] >= least
        if high is not None:
            keep &= score + loss[done] <= high
        if not keep.all():
            alive, score = alive[keep], score[keep]
    return alive, score


def _ranked(found: DataFrame, by: list[str], row: str, score: str, k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def whole_numbers(vector: str, scale: int = 256):
    """Components scaled and rounded down, so that inner products are exact."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   percent: int = 80) -> DataFrame:
    """For each anchor and each of its nearest ``positives``, the nearest ``negatives`` not above it.

    ``rows`` and ``anchors`` have ``id`` (long), ``label`` and ``vector`` (array of long).  Scores are
    inner products; equal scores go to the smaller id.  An anchor's positives are its best other rows
    of the same label.  A negative is a row of another label that scores at most as much as the
    positive and at least ``percent`` / 100 of it; a positive below zero therefore has none.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.  Rows with a null id, label, vector or component take no part.  Missing last
    components of a shorter vector count as zero.  An exact repeat of a row counts once; of anchors
    that share an id the one with the smallest label and vector counts.  Sums of products must fit
    64 bits.
    """
    def usable(df: DataFrame) -> DataFrame:
        whole = F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False))
        return (df.where(F.col("id").isNotNull() & F.col("label").isNotNull() & whole)
                .select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                        F.col("vector").cast("array<long>").alias("vector")))

    rows = usable(rows)
    anchors = (usable(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a"))
               .select("id", "a.label", "a.vector"))
    width = max(longest(rows, "vector"), longest(anchors, "vector"))
    blocks = max(LEAST_BLOCKS, -(-rows.count() // BLOCK_ROWS))
    dealt = rows.withColumn("cell", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("cell")

    def prepare(table: pa.Table) -> Block:
        ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
        held = matrix(table["vector"].combine_chunks(), width)
        kept = once(ids, np.column_stack([labels, held]))
        return make_block(ids[kept], labels[kept], held[kept])

    def find_positives(block: Block, batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for anchor, label, vector in zip(batch.column("id").to_pylist(), batch.column("label").to_pylist(),
                                         matrix(batch.column("vector"), width)):
            wanted = (block.labels == label) & (block.ids != anchor)
            at, score = scan(block, vector, wanted, None, None, positives)
            first = np.lexsort((block.ids[at], -score))[:positives]
            out += [(anchor, row, s) for row, s in zip(block.ids[at[first]].tolist(), score[first].tolist())]
        return _batch(out, ["anchor_id", "positive_id", "positive_score"])

    near = compare_cells(dealt, anchors.select("*", every_block),
                         "anchor_id long, positive_id long, positive_score long", prepare, find_positives)
    near = stored(_ranked(near, ["anchor_id"], "positive_id", "positive_score", positives).drop("rank"))

    # Only positives of zero or more have a window; an anchor brings all of its windows at once.
    windows = (near.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id"))
               .agg(F.collect_list("positive_id").alias("positive_ids"),
                    F.collect_list("positive_score").alias("positive_scores")))

    def find_negatives(block: Block, batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        columns = [batch.column(n).to_pylist() for n in ("id", "label", "positive_ids", "positive_scores")]
        for anchor, label, ids, scores, vector in zip(*columns, matrix(batch.column("vector"), width)):
            lows = [-(-percent * s // 100) for s in scores]
            at, score = scan(block, vector, block.labels != label, min(lows), max(scores), None)
            order = np.lexsort((block.ids[at], -score))
            at, score = at[order], score[order]
            for positive, low, high in zip(ids, lows, scores):
                start = np.searchsorted(-score, -high)
                stop = min(np.searchsorted(-score, -low, side="right"), start + negatives)
                out += [(anchor, positive, row, high, s) for row, s in
                        zip(block.ids[at[start:stop]].tolist(), score[start:stop].tolist())]
        return _batch(out, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    asked = anchors.join(windows, "id").select("*", every_block)
    found = compare_cells(
        dealt, asked, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
        prepare, find_negatives)
    return _ranked(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)
