"""Compare stored vectors with query vectors, cell by cell.

A search compares many queries with all rows.  Both sides are dealt to cells of bounded size:
a row lies in one cell, a query goes to every cell it has to look at.  Each task holds the rows
of one cell at a time and streams that cell's queries past them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def finite(vector: Column | str) -> Column:
    """True for a vector that is not null and holds neither null nor non-finite components."""
    def good(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))

    return F.coalesce(F.forall(vector, good), F.lit(False))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as rows of ``width`` components; shorter vectors are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if len(column) and (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(column), width), dtype=values.dtype)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def once(ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Positions of the rows without exact repeats."""
    if len(np.unique(ids)) == len(ids):
        return np.arange(len(ids))
    order = np.lexsort((*rows.T, ids))
    new = (ids[order][1:] != ids[order][:-1]) | (rows[order][1:] != rows[order][:-1]).any(axis=1)
    return order[np.concatenate([[True], new])]


def longest(vectors: DataFrame, column: str) -> int:
    """Components of the longest vector, 0 if there is none."""
    return vectors.agg(F.max(F.size(column))).first()[0] or 0


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions.

    Given as a number it is kept, where Spark would merge partitions of few bytes but much work.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compare_cells(rows: DataFrame, queries: DataFrame, schema: str,
                  prepare: Callable[[pa.Table], object],
                  compare: Callable[[object, pa.RecordBatch], pa.RecordBatch],
                  cells: int | None = None) -> DataFrame:
    """What ``compare`` returns for the queries of each cell and the cell's prepared rows.

    ``rows`` and ``queries`` have a column ``cell``; a column that both have must be of one type.
    ``compare`` gets the queries in batches.  Cells without rows or without queries give nothing.
    Cells numbered from 0 to ``cells`` - 1, if given, each get a task of their own.
    """
    def with_lists(part: DataFrame, other: DataFrame) -> DataFrame:
        """``part`` with empty lists for those only ``other`` has: each null list costs a pass over its batch."""
        return part.select("*", *[F.array().cast(f.dataType).alias(f.name) for f in other.schema
                                  if f.dataType.typeName() == "array" and f.name not in part.columns])

    both = with_lists(rows, queries).withColumn("asks", F.lit(False)).unionByName(
        with_lists(queries, rows).withColumn("asks", F.lit(True)), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, ready = None, [], None
        for batch in batches:
            cells = batch.column("cell").to_numpy(zero_copy_only=False)
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((cells[1:] != cells[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, stop in zip([0, *edges.tolist()], [*edges.tolist(), len(cells)]):
                if start == stop:
                    continue
                part = batch.slice(start, stop - start)
                if cells[start] != current:
                    current, held, ready = cells[start], [], None
                if not asks[start]:
                    held.append(part)
                    continue
                if held:
                    ready, held = prepare(pa.Table.from_batches(held)), []
                if ready is not None:
                    yield compare(ready, part)

    dealt = (both.repartitionById(cells, F.col("cell").cast("int")) if cells
             else both.repartition(shuffle_partitions(rows.sparkSession), "cell"))
    return dealt.sortWithinPartitions("cell", "asks").mapInArrow(run, schema)
