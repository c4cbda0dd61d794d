"""Embedding columns, and joins that compare whole blocks of vectors in numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.session import default_partitions

Batches = Iterator[pa.RecordBatch]


def is_finite(vector: Column | str) -> Column:
    """Whether a vector is there and every component is a finite number."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.coalesce(F.forall(vector, finite), F.lit(False))


def padded(vectors: DataFrame, column: str) -> DataFrame:
    """Gives all vectors the length of the longest; the components added are zero."""
    longest = vectors.agg(F.max(F.size(column))).first()[0] or 0
    item = vectors.schema[column].dataType.elementType
    zeros = F.array_repeat(F.lit(0).cast(item), F.lit(longest) - F.size(column))
    return vectors.withColumn(column, F.when(F.size(column) < longest, F.concat(column, zeros)).otherwise(F.col(column)))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix of doubles."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """The rows at length one; scaled first, so that no square is lost."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def slices(batches: Batches, rows: int) -> Batches:
    """The batches cut to at most so many rows, which bounds what one comparison holds."""
    for batch in batches:
        for k in range(0, batch.num_rows, rows):
            yield batch.slice(k, rows)


def _pieces(batches: Batches, keys: list[str]):
    """``block, held, rows`` of each stretch of rows of one block and side."""
    for batch in batches:
        if not batch.num_rows:
            continue
        marks = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in [*keys, "streamed"]])
        starts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for a, b in zip(starts, starts[1:]):
            yield tuple(marks[:-1, a].tolist()), not marks[-1, a], batch.slice(a, b - a)


def join_blocks(
    held: DataFrame, streamed: DataFrame, keys: list[str], join: Callable[[pa.Table, Batches], Batches], schema: str
) -> DataFrame:
    """Compares the rows of two tables that have the same integer ``keys``, block by block.

    ``join`` gets all held rows of a block as one table and its streamed rows in
    batches, so a task keeps one block's held rows in memory and no more. Both
    tables may have columns that the other lacks. Blocks without held rows are skipped.
    """
    sides = held.withColumn("streamed", F.lit(0)).unionByName(streamed.withColumn("streamed", F.lit(1)), allowMissingColumns=True)

    def joined(batches: Batches) -> Batches:
        for _, pieces in groupby(_pieces(batches, keys), key=lambda piece: piece[0]):
            kept, first = [], None
            for _, is_held, rows in pieces:
                if not is_held:
                    first = rows
                    break
                kept.append(rows)
            if kept:
                yield from join(pa.Table.from_batches(kept), chain([first] if first else [], (rows for _, _, rows in pieces)))

    parts = default_partitions(held.sparkSession)
    return sides.repartition(parts, *keys).sortWithinPartitions(*keys, "streamed").mapInArrow(joined, schema)
