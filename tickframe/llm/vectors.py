"""Reading vector columns as matrices, and sums of small matrices over a whole table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_rows(column: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``width`` finite numbers, and those rows as a matrix of doubles."""
    sizes = pc.fill_null(pc.list_value_length(column), -1).to_numpy().astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    ends = np.cumsum(np.maximum(sizes, 0))
    kept = sizes == width
    rows = values[(ends[kept] - width)[:, None] + np.arange(width)]
    finite = np.isfinite(rows).all(axis=1)
    kept[kept] = finite
    return kept, rows[finite]


def common_width(vectors: DataFrame, column: str) -> int:
    """The commonest number of entries of a vector, the largest among equals; 0 if there is none."""
    sizes = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("width")).agg(F.count("*").alias("n"))
    first = sizes.orderBy(F.desc("n"), F.desc("width")).first()
    return first["width"] if first else 0


def sum_matrices(rows: DataFrame, size: int, matrix: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of ``matrix(batch)`` (``size`` x ``size``) over all batches of ``rows``.

    Each task adds up its own batches. The tasks' matrices are added row by
    row in Spark, in the order of the tasks, so reruns give the same digits.
    Only the sum reaches the driver.
    """
    def add_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                total += matrix(batch)
        part = np.full(size, TaskContext.get().partitionId(), np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(size)), pa.array(part), pa.array([row.tobytes() for row in total], pa.binary())],
            ["line", "part", "cells"])

    def add_tasks(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        total = sum(np.frombuffer(cells) for cells in table["cells"].to_pylist())
        return pa.table({"line": table["line"][:1], "cells": pa.array([total.tobytes()], pa.binary())})

    parts = rows.mapInArrow(add_batches, "line bigint, part bigint, cells binary")
    lines = parts.groupBy("line").applyInArrow(add_tasks, "line bigint, cells binary").collect()
    total = np.zeros((size, size))
    for line, cells in lines:
        total[line] = np.frombuffer(cells)
    return total
