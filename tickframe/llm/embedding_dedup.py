"""Near-duplicate embeddings by exact, tiled comparison in the order of the principal axes.

Equal vectors count as one class. Classes are laid out by label and leading
coordinate and cut into tiles, and each pair of tiles of a label that a link
can span is compared in one task. Turned to their principal axes, vectors
hold most of their length in the first coordinates: the product of those, plus
the product of the lengths left, bounds a cosine from above, and a pair is
dropped as soon as this bound is below the threshold.

A task returns each class's number of links and one link toward its part of
the tiles' graph, never the links themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tickframe.llm.components import connected_components
from tickframe.llm.vectors import common_width, finite_rows, sum_matrices
from tickframe.session import written_table

FIRST_AXES = 16
BLOCK = 2048
TILE_NUMBERS = 4_000_000
# Rounding of a cosine in double precision stays well below this.
SLACK = 1e-12


def _directions(column: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have a direction, and their unit vectors."""
    kept, rows = finite_rows(column, width)
    largest = np.abs(rows).max(axis=1, initial=0)
    kept[kept] = largest > 0
    rows = rows[largest > 0] / largest[largest > 0, None]
    return kept, rows / np.linalg.norm(rows, axis=1)[:, None]


class _Tile:
    """Unit vectors along the principal axes, with the length left after each of ``cuts`` axes."""

    def __init__(self, rows: np.ndarray, cuts: list[int]):
        self.rows = rows
        self.rest = {k: np.linalg.norm(rows[:, k:], axis=1) for k in cuts}
        # With the length left as one more coordinate, a product is the bound itself.
        self.bound = np.column_stack([rows[:, :cuts[0]], self.rest[cuts[0]]])


def links_between(a: _Tile, b: _Tile, at_a: slice, at_b: slice, cuts: list[int],
                  threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows of two blocks whose cosine reaches ``threshold``."""
    i, j = np.nonzero(a.bound[at_a] @ b.bound[at_b].T >= threshold)
    left, right = a.rows[at_a], b.rows[at_b]
    if len(i) > len(left) * len(right) // 20:
        return np.nonzero(left @ right.T >= threshold)
    done, product = 0, np.zeros(len(i))
    for cut in cuts:
        product += np.einsum("ij,ij->i", left[i, done:cut], right[j, done:cut])
        possible = product + a.rest[cut][at_a][i] * b.rest[cut][at_b][j] >= threshold
        i, j, product, done = i[possible], j[possible], product[possible], cut
    return i, j


def join_parts(part: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give linked members the same ``part``, the smallest number among them."""
    while True:
        apart = part[i] != part[j]
        if not apart.any():
            return
        i, j = i[apart], j[apart]
        lower = np.minimum(part[i], part[j])
        np.minimum.at(part, part[i], lower)
        np.minimum.at(part, part[j], lower)
        while (part[part] != part).any():
            part[:] = part[part]


def near_duplicates(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", tile_rows: int | None = None) -> DataFrame:
    """Id, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Vectors of one label are linked when their cosine is ``threshold`` or more.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id reachable over links, and ``kept`` says whether it is the row's
    own. Vectors without a label or a direction (null, zero, holding nulls or
    non-finite numbers), and those whose length isn't the commonest one, link
    with nothing. Rows repeated under one id are linked as other rows are. A
    row without an id can carry links, and has a null ``component_id`` only if
    all it reaches lack one too. ``vectors`` is read four times. A task holds two
    tiles of ``tile_rows`` vectors; by default, four million numbers each.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    width = common_width(rows, "vector")
    labelled = rows.where("label IS NOT NULL").select("vector")

    def products(batch: pa.RecordBatch) -> np.ndarray:
        units = _directions(batch.column(0), width)[1]
        return units.T @ units

    axes = np.linalg.eigh(sum_matrices(labelled, width, products))[1][:, ::-1] if width else np.zeros((0, 1))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, units = _directions(batch.column(2), width)
            keys, lead = np.full(len(kept), None, object), np.zeros(len(kept))
            _, values = finite_rows(batch.column(2).filter(pa.array(kept)), width)
            # Adding 0 turns -0 into 0.
            keys[kept] = [hashlib.blake2b(row.tobytes(), digest_size=16).digest() for row in values + 0.0]
            lead[kept] = units @ axes[:, 0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary()), pa.array(lead)],
                                             ["id", "label", "vector", "key", "lead"])

    described = rows.mapInArrow(describe, T.StructType(
        [*rows.schema.fields, T.StructField("key", T.BinaryType()), T.StructField("lead", T.DoubleType())]))
    # Placed once and written, as the borders between tasks may fall elsewhere in a rerun.
    classes = written_table(
        described.where("label IS NOT NULL AND key IS NOT NULL")
        .groupBy("label", "key").agg(F.count("*").alias("n"), F.min("id").alias("least_id"), F.min("lead").alias("lead"),
                                     F.first("vector").alias("vector"))
        .repartitionByRange("label", "lead", "key").sortWithinPartitions("label", "lead", "key")
        .withColumn("place", F.monotonically_increasing_id()), "vector-classes")
    tile_rows = tile_rows or max(BLOCK, TILE_NUMBERS // max(width, 1))
    found = written_table(_tile_links(classes, width, axes, threshold, tile_rows), "vector-links")

    degrees = found.groupBy("place").agg(F.sum("n_links").alias("n_links"))
    parts = connected_components(found.select(F.col("place").alias("a"), F.col("toward").alias("b")))
    placed = classes.select("place", "label", "key", "n", "least_id").join(
        parts.select(F.col("id").alias("place"), "component"), "place", "left").join(degrees, "place", "left")
    placed = placed.withColumn("component", F.coalesce("component", "place"))
    least = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    known = written_table(placed.join(least, "component").select(
        "label", "key", (F.col("n") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"), "component_id"), "vector-parts")
    result = described.select("id", "label", "key").join(known, ["label", "key"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
    return result.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def _tile_links(classes: DataFrame, width: int, axes: np.ndarray, threshold: float, tile_rows: int) -> DataFrame:
    """Per pair of tiles and linked class: ``place``, ``n_links`` into the pair, and a class it is connected with."""
    # A place is the task's number and the row's number in it; counting the rows of earlier tasks makes places dense.
    task, row = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = classes.groupBy(task.alias("task")).agg(F.count("*").alias("n_rows")).select(
        "task", F.coalesce(F.sum("n_rows").over(earlier), F.lit(0)).alias("before"))
    tiled = classes.select("label", "place", "n", "lead", "vector", task.alias("task")).join(tasks, "task").withColumn(
        "tile", F.floor((F.col("before") + row) / tile_rows)).drop("task", "before")

    tiles = tiled.groupBy("label", "tile").agg(F.min("lead").alias("low"), F.max("lead").alias("high"))
    # Vectors are at least as far apart as their leading coordinates.
    reach = float(np.sqrt(max(2 - 2 * threshold, 0))) + 1e-9
    first, second = tiles.alias("first"), tiles.alias("second")
    pairs = first.join(second, F.expr("first.label = second.label AND first.tile <= second.tile")
                       & (F.col("second.low") - F.col("first.high") <= reach)).select(
        F.col("first.label").alias("label"), F.col("first.tile").alias("a"), F.col("second.tile").alias("b"))
    roles = pairs.withColumn("tile", F.explode(F.array_distinct(F.array("a", "b"))))
    cuts = [cut for cut in (FIRST_AXES * 2**k for k in range(32)) if cut < width] + [width]
    floor = threshold - SLACK

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("place")
        place, n = table["place"].to_numpy(), table["n"].to_numpy()
        units = _directions(table["vector"].combine_chunks(), width)[1]
        both, in_a = _Tile(units @ axes, cuts), int((table["tile"].to_numpy() == table["a"][0].as_py()).sum())
        alone = table["a"][0] == table["b"][0]
        n_links, part = np.zeros(len(place), np.int64), np.arange(len(place))
        for i in range(0, in_a, BLOCK):
            at_a = slice(i, min(i + BLOCK, in_a))
            for j in range(i if alone else in_a, len(place), BLOCK):
                left, right = links_between(both, both, at_a, slice(j, j + BLOCK), cuts, floor)
                left, right = left + i, right + j
                if i == j:
                    left, right = left[left < right], right[left < right]
                if len(left):
                    n_links += np.bincount(left, n[right], len(place)).astype(np.int64)
                    n_links += np.bincount(right, n[left], len(place)).astype(np.int64)
                    join_parts(part, left, right)
        linked = n_links > 0
        return pa.table({"place": place[linked], "n_links": n_links[linked], "toward": place[part[linked]]})

    return tiled.join(roles, ["label", "tile"]).select("label", "a", "b", "tile", "place", "n", "vector").groupBy(
        "label", "a", "b").applyInArrow(compare, "place bigint, n_links bigint, toward bigint")
