"""Whitening against a singular value decomposition, and near-duplicate embeddings against all pairs."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tickframe.llm import embedding_dedup, queries, whitening

SCHEMA = "vec_id bigint, embedding array<double>, label int, n bigint, place string, key string, component string"


def frame(spark, vectors, labels=None, ids=None):
    """Made-up vectors; the last columns have names that the operators use inside."""
    labels, ids = labels or [0] * len(vectors), ids or list(range(len(vectors)))
    return spark.createDataFrame([
        (i, None if v is None else [None if x is None else float(x) for x in v], label, None, "a", None, "b")
        for i, v, label in zip(ids, vectors, labels)], SCHEMA)


def is_usable(vector, width) -> bool:
    return vector is not None and len(vector) == width and None not in list(vector) and np.isfinite(
        np.asarray(vector, float)).all()


def whitened_by_svd(vectors, n_components):
    rows = np.floor(np.asarray(vectors, float) * 1024)
    rows -= rows.mean(axis=0)
    _, spread, right = np.linalg.svd(rows, full_matrices=False)
    return np.abs(rows @ right[:n_components].T / (spread[:n_components] / np.sqrt(len(rows)))), spread**2 / (spread**2).sum()


def check_whitening(found, vectors, n_components, close=1e-8):
    expected, shares = whitened_by_svd(vectors, n_components)
    table = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert table.shape == expected.shape
    assert np.abs(np.abs(table) - expected).max() < close
    assert found["explained"][:n_components].to_numpy() == pytest.approx(shares[:n_components], rel=1e-4, abs=0)
    assert found["identity_error"].max() < 1e-9


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whitened_embeddings(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = spark.read.parquet(f"{data}/embeddings.parquet").toPandas().sort_values("vec_id")
    rows = rows[[is_usable(vector, 64) for vector in rows["embedding"]]]
    found = queries.whitened_embeddings(spark, data).toPandas()
    check_whitening(found, np.stack(rows["embedding"]), 8)
    fixed = [[int(np.floor(float(c) * 1024)) + 100_000 for c in row] for row in rows["embedding"]]
    sums, n = [sum(column) for column in zip(*fixed)], len(fixed)
    expected = {i: sum((n * x - s) ** 2 for x, s in zip(row, sums)) for i, row in zip(rows["vec_id"], fixed)}
    assert dict(zip(found["vec_id"], found["deviation"])) == expected
    assert set(found["n"]) == {n}


def test_whitening_with_very_unequal_directions(spark):
    rows = np.random.default_rng(5).normal(size=(300, 5)) * [1e7, 1e3, 1, 0, 0]
    rows[:, 4] = rows[:, 0]  # One direction twice, and one without any spread.
    found = whitening.whiten(frame(spark, rows)).toPandas()
    check_whitening(found, rows, 3, close=1e-5)


def test_whitening_leaves_out_odd_vectors(spark):
    good = [[1, 2], [3, 1], [0, 5], [3, 1]]
    odd = [None, [None, 1], [float("nan"), 1], [float("inf"), 1], [], [1, 2, 3], [1e300, 0]]
    found = whitening.whiten(frame(spark, good + odd)).toPandas()
    assert sorted(set(found["vec_id"])) == [0, 1, 2, 3]
    check_whitening(found, good, 2)


@pytest.mark.parametrize("vectors", [[], [[1, 2]], [[1, 2]] * 5, [None, None]])
def test_whitening_without_spread_is_empty(spark, vectors):
    assert whitening.whiten(frame(spark, vectors)).count() == 0


def linked_by_all_pairs(vectors, labels, threshold):
    """(links, smallest member) of each row."""
    width = max((len(v) for v in vectors if v is not None), default=0)
    usable = [label is not None and is_usable(v, width) and np.any(v) for v, label in zip(vectors, labels)]
    n = len(vectors)
    linked = np.zeros((n, n), bool)
    for i in range(n):
        for j in range(n):
            if i != j and usable[i] and usable[j] and labels[i] == labels[j]:
                a, b = np.asarray(vectors[i], float), np.asarray(vectors[j], float)
                linked[i, j] = a @ b >= threshold * np.linalg.norm(a) * np.linalg.norm(b) - 1e-13
    part = np.arange(n)
    for _ in range(n):
        part = np.minimum(part, np.where(linked, part, n).min(axis=1, initial=n))
    return [(int(links), int(least)) for links, least in zip(linked.sum(axis=1), part)]


def check_links(df, vectors, labels, **options):
    found = embedding_dedup.near_duplicates(df, **options).orderBy("vec_id").collect()
    expected = linked_by_all_pairs(vectors, labels, options.get("threshold", 0.93))
    assert [(row["n_links"], row["component_id"]) for row in found] == expected
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in found)


@pytest.mark.parametrize("tile_rows", [None, 13])
def test_links_in_clusters_and_chains(spark, tile_rows):
    """Tight clusters, chains whose ends aren't linked, copies and scaled copies, over many tiles."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 24))
    rows = [centres[k % 6] + rng.normal(size=24) * (0.05 + 0.06 * (k % 5)) for k in range(120)]
    rows += [rows[0], rows[0] * 3, rows[7], -rows[7]]
    a, b = np.eye(24)[:2]
    rows += [a * np.cos(k / 4) + b * np.sin(k / 4) for k in range(9)]
    labels = [k % 2 for k in range(len(rows))]
    check_links(frame(spark, rows, labels), rows, labels, tile_rows=tile_rows)


def test_odd_vectors_link_with_nothing(spark):
    rows = [[1, 0], [1, 0], [0, 0], None, [None, 1], [float("nan"), 1], [float("inf"), 1], [1, 0, 0], [1e200, 0],
            [-0.0, 1], [0.0, 1], [1, 0], [1, 0]]
    labels = [1] * 11 + [None, 2]
    found = embedding_dedup.near_duplicates(frame(spark, rows, labels)).orderBy("vec_id").collect()
    assert [row["n_links"] for row in found] == [2, 2, 0, 0, 0, 0, 0, 0, 2, 1, 1, 0, 0]
    assert [row["component_id"] for row in found] == [0, 0, 2, 3, 4, 5, 6, 7, 0, 9, 9, 11, 12]


def test_rows_without_or_with_repeated_ids(spark):
    rows = [[1, 0], [1, 0], [1, 0.01], [0, 1], [0, 1]]
    df = frame(spark, rows, ids=[4, 4, None, None, None])
    found = {(row["vec_id"], row["n_links"], row["component_id"]) for row in embedding_dedup.near_duplicates(df).collect()}
    assert found == {(4, 2, 4), (None, 2, 4), (None, 1, None)}


@pytest.mark.parametrize("vectors", [[], [None], [[0, 0]]])
def test_no_directions(spark, vectors):
    found = embedding_dedup.near_duplicates(frame(spark, vectors)).collect()
    assert [(row["n_links"], row["kept"]) for row in found] == [(0, True)] * len(vectors)
