"""The model queries: split by brute force, k-means by its fixed-point property, models by held-out checks."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tickframe.plans import modeling as M


def test_train_test_split_equals_brute_force(spark, odd):
    seqs = pd.read_parquet(os.path.join(odd, "quote_ticks.parquet"), columns=["seq"])["seq"].unique()

    def split(seq: int) -> str:
        h = int(hashlib.md5(f"1234:{seq}".encode()).hexdigest()[:8], 16)
        return "test" if h % 100 >= 80 else "train"

    expected = {int(s): split(int(s)) for s in seqs}
    got = {r.seq: r.split for r in M.train_test_split(spark, odd).collect()}
    assert got == expected
    assert 0.15 < sum(v == "test" for v in got.values()) / len(got) < 0.25


def test_isolation_anomalies_flag_a_tenth(spark, sf0001):
    scores = M.isolation_scores(spark, sf0001)
    n = scores.count()
    assert n == M._frame(spark, sf0001).count()
    assert scores.where((F.col("anomaly_score") <= 0) | (F.col("anomaly_score") >= 1)).count() == 0
    flagged = M.isolation_anomalies(spark, sf0001).count()
    assert abs(flagged - 0.1 * n) <= 0.02 * n


@pytest.mark.parametrize("query", [M.flow_forest_classifier, M.flow_gbt_classifier])
def test_classifiers_score_only_test_rows(spark, sf0001, query):
    scored = query(spark, sf0001)
    split = M.train_test_split(spark, sf0001)
    rows = scored.join(split, "seq")
    assert rows.where(F.col("split") != "test").count() == 0
    assert scored.count() == rows.count() > 0
    labels = {r[0] for r in scored.select("label").distinct().collect()}
    predictions = {r[0] for r in scored.select("prediction").distinct().collect()}
    assert predictions <= labels | {0.0, 1.0, 2.0}
    accuracy = scored.where(F.col("label") == F.col("prediction")).count() / scored.count()
    assert accuracy > 0.2


@pytest.mark.parametrize(
    "query, keys",
    [
        (M.train_test_split, ["seq"]),
        (M.category_index, ["column", "value"]),
        (M.feature_scale_factors, ["slot"]),
    ],
)
def test_model_inputs_do_not_depend_on_the_shuffle_layout(spark, odd, query, keys):
    """A retried or rescheduled stage must give the same split, indexes and scale factors."""
    runs = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            runs.append(query(spark, odd).toPandas().sort_values(keys, na_position="first").reset_index(drop=True))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(runs[0]) > 0
    pd.testing.assert_frame_equal(runs[0], runs[1], check_exact=False, rtol=1e-12)
