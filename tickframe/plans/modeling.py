"""Model queries: features, labels, split, classifiers, clusters, isolation and evaluation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import cleaning, evaluation, isolation, model_features, models, ordering
from tickframe.operators.cleaning import NUMERIC_FIELDS
from tickframe.plans.inputs import flow_predictions, raw_ticks, typed_once
from tickframe.schema import ORDER_FLOW_CODES
from tickframe.functions.parsing import code_of
from tickframe.session import in_small_tasks, scratch_dir, session_folder, written_table


def _frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.model_frame(raw_ticks(spark, data_dir), also=[])


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-flow and market-event codes numbered by falling frequency."""
    return model_features.category_index(_frame(spark, data_dir))


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both category indexes and their one-hot vectors, last slot dropped."""
    return model_features.one_hot_features(_frame(spark, data_dir))


def assembled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices, volumes and both one-hot blocks as one feature vector."""
    return model_features.assembled_features(_frame(spark, data_dir))


def feature_scale_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-slot sample standard deviations of the feature vectors."""
    return model_features.feature_scale_factors(model_features.with_features(_frame(spark, data_dir)))


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors divided slot by slot by their deviations, not centred."""
    return model_features.scaled_features(model_features.with_features(_frame(spark, data_dir)))


def flow_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tick's own order-flow index, with the code it stands for."""
    return model_features.flow_label(model_features.with_features(_frame(spark, data_dir)))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded hash split of every distinct seq into train and test."""
    return model_features.train_test_split(raw_ticks(spark, data_dir).select("seq").distinct())


def store_model_features(frame: DataFrame, folder: str) -> None:
    """Write the prepared rows of the model frame to ``folder``, with all that was fitted for them.

    ``category_index`` holds the number of each category and ``scale_factors``
    each slot's deviation, so that later rows can be prepared alike (see
    ``prepare_with_stored``). ``features`` holds the rows and comes last.

    The frame feeds all three. It is written once to a scratch table, so that
    none of them parses the log again.
    """
    spark = frame.sparkSession
    frame = written_table(frame.select("seq", *NUMERIC_FIELDS, *model_features.CATEGORY_COLUMNS), "feature-frame")
    model_features.category_index(frame).write.mode("overwrite").parquet(f"{folder}/category_index")
    index = spark.read.parquet(f"{folder}/category_index")
    factors = model_features.feature_scale_factors(model_features.with_features(frame, index))
    factors.write.mode("overwrite").parquet(f"{folder}/scale_factors")
    prepare_with_stored(frame, folder).write.mode("overwrite").parquet(f"{folder}/features")


def prepare_with_stored(frame: DataFrame, folder: str) -> DataFrame:
    """Features, scaled features, label and split of ``frame``, by the numbers and deviations stored in ``folder``.

    A category without a number gets no label and an all-zero block.
    """
    read = frame.sparkSession.read
    return model_features.model_feature_table(
        frame, index=read.parquet(f"{folder}/category_index"), factors=read.parquet(f"{folder}/scale_factors"))


def model_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features, scaled features, label and split of every tick of the model frame, written with what was fitted."""
    folder = session_folder(spark, "model-features")
    store_model_features(_frame(spark, data_dir), folder)
    return spark.read.parquet(f"{folder}/features")


def _labelled(frame: DataFrame, include_label_features: bool = False, seed: int = 1234) -> DataFrame:
    frame = written_table(
        model_features.known_codes(frame).select("seq", *NUMERIC_FIELDS, *model_features.CATEGORY_COLUMNS)
        .where("order_flow IS NOT NULL"), "labelled-frame")
    featured = model_features.with_features(frame)
    out = models.classifier_features(featured, include_label_features)
    return out.select(
        "seq", F.col("order_flow_index").alias("label"), "raw_features",
        model_features.split_of("seq", seed).alias("split"),
    )


def flow_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest on each tick's features (its own flow left out); scored test rows."""
    return models.train_and_score(_labelled(_frame(spark, data_dir)), models.random_forest())


def flow_gbt_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees, one against the rest per flow class; scored test rows."""
    return models.train_and_score(_labelled(_frame(spark, data_dir)), models.gbt_one_vs_rest())


def next_flow_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest predicting the next tick's order flow of the symbol from the current tick.

    The current tick's own flow is a legitimate feature here. Ticks whose
    next flow is not one of the fixed codes carry no label and are left out;
    the label numbers the next code by the same frequency index.
    """
    frame = written_table(_frame(spark, data_dir).select("seq", *NUMERIC_FIELDS, *model_features.CATEGORY_COLUMNS), "feature-frame")
    index = model_features.category_index(frame)
    featured = models.classifier_features(model_features.with_features(frame, index), include_label_features=True)
    nxt = ordering.next_flow_label(typed_once(spark, data_dir)).select(
        "seq", code_of("next_order_flow", ORDER_FLOW_CODES).cast("double").alias("_next_code")
    ).where(F.col("_next_code").isNotNull())
    flow_index = index.where(F.col("column") == "order_flow").select(
        F.col("value").alias("_next_code"), F.col("index").alias("label")
    )
    labelled = (
        featured.select("seq", "raw_features")
        .join(nxt, "seq")
        .join(F.broadcast(flow_index), "_next_code")
        .select("seq", "label", "raw_features", model_features.split_of("seq").alias("split"))
    )
    return models.train_and_score(labelled, models.random_forest())


def tick_kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three k-means clusters of the scaled feature vectors, from the stored result."""
    folder = session_folder(spark, "tick-clusters")
    save_clusters(model_feature_table(spark, data_dir).select("seq", "scaled_features"), folder)
    return spark.read.parquet(f"{folder}/clusters")


def save_clusters(scaled: DataFrame, folder: str, seed: int = 1234) -> None:
    """Cluster ``scaled`` and write ``clusters`` and ``cluster_centres`` side by side, replacing earlier ones."""
    assigned, centres = models.kmeans_clusters(in_small_tasks(written_table(scaled, "scaled-features")), seed=seed)
    assigned.write.mode("overwrite").parquet(f"{folder}/clusters")
    centres.write.mode("overwrite").parquet(f"{folder}/cluster_centres")


def isolation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest score of every tick on its unscaled bid, ask and volumes.

    The four columns of the model frame are written once to a scratch table,
    so fitting and scoring read it instead of each re-deriving the frame.
    """
    frame = written_table(_frame(spark, data_dir).select("seq", *NUMERIC_FIELDS), "isolation-frame")
    return isolation.isolation_scores(frame, NUMERIC_FIELDS)


def isolation_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten percent most isolated ticks."""
    # Written, as the quantile and the filter would each score every tick.
    return isolation.flag_most_isolated(written_table(isolation_scores(spark, data_dir), "isolation-scores"))


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model run, the share of test rows predicted correctly."""
    return evaluation.prediction_accuracy(flow_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model run, true against predicted class counts, zero cells included."""
    return evaluation.confusion_matrix(flow_predictions(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model run and class, precision, recall, F1 and support, with the two means."""
    return evaluation.classification_report(flow_predictions(spark, data_dir))


def run_model_job(raw: DataFrame, out_root: str, last_n: int | None = 100, seed: int = 1234) -> DataFrame:
    """The model job: recent ticks cleaned, features, flow classifier, clusters and outliers.

    ``last_n`` ticks per symbol are kept (``None`` keeps all) before means and
    scales are fitted. Every result is written under ``out_root``, replacing
    an earlier run; returns one row per written result with its row count.
    """
    spark = raw.sparkSession
    frame = cleaning.recent_model_frame(raw, last_n) if last_n else cleaning.model_frame(raw)
    frame_path = os.path.join(out_root, "model_frame")
    frame.write.mode("overwrite").parquet(frame_path)
    # Means that fill gaps differ by symbol; as categories they would grow with the symbols.
    frame = model_features.known_codes(spark.read.parquet(frame_path))

    index = model_features.category_index(frame)
    featured = model_features.with_features(frame, index)
    factors = model_features.feature_scale_factors(featured)
    table = model_features.with_scaled(featured, factors).select(
        "seq", "features", "scaled_features", F.col("order_flow_index").alias("label"),
        model_features.split_of("seq", seed).alias("split"),
    )
    outputs: dict[str, DataFrame] = {
        "category_index": index,
        "scale_factors": factors,
        "model_features": table,
    }
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(os.path.join(out_root, name))
    featured = spark.read.parquet(os.path.join(out_root, "model_features"))

    labelled = _labelled(frame, seed=seed)
    predictions = models.train_and_score(labelled, models.random_forest(seed)).select(
        F.lit(0).cast("bigint").alias("run_id"), F.lit("random_forest").alias("model"), "*"
    )
    pred_path = os.path.join(out_root, "predictions")
    predictions.write.mode("overwrite").parquet(pred_path)
    predictions = spark.read.parquet(pred_path)
    save_clusters(featured.select("seq", "scaled_features"), out_root, seed)
    scores = isolation.isolation_scores(frame, NUMERIC_FIELDS, seed=seed)
    later = {
        "accuracy": evaluation.prediction_accuracy(predictions),
        "confusion_matrix": evaluation.confusion_matrix(predictions),
        "classification_report": evaluation.classification_report(predictions),
        "isolation_scores": scores,
    }
    for name, df in later.items():
        df.write.mode("overwrite").parquet(os.path.join(out_root, name))
    scores = spark.read.parquet(os.path.join(out_root, "isolation_scores"))
    isolation.flag_most_isolated(scores).write.mode("overwrite").parquet(os.path.join(out_root, "isolation_anomalies"))
    names = ["model_frame", *outputs, "predictions", "clusters", "cluster_centres", *later, "isolation_anomalies"]
    counts = [(n, spark.read.parquet(os.path.join(out_root, n)).count()) for n in names]
    return spark.createDataFrame(counts, "result string, rows bigint")


def model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the model job on the tick log into a fresh folder under the checkpoint root."""
    return run_model_job(raw_ticks(spark, data_dir), scratch_dir(spark, "model-job"))


# Reference SQL (DuckDB dialect) of the run evaluations over scored rows.
PREDICTION_ACCURACY_SQL = """
SELECT run_id, any_value(model) AS model, count(*) AS test_rows,
       sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM flow_predictions GROUP BY run_id"""

_CONFUSION_CTE = """
classes AS (
  SELECT DISTINCT run_id, c FROM (
    SELECT run_id, label AS c FROM flow_predictions UNION ALL SELECT run_id, prediction FROM flow_predictions)
  WHERE c IS NOT NULL),
cm AS (
  SELECT a.run_id, a.c AS label, b.c AS prediction,
         (SELECT count(*) FROM flow_predictions p
          WHERE p.run_id = a.run_id AND p.label = a.c AND p.prediction = b.c) AS count
  FROM classes a JOIN classes b ON a.run_id = b.run_id)"""

CONFUSION_MATRIX_SQL = "WITH " + _CONFUSION_CTE + " SELECT run_id, label, prediction, count FROM cm"

CLASSIFICATION_REPORT_SQL = "WITH " + _CONFUSION_CTE + """,
per_class AS (
  SELECT run_id, c,
         (SELECT sum(count) FROM cm WHERE cm.run_id = k.run_id AND cm.label = k.c) AS support,
         (SELECT sum(count) FROM cm WHERE cm.run_id = k.run_id AND cm.prediction = k.c) AS predicted,
         (SELECT sum(count) FROM cm WHERE cm.run_id = k.run_id AND cm.label = k.c AND cm.prediction = k.c) AS tp
  FROM classes k),
scored AS (
  SELECT run_id, CAST(CAST(c AS BIGINT) AS VARCHAR) AS class,
         CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall,
         support
  FROM per_class),
report AS (
  SELECT run_id, class, precision, recall,
         CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
         CAST(support AS BIGINT) AS support
  FROM scored)
SELECT * FROM report
UNION ALL
SELECT run_id, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM report GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg',
       CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(precision * support) / sum(support) END,
       CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(recall * support) / sum(support) END,
       CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(f1 * support) / sum(support) END,
       CAST(sum(support) AS BIGINT)
FROM report GROUP BY run_id"""
