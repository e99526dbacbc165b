"""A quality classifier made of rules.

Shallow trees are grown on text statistics of labelled documents. Every path
from a root is a conjunctive rule; a logistic fit with a lasso penalty keeps
the few rules that matter. The result compiles into one Spark column
expression, so scoring is a projection.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.session import written_table

# Part over whole, from the columns of text_stats.with_statistics.
SHARES = {
    "symbols": ("n_symbols", "word_chars"), "capitals": ("n_capitals", "word_chars"), "shouts": ("n_shouts", "n_words"),
    "word_length": ("word_chars", "n_words"), "dup_lines": ("n_dup_lines", "n_lines"),
    "repeats": ("n_repeat_words", "n_words"), "line_words": ("n_words", "n_lines"),
}
FEATURES = ["n_words", *SHARES]

Condition = tuple[str, bool, float]  # feature, whether it is at most the threshold, threshold


@dataclass(frozen=True)
class RuleEnsemble:
    """Log-odds: ``intercept`` plus the weight of each rule that holds."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self) -> Column:
        """Probability of label 1, over the FEATURES columns."""
        odds = F.lit(self.intercept)
        for rule, weight in self.rules:
            odds = odds + F.when(_holds(rule), weight).otherwise(0.0)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))


def _holds(rule: tuple[Condition, ...]) -> Column:
    return reduce(and_, [F.col(name) <= limit if below else F.col(name) > limit for name, below, limit in rule])


def with_features(stats: DataFrame) -> DataFrame:
    """Id and FEATURES as doubles; a share of nothing is 0, so empty texts have all zeros."""
    shares = [F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0)).alias(name) for name, (a, b) in SHARES.items()]
    return stats.select("doc_id", F.col("n_words").cast("double").alias("n_words"), *shares)


def _paths(node, so_far: tuple[Condition, ...] = ()) -> set[tuple[Condition, ...]]:
    """The conditions on the way to every node below ``node``, a node of a fitted tree."""
    found = {so_far} if so_far else set()
    if node.subtreeDepth():
        split = node.split()
        name, limit = FEATURES[split.featureIndex()], split.threshold()
        found |= _paths(node.leftChild(), (*so_far, (name, True, limit)))
        found |= _paths(node.rightChild(), (*so_far, (name, False, limit)))
    return found


def fit(features: DataFrame, labels: DataFrame, max_labels: int = 20_000, trees: int = 20, depth: int = 3,
        penalty: float = 0.002) -> RuleEnsemble:
    """Learn from ``labels`` (doc_id, label 0 or 1; null labels are left out).

    At most ``max_labels`` documents are used, chosen by a hash of their id.
    With one label only, the score is that label for all.
    """
    labelled = written_table(
        features.join(labels.where("label IS NOT NULL"), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
        .select(F.col("label").cast("double").alias("label"), *FEATURES), "labelled-features")
    n, ones = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, n):
        return RuleEnsemble(0.0 if not n else 10.0 if ones else -10.0, ())
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, seed=7, subsamplingRate=0.7).fit(
        labelled.select("label", array_to_vector(F.array(*FEATURES)).alias("features")))
    rules = sorted(set().union(*[_paths(tree._java_obj.rootNode()) for tree in forest.trees]))
    held = F.array(*[_holds(rule).cast("double") for rule in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(
        written_table(labelled.select("label", held.alias("held")), "rules-held")
        .select("label", array_to_vector("held").alias("features")))
    return RuleEnsemble(float(lasso.intercept),
                        tuple((rule, float(w)) for rule, w in zip(rules, lasso.coefficients) if w))
