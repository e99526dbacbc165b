"""Quality filtering by weak supervision.

Each rule looks at one side of a text and votes good (1) or bad (-1), or
abstains (0). No vote decides alone: expectation-maximisation estimates, from
all documents' votes and without labels, how each rule votes on good and on
bad texts, and a document is kept when its posterior probability of being
good is at least one half.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.session import written_table


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


# Name: (votes bad when, votes good when), over the columns of text_stats.with_statistics.
RULES: dict[str, tuple[Column, Column]] = {}


def _rules() -> dict[str, tuple[Column, Column]]:
    """Built on first use, as columns need a running session."""
    if not RULES:
        symbols, capitals = _share("n_symbols", "word_chars"), _share("n_capitals", "word_chars")
        length, shouts = _share("word_chars", "n_words"), _share("n_shouts", "n_words")
        lines, repeats = _share("n_dup_lines", "n_lines"), _share("n_repeat_words", "n_words")
        RULES.update({
            "symbols": (symbols > 0.03, symbols < 0.005),
            "capitals": (capitals > 0.25, capitals < 0.1),
            "shouts": (shouts > 0.2, shouts < 0.02),
            "word_length": (((length < 3.5) | (length > 7)) & (F.col("n_words") >= 20), length.between(4.4, 6)),
            "lines": ((lines > 0.3) & (F.col("n_dup_lines") >= 3), lines < 0.1),
            "repeats": (repeats > 0.2, repeats < 0.05),
        })
    return RULES


def votes(stats: DataFrame) -> DataFrame:
    """``stats`` with a ``votes`` array, one vote per rule."""
    return stats.withColumn("votes", F.array(*[
        F.when(bad, -1).when(good, 1).otherwise(0) for bad, good in _rules().values()]))


def _posterior(model: dict) -> Column:
    """Probability of a good text, given ``votes``."""
    odds = F.lit(log(model["good"] / (1 - model["good"])))
    for k, (up, down) in enumerate(model["weights"]):
        vote = F.get("votes", F.lit(k))
        odds = odds + F.when(vote == 1, up).when(vote == -1, down).otherwise(0.0)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))


def fit(voted: DataFrame, rounds: int = 30, tolerance: float = 1e-5) -> dict:
    """Estimate the share of good texts and each rule's log-odds weights by expectation-maximisation.

    The votes are first counted by pattern, of which there are at most three
    to the number of rules; each round is one small aggregate over those
    counts. It starts from the belief that a text with any bad vote is bad.
    That belief keeps counting as much as the data do: texts are bad in
    unlike ways, and free estimates would settle on the commonest way alone.
    """
    patterns = written_table(voted.groupBy("votes").agg(F.count("*").alias("n")), "vote-patterns")
    n_rules = len(_rules())
    good = F.when(F.array_contains("votes", -1), 0.02).otherwise(0.98)
    model, belief = {"good": 0.5, "weights": [(0.0, 0.0)] * n_rules}, None
    for _ in range(rounds):
        weighed = patterns.select("votes", (good * F.col("n")).alias("g"), ((1 - good) * F.col("n")).alias("b"))
        sums = [F.sum(side).alias(side) for side in "gb"]
        for k in range(n_rules):
            for vote in (1, -1):
                cast = F.get("votes", F.lit(k)) == vote
                sums += [F.sum(F.when(cast, F.col(side)).otherwise(0.0)).alias(f"{side}{k}{vote}") for side in "gb"]
        s = {name: value or 0.0 for name, value in weighed.agg(*sums).first().asDict().items()}
        belief = belief or s
        s = {name: (value + belief[name]) / 2 for name, value in s.items()}

        def weight(k: int, vote: int) -> float:
            # One more vote of either kind for each class keeps rare votes finite.
            rate = {side: (s[f"{side}{k}{vote}"] + 1) / (s[f"{side}{k}1"] + s[f"{side}{k}-1"] + 2) for side in "gb"}
            return log(rate["g"] / rate["b"])

        before, model = model, {
            "good": (s["g"] + 1) / (s["g"] + s["b"] + 2),
            "weights": [(weight(k, 1), weight(k, -1)) for k in range(n_rules)]}
        good = _posterior(model)
        if abs(model["good"] - before["good"]) < tolerance:
            break
    return model


def judge(stats: DataFrame, min_words: int = 10, max_repeat_percent: int = 20, keep_from: float = 0.5) -> DataFrame:
    """``stats`` with base_failed, good_probability and kept.

    Texts of fewer than ``min_words`` words, or with more repeated words than
    ``max_repeat_percent``, fail outright; so do null and empty texts.
    """
    voted = written_table(votes(stats), "votes")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (voted.withColumn("good_probability", _posterior(fit(voted)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("good_probability") >= keep_from))
            .drop("votes"))
