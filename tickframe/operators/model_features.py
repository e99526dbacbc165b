"""Model features built from the model frame, as plain DataFrame expressions.

The steps follow the model's feature pipeline: number each category code by
falling frequency, one-hot encode the indexes dropping the last slot,
assemble prices, volumes and both one-hot blocks into one vector, and divide
every slot by its sample standard deviation without centring.

Vectors are ``array<double>`` columns, so every step stays a built-in
expression; ``to_ml_vector`` turns them into MLlib vectors for the
estimators. The statistics behind the steps (code counts, slot deviations)
are aggregates whose partial step runs before the shuffle. Their results are
tiny and of bounded size: the category columns hold at most the three fixed
codes, a mean fill value and NULL, and a vector has four numeric slots plus
fewer slots than categories.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickframe.functions.formatting import shortest_double_text
from tickframe.functions.parsing import md5_bucket
from tickframe.operators.cleaning import NUMERIC_FIELDS
from tickframe.schema import MARKET_EVENT_CODES, ORDER_FLOW_CODES

CATEGORY_COLUMNS = ["order_flow", "market_event"]


def category_index(frame: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Per category column and distinct value: its count and its index by falling frequency.

    Index 0.0 is the most frequent value; ties are ordered by the value's
    shortest decimal text with a fractional digit, ascending as strings,
    which is how a string indexer orders the text of numeric codes.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])
    )
    counts = (
        frame.select(pairs.alias("_p"))
        .select("_p.column", "_p.value")
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    order = Window.partitionBy("column").orderBy(F.col("count").desc(), shortest_double_text("value").asc_nulls_first())
    return counts.withColumn("index", (F.row_number().over(order) - 1).cast("double"))


def known_codes(frame: DataFrame) -> DataFrame:
    """The frame with NULL for category values that are no fixed code, such as means that filled a gap.

    A mean that equals a fixed code counts as that code.
    """
    fixed = {"order_flow": ORDER_FLOW_CODES, "market_event": MARKET_EVENT_CODES}
    return frame.withColumns({c: F.when(F.col(c).isin([float(v) for v in codes.values()]), F.col(c))
                              for c, codes in fixed.items()})


def _index_lookup(index: DataFrame, column: str) -> DataFrame:
    """value -> index and one-hot vector of one column."""
    per_column = Window.partitionBy("column")
    return (
        index.where(F.col("column") == column)
        .withColumn("_k", F.count(F.lit(1)).over(per_column))
        .select(
            F.col("value").alias(f"_{column}_value"),
            F.col("index").alias(f"{column}_index"),
            one_hot("index", "_k").alias(f"{column}_onehot"),
        )
    )


def one_hot(index_col: str | Column, categories: str | Column) -> Column:
    """``categories - 1`` slots; slot i is 1.0 when the index is i. Fails for a single category."""
    idx = F.col(index_col) if isinstance(index_col, str) else index_col
    k = F.col(categories) if isinstance(categories, str) else categories
    slots = F.transform(F.sequence(F.lit(0), k - 2), lambda i: F.when(idx == i, 1.0).otherwise(0.0))
    return F.when(k < 2, F.raise_error(F.lit("one-hot encoding needs at least two categories"))).otherwise(slots)


def with_one_hot(frame: DataFrame, index: DataFrame | None = None,
                 columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """The frame with ``<c>_index`` and ``<c>_onehot`` for each category column.

    The lookup tables hold a handful of rows (see the module note), so they
    are broadcast and the ticks are never shuffled for the join. They hold the
    vectors too: each is built once per category, not once per tick.
    """
    index = category_index(frame, columns) if index is None else index
    out = frame
    for c in columns:
        lookup = F.broadcast(_index_lookup(index, c))
        out = out.join(lookup, F.col(c).cast("double").eqNullSafe(F.col(f"_{c}_value")), "left")
        out = out.drop(f"_{c}_value")
    return out


def one_hot_features(frame: DataFrame) -> DataFrame:
    """seq, both indexes and both one-hot vectors."""
    out = with_one_hot(frame)
    return out.select("seq", "order_flow_index", "market_event_index", "order_flow_onehot", "market_event_onehot")


def assembled(numeric: list[str] = NUMERIC_FIELDS, blocks: list[str] = ["order_flow_onehot", "market_event_onehot"]) -> Column:
    """Numeric columns as slots, followed by the one-hot blocks, as one array of doubles."""
    head = F.array(*[F.col(c).cast("double") for c in numeric])
    return F.concat(head, *[F.col(b) for b in blocks])


def with_features(frame: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """The frame with indexes, one-hot vectors and the assembled ``features``."""
    return with_one_hot(frame, index).withColumn("features", assembled())


def assembled_features(frame: DataFrame) -> DataFrame:
    return with_features(frame).select("seq", "features")


def feature_scale_factors(featured: DataFrame, features: str = "features") -> DataFrame:
    """Per slot (0-based), the sample standard deviation over all rows.

    ``posexplode`` turns each vector into slot rows inside the scan stage and
    the partial aggregate folds them to one row per slot and task before the
    shuffle. A constant slot gives 0, fewer than two rows NULL.
    """
    slots = featured.select(F.posexplode(features).alias("slot", "_x"))
    std = F.stddev_samp("_x")
    return slots.groupBy("slot").agg(
        F.when(F.count("_x") >= 2, F.coalesce(std, F.lit(0.0))).alias("std")
    ).select(F.col("slot").cast("int").alias("slot"), "std")


def factors_row(factors: DataFrame) -> DataFrame:
    """The slot deviations as one row holding an array in slot order."""
    return factors.agg(
        F.transform(F.array_sort(F.collect_list(F.struct("slot", "std"))), lambda s: s["std"]).alias("_stds")
    )


def scale(features: str | Column, stds: str | Column) -> Column:
    """Each slot divided by its deviation; 0.0 where the deviation is 0. Not centred."""
    x = F.col(features) if isinstance(features, str) else features
    s = F.col(stds) if isinstance(stds, str) else stds
    return F.transform(x, lambda v, i: F.when(s[i] == 0, F.lit(0.0)).otherwise(v / s[i]))


def with_scaled(featured: DataFrame, factors: DataFrame | None = None, out: str = "scaled_features") -> DataFrame:
    """Adds ``out``; the slot deviations are one scalar subquery, evaluated once."""
    factors = feature_scale_factors(featured) if factors is None else factors
    with_stds = featured.withColumn("_stds", factors_row(factors).scalar())
    return with_stds.withColumn(out, scale("features", "_stds")).drop("_stds")


def scaled_features(featured: DataFrame) -> DataFrame:
    return with_scaled(featured).select("seq", "scaled_features")


def flow_label(featured: DataFrame) -> DataFrame:
    """The label is the tick's own order-flow index; class_code is the code it stands for."""
    return featured.select("seq", F.col("order_flow_index").alias("label"), F.col("order_flow").alias("class_code"))


def split_of(seq: str | Column = "seq", seed: int = 1234, test_percent: int = 20) -> Column:
    """'test' or 'train' from a seeded MD5 hash of the seq; independent of partitioning."""
    bucket = md5_bucket(f"{seed}:", seq, 100)
    return F.when(bucket >= 100 - test_percent, F.lit("test")).otherwise(F.lit("train"))


def train_test_split(ticks: DataFrame, seed: int = 1234, test_percent: int = 20) -> DataFrame:
    return ticks.select("seq", split_of("seq", seed, test_percent).alias("split"))


def model_feature_table(frame: DataFrame, seed: int = 1234, index: DataFrame | None = None,
                        factors: DataFrame | None = None) -> DataFrame:
    """Features, scaled features, label and split of every row of the model frame.

    ``index`` and ``factors`` are category numbers and slot deviations fitted
    before; without them, they are fitted on ``frame``.
    """
    featured = with_features(frame, index)
    scaled = with_scaled(featured, factors)
    return scaled.select(
        "seq",
        "features",
        "scaled_features",
        F.col("order_flow_index").alias("label"),
        split_of("seq", seed).alias("split"),
    )


def to_ml_vector(c: str | Column) -> Column:
    """An ``array<double>`` column as an MLlib dense vector."""
    return array_to_vector(F.col(c) if isinstance(c, str) else c)
