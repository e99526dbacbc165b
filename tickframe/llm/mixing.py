"""Mix sources to target weights by systematic sampling.

Every document of a source is expected the same number of times: the source's
target over its size. Documents are laid end to end by that expectation, one
random offset is added, and a document is emitted once for each whole number
its stretch crosses. Laying them out by size keeps the words taken from a
source within about one document of its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.text_stats import word_count
from tickframe.session import written_table

SLOTS = 64
CLASSES_PER_DOUBLING = 8


def alternating_weights(docs: DataFrame, pattern: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source, weight): the weights of ``pattern``, repeating over the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in pattern])
    return docs.select("source").distinct().select("source", F.get(weights, place % len(pattern)).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Share the sizes' total out by weight, no source above ``max_repeats`` times its size.

    What a full source can't take goes to the others by weight until none is
    above its limit. In closed form: with the sources ordered by limit over
    weight, the common level is what the full ones leave, over the weight of
    the rest; the highest level that its own source can take is the answer.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    known = sizes.join(weights.select(F.col("source").alias("_named"), "weight"),
                       F.col("source").eqNullSafe(F.col("_named")), "left").select(
        "source", "source_size", limit.alias("limit"), F.coalesce("weight", F.lit(0.0)).alias("weight"))
    fills = Window.orderBy(F.try_divide("limit", "weight").asc_nulls_last(), F.col("source").asc_nulls_last())
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    rest = fills.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = fills.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = known.withColumn("level", F.try_divide(left, F.sum("weight").over(rest)))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    return level.withColumn("level", F.max(fits).over(everything)).select(
        "source", "source_size",
        F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.lit(0.0)).alias("target"))


def _key(source: Column) -> Column:
    """A join key that tells a null source from an empty one."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def mix(docs: DataFrame, weights: DataFrame, max_repeats: float = 3.0, seed: int = 0,
        row_col: str | None = None) -> DataFrame:
    """How often each document goes into the mix.

    ``docs`` has doc_id, text and source; ``weights`` has source and weight.
    Returns doc_id, source, size (words), source_size, target and ``copies``.
    Null texts and sources without a weight take no part: 0 words, 0 copies.
    Reruns agree, as the offset and the layout come from hashes. Where ids may
    be null or repeated, ``row_col`` names a column that numbers the rows; it is
    returned too, and tells ``emit`` which row each number of copies is for.

    The layout is by narrow size classes and hashed slots, so that the
    prefix sum runs over counts of (class, slot) cells, a bounded number per
    source, and each cell's documents are ranked in a task of their own.
    """
    number = [row_col] if row_col else []
    sized = written_table(docs.select("doc_id", *number, "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    placed = sized.select(
        "*", _key(F.col("source")).alias("key"),
        F.floor(F.log2(F.col("size") + 1) * CLASSES_PER_DOUBLING).cast("int").alias("class"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("int").alias("slot"))
    cells = placed.groupBy("key", "source", "class", "slot").agg(
        F.count("*").alias("n"), F.sum("size").alias("words"))
    totals = cells.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(totals, weights, max_repeats).select(
        _key(F.col("source")).alias("key"), "source_size", "target",
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("expected"))
    order = Window.partitionBy("key").orderBy("class", "slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.withColumn("start", F.coalesce(F.sum("n").over(order), F.lit(0))).join(targets, "key").select(
        "key", "class", "slot", "start", "source_size", "target", "expected")
    # Written: its size is then known, and a small one is broadcast.
    starts = written_table(starts, "mix-cells")
    rank = F.row_number().over(Window.partitionBy("key", "class", "slot").orderBy("size", "doc_id", *number))
    ranked = placed.withColumn("rank", rank).join(starts, ["key", "class", "slot"])
    # A multiple of 2^-20, so that whole-number expectations stay exact.
    offset = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    end = (F.col("start") + F.col("rank")) * F.col("expected") + offset
    begin = (F.col("start") + F.col("rank") - 1) * F.col("expected") + offset
    return ranked.select("doc_id", *number, "source", "size", "source_size", "target",
                         (F.floor(end) - F.floor(begin)).cast("long").alias("copies"))


def emit(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The mixed corpus: each document of ``docs`` as often as ``mixed`` says, with its own columns.

    ``id_col`` names a document in both. Rows that share an id can't be told
    apart, and each comes as often as the most frequent of them; number the
    rows and mix with ``row_col`` where that may happen.
    """
    copies = mixed.where("copies > 0").groupBy(F.col(id_col).alias("id")).agg(F.max("copies").alias("copies"))
    # The columns travel as one struct, so none can clash with the join's.
    found = docs.select(F.struct(*docs.columns).alias("document")).join(
        copies, F.col("document")[id_col].eqNullSafe(F.col("id")))
    return found.select("document", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("document.*")
