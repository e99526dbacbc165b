"""Column expressions that measure whole texts; built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = (" ", "\t", "\n", "\x0b", "\x0c", "\r")
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5


def word_list(text: Column) -> Column:
    """The words of a text, in order; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    return F.size(word_list(text)).cast("long")


def without_white_space(text: Column) -> Column:
    """The text without its white space; a plain search per character is much cheaper than a pattern."""
    bare = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE:
        bare = F.replace(bare, F.lit(char), F.lit(""))
    return bare


def _count(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", "")).cast("long")


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and the counts the quality operators judge by.

    ``n_repeat_words`` counts the words inside five-word windows that occur
    at least twice in the text, first occurrence included. Windows are
    compared by 64-bit hash within one text: sorting (hash, position) pairs
    puts equal windows side by side, so a text costs n log n, not n squared.
    A null text counts as empty; all counts are then 0.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = docs.select(F.col(id_col), text.alias("text"), word_list(text).alias("words"))
    span = range(REPEAT_WINDOW)
    starts = F.when(
        F.size("words") >= REPEAT_WINDOW,
        F.sequence(F.lit(0), F.size("words") - REPEAT_WINDOW),
    ).otherwise(F.array().cast("array<int>"))
    windows = words.withColumn("windows", F.sort_array(F.transform(
        starts,
        lambda i: F.struct(F.xxhash64(*[F.get("words", i + k) for k in span]).alias("h"), i.alias("p")),
    )))

    def twin(i: Column) -> Column:
        return F.get("windows", i)["h"]

    repeated = windows.withColumn("repeated", F.sort_array(F.transform(
        F.filter("windows", lambda w, i: F.coalesce(twin(i - 1) == w["h"], F.lit(False))
                 | F.coalesce(twin(i + 1) == w["h"], F.lit(False))),
        lambda w: w["p"],
    )))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(without_white_space(line)) > 0)
    # Each repeated window adds its words up to the start of the next one.
    added = F.transform("repeated", lambda p, i: F.least(
        F.lit(REPEAT_WINDOW), F.coalesce(F.get("repeated", i + 1) - p, F.lit(REPEAT_WINDOW))))
    return repeated.withColumn("lines", lines).select(
        id_col,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count(F.col("text"), SYMBOLS).alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(added, F.lit(0), lambda total, n: total + n).cast("long").alias("n_repeat_words"),
        _count(F.col("text"), r"\p{Lu}").alias("n_capitals"),
        (F.length("text") - F.length(F.replace(F.col("text"), F.lit("!"), F.lit("")))).cast("long").alias("n_shouts"),
    )
