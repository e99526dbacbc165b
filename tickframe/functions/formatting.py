"""Rendering ticks as wire text: JSON records and CSV lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickframe.schema import TICK_FIELDS, TIMESTAMP_TEXT_FORMAT


def json_record(fields: list[str] = TICK_FIELDS) -> Column:
    """Compact JSON object of the given string columns, in order; NULL fields are left out."""
    return F.to_json(F.struct(*[F.col(f).cast("string").alias(f) for f in fields]))


def shortest_double_text(c: str | Column, max_digits: int = 17) -> Column:
    """Shortest fixed-point text with at least one fractional digit that reads back to the same double.

    So 150 gives ``150.0``, 123.5 ``123.5`` and 123.45 ``123.45``. A double has
    only one text of up to 15 digits, so a plain cast that gives one is right.
    Otherwise 1, 2, ... fractional digits are tried, and the first rendering
    that round-trips is kept.
    """
    c = F.col(c) if isinstance(c, str) else c
    plain = F.regexp_extract(c.cast("string"), r"^(?=.{3,16}$)-?\d+\.(?:0|\d*[1-9])$", 0)
    # Rarely needed, so kept short rather than fast: long generated code would slow down every row.
    texts = F.transform(F.sequence(F.lit(1), F.lit(max_digits)), lambda digits: F.printf(F.concat(F.lit("%."), digits.cast("string"), F.lit("f")), c))
    tried = F.get(F.filter(texts, lambda text: text.cast("double") == c), F.lit(0))
    return F.when(c.isNotNull(), F.coalesce(F.nullif(plain, F.lit("")), tried, c.cast("string")))


def csv_field(c: Column) -> Column:
    """One CSV field: quoted with doubled quotes when it holds a comma, quote or line break; NULL is empty."""
    quoted = F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(c.rlike('[,"\\r\\n]'), quoted).otherwise(c)


def csv_record(fields: list[str]) -> Column:
    """The given text columns as one CSV record."""
    # Most records need no quotes, which one look at all fields tells.
    special = F.concat_ws("|", *fields).rlike('[,"\\r\\n]')
    return F.when(special, F.concat_ws(",", *[csv_field(F.col(name)) for name in fields])).otherwise(
        F.concat_ws(",", *[F.coalesce(name, F.lit("")) for name in fields]))


def typed_csv_line() -> Column:
    """The feed's CSV line of a typed tick, fields in header order, without line break."""
    parts = [
        F.date_format("timestamp", TIMESTAMP_TEXT_FORMAT),
        shortest_double_text("bid_price"),
        shortest_double_text("ask_price"),
        F.col("bid_volume").cast("string"),
        F.col("ask_volume").cast("string"),
    ]
    # Times and numbers need no quotes; only a missing one becomes an empty field.
    return F.concat_ws(",", *[F.coalesce(p, F.lit("")) for p in parts], csv_field(F.col("order_flow")), csv_field(F.col("market_event")))
