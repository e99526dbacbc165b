"""Strict and lenient parsing of the tick log's text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted by strict typing (surrounding white space is ignored).
STRICT_TIMESTAMP_PATTERN = r"^\s*(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s*$"
STRICT_DECIMAL_PATTERN = r"^\s*([+-]?\d+(?:\.\d+)?)\s*$"
STRICT_INTEGER_PATTERN = r"^\s*([+-]?\d+)\s*$"

# Shapes accepted by lenient parsing.
LENIENT_NUMBER_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"
LENIENT_TIMESTAMP_PATTERN = (
    r"^\s*(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:(?<=\.\d{6})\d*)?\s*$"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _matched(c: Column, pattern: str, dtype: str) -> Column:
    """The first regex group as ``dtype`` when the whole field matches, else NULL.

    ``regexp_extract`` gives the empty string when the field does not match,
    which is no number. The field is named once, so its regex runs once.
    """
    return F.regexp_extract(c, pattern, 1).try_cast(dtype)


def strict_timestamp(c: str | Column) -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss`` naming a real time; NULL otherwise."""
    return _matched(_col(c), STRICT_TIMESTAMP_PATTERN, "timestamp_ntz")


def strict_decimal(c: str | Column) -> Column:
    """Parse a plain decimal (optional sign, digits, optional point and digits) that a double can hold."""
    value = _matched(_col(c), STRICT_DECIMAL_PATTERN, "double")
    # Named once, as in ``_matched``: a condition on the value would parse it twice.
    return F.nullif(F.nullif(value, F.lit(float("inf"))), F.lit(float("-inf")))


def strict_int32(c: str | Column) -> Column:
    """Parse a plain integer (optional sign, digits) that fits in 32 bits."""
    return _matched(_col(c), STRICT_INTEGER_PATTERN, "int")


def lenient_number(c: str | Column) -> Column:
    """A number in decimal or exponent notation, else NULL; infinite where no double holds it (see ``finite``)."""
    return _matched(_col(c), LENIENT_NUMBER_PATTERN, "double")


def finite(c: str | Column) -> Column:
    """The number, or NULL for an infinite one."""
    c = _col(c)
    return F.when(F.abs(c) < float("inf"), c)


def lenient_timestamp(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or the ISO ``T`` form, with an optional fraction."""
    return _matched(_col(c), LENIENT_TIMESTAMP_PATTERN, "timestamp_ntz")


def code_of(c: str | Column, codes: dict[str, int]) -> Column:
    """Exact, case-sensitive lookup of a category's fixed code; NULL if unknown."""
    mapping = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, _col(c))


def md5_bucket(prefix: str, c: str | Column, modulus: int) -> Column:
    """First 8 hex digits of md5('<prefix>' || c) as an unsigned integer, mod ``modulus``."""
    digest = F.md5(F.concat(F.lit(prefix), _col(c).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % modulus


def day_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 of a zone-less timestamp, independent of the session zone."""
    ts = _col(ts)
    return (
        F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )
