"""Per-tick derived columns: momentum, volatility, spread and what-if shocks.

``momentum`` and ``volatility`` keep the project's own definitions, which are
not the usual financial measures: momentum is the bid minus the ask on the
same row (the negated spread), and volatility is the squared distance of a
bid from the mean bid of all of its symbol's ticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.parsing import md5_bucket
from tickframe.session import written_table


def join_group_stats(df: DataFrame, stats: DataFrame, by: list[str]) -> DataFrame:
    """Attach one row of per-group statistics to every row of its group.

    ``stats`` has one row per key, so its size is the number of groups, not
    the number of ticks. They are written first, so that Spark knows their
    size: a short table is broadcast and the ticks stay where they are. A long
    one is joined by a shuffle, and adaptive execution splits a hot key's
    partition (only the one stats row of that key is copied). Keys match NULL
    to NULL.
    """
    renamed = written_table(stats.select(*[F.col(k).alias(f"_key_{k}") for k in by],
                                         *[c for c in stats.columns if c not in by]), "group-stats")
    cond = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in by]
    joined = df.join(renamed, on=cond, how="left")
    return joined.drop(*[f"_key_{k}" for k in by])


def with_momentum(ticks: DataFrame) -> DataFrame:
    """``momentum = bid_price - ask_price`` on the same row."""
    return ticks.withColumn("momentum", F.col("bid_price") - F.col("ask_price"))


def mean_volatility() -> Column:
    """A group's mean volatility, which is the population variance of its bids."""
    return F.var_pop("bid_price")


def with_volatility(ticks: DataFrame, by: list[str] | None = None, threshold_factor: float | None = None) -> DataFrame:
    """``volatility = (bid_price - m)^2`` with ``m`` the mean bid of the row's group (default: its symbol).

    With ``threshold_factor``, also ``threshold``: that many times the group's
    mean volatility, from the same aggregate and join.
    """
    by = by or ["symbol"]
    stats = [F.avg("bid_price").alias("_mean_bid")]
    if threshold_factor is not None:
        stats.append((F.lit(threshold_factor) * mean_volatility()).alias("threshold"))
    out = join_group_stats(ticks, ticks.groupBy(*by).agg(*stats), by)
    d = F.col("bid_price") - F.col("_mean_bid")
    return out.withColumn("volatility", d * d).drop("_mean_bid")


def enrich(ticks: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Typed ticks with ``momentum`` and ``volatility``."""
    return with_volatility(with_momentum(ticks), by)


def spread(c_ask: str = "ask_price", c_bid: str = "bid_price") -> Column:
    """The bid-ask spread, ask minus bid; negative for a crossed quote."""
    return F.col(c_ask) - F.col(c_bid)


def bid_ask_spread(ticks: DataFrame) -> DataFrame:
    """The spread of every tick."""
    return ticks.select("seq", "symbol", "timestamp", spread().alias("spread"))


def default_shock_rows(seq: str = "seq", salt: str = "shock:", one_in: int = 10) -> Column:
    """About one row in ``one_in``, chosen reproducibly by an MD5 hash of the seq."""
    return md5_bucket(salt, F.col(seq), one_in) == 0


def _scaled_cents(price: Column, factor_tenths: int) -> Column:
    """``price`` rounded half-up to cents, times ``factor_tenths / 10``, rounded half-up to cents, exactly.

    A double of 10^15 or more has no cents, so it is only multiplied.
    """
    has_cents = F.abs(price) < 1e15
    cents = (F.round(F.when(has_cents, price).cast("decimal(38,18)"), 2) * 100).cast("decimal(30,0)")
    scaled = F.floor((cents * factor_tenths + 5) / 10).cast("decimal(30,0)")
    return F.when(has_cents, (scaled / 100).cast("double")).otherwise(price * factor_tenths / 10)


def price_shock(
    ticks: DataFrame,
    where: Column | None = None,
    up_tenths: int = 11,
    down_tenths: int = 9,
) -> DataFrame:
    """What-if repricing: on chosen rows, SPIKE prices times 1.1 and DROP prices times 0.9, in whole cents.

    The factors are given in tenths (11 for 1.1, 9 for 0.9) so that the
    arithmetic is exact decimal arithmetic: cents times the factor, plus 5,
    integer-divided by 10. Other rows keep their prices.
    """
    chosen = default_shock_rows() if where is None else where
    event = F.col("market_event")
    spike = chosen & (event == "SPIKE")
    drop = chosen & (event == "DROP")
    spike = F.coalesce(spike, F.lit(False))
    drop = F.coalesce(drop, F.lit(False))

    def reprice(c: str) -> Column:
        return (
            F.when(spike, _scaled_cents(F.col(c), up_tenths))
            .when(drop, _scaled_cents(F.col(c), down_tenths))
            .otherwise(F.col(c))
        )

    return ticks.select(
        "seq",
        "symbol",
        "market_event",
        reprice("bid_price").alias("bid_price"),
        reprice("ask_price").alias("ask_price"),
        (spike | drop).alias("shocked"),
    )
