"""Grouped analytics over (enriched) ticks.

Every aggregate is a ``groupBy`` whose partial step runs before the shuffle,
so a hot symbol or event costs one partial row per map task, not its ticks.
Groups use the columns as written: case and white space count and NULL is a
group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickframe.operators.features import join_group_stats, mean_volatility, spread, with_momentum, with_volatility

EVENT_KEY = ["symbol", "market_event"]
FLOW_KEY = ["symbol", "order_flow"]
# Relative difference up to which two volatilities count as equal.
SAME = 1e-9


def weighted_bid(price: str = "bid_price", volume: str = "bid_volume"):
    """sum(price * volume) / sum(volume); NULL when the volume sum is 0."""
    return F.try_divide(F.sum(F.col(price) * F.col(volume)), F.sum(volume).cast("double"))


def weighted_avg_prices(ticks: DataFrame, by: list[str] = EVENT_KEY) -> DataFrame:
    """Per group: the volume-weighted mean bid and the plain mean ask."""
    return ticks.groupBy(*by).agg(
        weighted_bid().alias("weighted_avg_bid_price"),
        F.avg("ask_price").alias("avg_ask_price"),
    )


def event_metrics(ticks: DataFrame, by: list[str] = EVENT_KEY) -> DataFrame:
    """Per group: mean bid, mean ask and number of ticks."""
    return ticks.groupBy(*by).agg(
        F.avg("bid_price").alias("avg_bid_price"),
        F.avg("ask_price").alias("avg_ask_price"),
        F.count(F.lit(1)).alias("event_count"),
    )


def event_price_metrics(ticks: DataFrame, by: list[str] = EVENT_KEY) -> DataFrame:
    """Weighted and plain price metrics with the tick count, in one aggregate."""
    return ticks.groupBy(*by).agg(
        weighted_bid().alias("weighted_avg_bid_price"),
        F.avg("bid_price").alias("avg_bid_price"),
        F.avg("ask_price").alias("avg_ask_price"),
        F.count(F.lit(1)).alias("event_count"),
    )


def order_flow_distribution(ticks: DataFrame, by: list[str] = FLOW_KEY) -> DataFrame:
    """Number of ticks per symbol and order flow; a flow with no ticks has no row."""
    return ticks.groupBy(*by).agg(F.count(F.lit(1)).alias("count"))


def event_frequency(ticks: DataFrame, by: list[str] = EVENT_KEY) -> DataFrame:
    """Number of ticks per symbol and market event (the event-frequency bars)."""
    return ticks.groupBy(*by).agg(F.count(F.lit(1)).alias("count"))


def order_flow_share(distribution: DataFrame, within: list[str] = ["symbol"]) -> DataFrame:
    """Each flow's share of its symbol's ticks (the numbers behind the pie chart).

    The totals are an aggregate over the distribution, which has a handful of
    rows per symbol, joined back on the symbol.
    """
    totals = distribution.groupBy(*within).agg(F.sum("count").alias("_total"))
    out = join_group_stats(distribution, totals, within)
    return out.withColumn("share", F.col("count") / F.col("_total")).drop("_total")


def above_threshold():
    """Whether ``volatility`` exceeds ``threshold`` by more than rounding; a tick exactly on it doesn't."""
    return F.col("volatility") > F.col("threshold") * (1 + SAME)


def volatility_threshold(ticks: DataFrame, factor: float = 2.0, by: list[str] = ["symbol"]) -> DataFrame:
    """Per symbol: ``factor`` times the mean volatility (twice the population variance of the bid)."""
    return ticks.groupBy(*by).agg((F.lit(factor) * mean_volatility()).alias("threshold"))


def volatility_anomalies(ticks: DataFrame, factor: float = 2.0, by: list[str] = ["symbol"]) -> DataFrame:
    """Ticks whose volatility is strictly above their symbol's threshold, with momentum and volatility."""
    return with_volatility(with_momentum(ticks), by, factor).where(above_threshold()).drop("threshold")


def price_volatility_corr(enriched: DataFrame, x: str = "bid_price", y: str = "volatility",
                          by: list[str] = ["symbol"]) -> DataFrame:
    """Per symbol: Pearson correlation of ``x`` and ``y``.

    NULL for a single tick or a constant column. A volatility that varies by
    no more than the rounding of its symbol's mean counts as constant, as with
    two different bids. Clamped to [-1, 1] against rounding.
    """
    sxy = F.regr_sxy(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    rounding = SAME * F.max(F.abs(y)) + 1e-14 * F.sqrt(F.max(F.abs(y))) * F.max(F.abs(x))
    varies = (F.min(x) < F.max(x)) & (F.max(y) - F.min(y) > rounding) & (sxx > 0) & (syy > 0)
    # Clamped only where there is a value, as least and greatest skip nulls.
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sxy / (F.sqrt(sxx) * F.sqrt(syy))))
    return enriched.groupBy(*by).agg(F.when(varies, r).alias("correlation"))


def volatility_histogram(anomalies: DataFrame, bins: int = 50, by: list[str] = ["symbol"]) -> DataFrame:
    """Per symbol, a ``bins``-bin equal-width histogram of volatility, empty bins included.

    Bin edges come from a per-symbol min/max aggregate; every bin row is
    generated from that small table, and the counts are one more aggregate.
    A symbol whose values are all equal gets one bin holding all rows.
    """
    stats = anomalies.groupBy(*by).agg(F.min("volatility").alias("_lo0"), F.max("volatility").alias("_hi0"))
    stats = stats.withColumn("_w", (F.col("_hi0") - F.col("_lo0")) / bins)
    binned = join_group_stats(anomalies.select(*by, "volatility"), stats, by)
    raw_bin = F.floor((F.col("volatility") - F.col("_lo0")) / F.col("_w")).cast("int") + 1
    bin_col = F.when(F.col("_w") == 0, F.lit(1)).otherwise(F.least(F.lit(bins), raw_bin))
    counts = binned.groupBy(*by, bin_col.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    n_bins = F.when(F.col("_w") == 0, F.lit(1)).otherwise(F.lit(bins))
    grid = stats.select(*by, "_lo0", "_w", F.explode(F.sequence(F.lit(1), n_bins)).alias("bin"))
    cond = [grid[k].eqNullSafe(counts[k]) for k in by] + [grid["bin"] == counts["bin"]]
    out = grid.join(counts, on=cond, how="left")
    return out.select(
        *[grid[k] for k in by],
        grid["bin"].cast("int").alias("bin"),
        (grid["_lo0"] + (grid["bin"] - 1) * grid["_w"]).alias("lo"),
        (grid["_lo0"] + grid["bin"] * grid["_w"]).alias("hi"),
        F.coalesce(counts["count"], F.lit(0)).cast("bigint").alias("count"),
    )


def anomaly_share_by_event(ticks: DataFrame, factor: float = 2.0, by: list[str] = EVENT_KEY) -> DataFrame:
    """Per symbol and event: ticks, volatility anomalies among them and their share."""
    flagged = with_volatility(ticks, ["symbol"], factor)
    is_anomaly = above_threshold().cast("bigint")
    out = flagged.groupBy(*by).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.coalesce(F.sum(is_anomaly), F.lit(0)).alias("anomalies"),
    )
    return out.withColumn("share", F.col("anomalies") / F.col("ticks"))


def spread_summary(ticks: DataFrame, by: list[str] = EVENT_KEY) -> DataFrame:
    """Per symbol and event: tick count and mean, least and greatest spread."""
    s = spread()
    return ticks.groupBy(*by).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.avg(s).alias("avg_spread"),
        F.min(s).alias("min_spread"),
        F.max(s).alias("max_spread"),
    )


def daily_symbol_summary(ticks: DataFrame) -> DataFrame:
    """Per symbol and calendar day of the tick's own timestamp: activity and price summary."""
    return ticks.groupBy("symbol", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"),
        weighted_bid().alias("weighted_avg_bid_price"),
        F.avg("ask_price").alias("avg_ask_price"),
        F.avg(spread()).alias("avg_spread"),
        F.min("bid_price").alias("min_bid"),
        F.max("bid_price").alias("max_bid"),
    )


def liquidity_profile(ticks: DataFrame) -> DataFrame:
    """Per symbol and hour of day: ticks, exact median spread and quoted volumes.

    The median is found without gathering any group's spreads in one place:
    ticks are first counted per (symbol, hour, spread) with a map-side partial
    aggregate, so a hot symbol costs one row per distinct spread, not one per
    tick. A running count over those rows, ordered by spread, then names the
    spreads at the middle position(s); the window sort spills to disk when a
    group has many distinct spreads. For an even count the median is the mean
    of the two middle spreads. NULL spreads count as ticks but not toward the
    median.
    """
    key = ["symbol", "hour"]
    s = spread()
    counted = ticks.groupBy("symbol", F.hour("timestamp").alias("hour"), s.alias("spread")).agg(
        F.count(F.lit(1)).alias("_ticks"),
        F.sum("bid_volume").alias("_bid_volume"),
        F.sum("ask_volume").alias("_ask_volume"),
    )
    n = F.when(F.col("spread").isNotNull(), F.col("_ticks")).otherwise(F.lit(0))
    ordered = Window.partitionBy(*key).orderBy("spread").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*key)
    ranked = counted.select(
        "*",
        F.sum(n).over(ordered).alias("_upto"),
        n.alias("_n"),
        F.sum(n).over(whole).alias("_valid"),
    )
    # 1-based positions of the lower and upper middle spread.
    lower = F.floor((F.col("_valid") + 1) / 2)
    upper = F.floor(F.col("_valid") / 2) + 1

    def covers(pos):
        return (F.col("_upto") - F.col("_n") < pos) & (pos <= F.col("_upto"))

    return ranked.groupBy(*key).agg(
        F.sum("_ticks").alias("ticks"),
        ((F.sum(F.when(covers(lower), F.col("spread"))) + F.sum(F.when(covers(upper), F.col("spread")))) / 2)
        .alias("median_spread"),
        F.sum("_bid_volume").alias("total_bid_volume"),
        F.sum("_ask_volume").alias("total_ask_volume"),
    )


def time_bucket(width: str = "1 minute", ts: str = "timestamp"):
    """Start of the ``width`` bucket holding the row's own time; each day's buckets start at midnight."""
    midnight = F.to_date(ts).cast("timestamp_ntz")
    since = F.unix_micros(F.lit("1970-01-01 00:00:00Z").cast("timestamp") + F.expr(f"INTERVAL {width}"))
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    full = F.floor(seconds.cast("long") * 1_000_000 / since) * since
    return midnight + F.make_dt_interval(secs=(full / 1_000_000).cast("decimal(18,6)"))


def avg_ask_over_time(ticks: DataFrame, width: str = "1 minute") -> DataFrame:
    """Per symbol and time bucket with ticks: mean ask and tick count."""
    return ticks.groupBy("symbol", time_bucket(width).alias("bucket_start")).agg(
        F.avg("ask_price").alias("avg_ask_price"),
        F.count(F.lit(1)).alias("ticks"),
    )


def event_frequency_over_time(ticks: DataFrame, width: str = "1 minute") -> DataFrame:
    """Per symbol, time bucket and market event: number of ticks."""
    return ticks.groupBy("symbol", time_bucket(width).alias("bucket_start"), "market_event").agg(
        F.count(F.lit(1)).alias("count")
    )


def volatility_top_decile_approx(enriched: DataFrame, fraction: float = 0.9, accuracy: int = 10000) -> DataFrame:
    """Per symbol, the ticks above an approximate ``fraction`` quantile of volatility.

    ``percentile_approx`` keeps a bounded sketch per symbol and merges the
    sketches of partial aggregates, so a hot symbol never gathers its values
    in one place. With accuracy ``a`` the cut's rank is within n / a of the
    exact one.
    """
    cuts = enriched.groupBy("symbol").agg(
        F.percentile_approx("volatility", fraction, accuracy).alias("threshold")
    )
    out = join_group_stats(enriched.select("seq", "symbol", "volatility"), cuts, ["symbol"])
    return out.where(F.col("volatility") > F.col("threshold"))


def ml_input_table(enriched: DataFrame) -> DataFrame:
    """Every enriched tick with its group's weighted price and event metrics attached."""
    metrics = event_price_metrics(enriched)
    return join_group_stats(enriched, metrics, EVENT_KEY)


