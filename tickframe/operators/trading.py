"""Trades and orders against the quotes: spreads paid, order costs, price moves after events, and bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.parsing import day_seconds
from tickframe.operators.asof import standing, totals_at
from tickframe.operators.features import join_group_stats
from tickframe.operators.metrics import time_bucket

# Prices and costs that differ by less count as equal.
SAME = 1e-6


def counted_trades(trades: DataFrame) -> DataFrame:
    """Trades with a finite price and a volume, both above 0."""
    return trades.where((F.col("price") > 0) & (F.col("price") < float("inf")) & ~F.isnan("price") & (F.col("volume") > 0))


def mid_quotes(ticks: DataFrame, *also: str) -> DataFrame:
    """The middle between bid and ask of every tick, with the columns ``also`` named."""
    return ticks.select("seq", "symbol", "timestamp", *also, ((F.col("bid_price") + F.col("ask_price")) / 2).alias("mid"))


def trade_quote_match(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each counted trade with the quote that stood when it happened, its effective spread and who started it.

    ``quotes`` are mid quotes. The effective spread is twice the distance from
    the middle. A buyer started a trade above it, a seller one below it.
    """
    matched = standing(counted_trades(trades).select("trade_id", "symbol", "traded_at", "price", "volume"),
                       quotes, ["symbol"], "traded_at", ["seq", "mid"])
    off = F.col("price") - F.col("mid_price")
    return matched.select("*", F.col("quote.seq").alias("quote_seq"), F.col("quote.mid").alias("mid_price")).drop(
        "quote").withColumns({
            "effective_spread": F.when(F.abs(off) <= SAME, 0.0).otherwise(2 * F.abs(off)),
            "aggressor": F.when(off > SAME, "BUY").when(off < -SAME, "SELL")})


def _money(whole: bool) -> Column:
    """Price times volume in two parts, whole units and the rest, so that differences of long sums stay exact."""
    value = F.col("price") * F.col("volume")
    units = F.coalesce(value.try_cast("decimal(28,0)"), F.lit(0).cast("decimal(28,0)"))
    return units if whole else value - units.cast("double")


def order_cost_report(orders: DataFrame, trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """What each order's executions cost against the quote at placing and the market's average price.

    The market's average covers all trades of the symbol from placing to the
    order's last fill. It is the difference of running totals at both ends, so an
    order that stays open for weeks costs no more than one filled at once.
    """
    trades = counted_trades(trades)
    fills = trades.where("order_id IS NOT NULL").groupBy("order_id").agg(
        F.count("*").alias("fills"), F.sum("volume").alias("filled_volume"),
        (F.sum(F.col("price") * F.col("volume")) / F.sum("volume")).alias("avg_fill_price"),
        F.max("traded_at").alias("last_fill"))
    filled = standing(orders.select("order_id", "symbol", "side", "placed_at"), quotes, ["symbol"], "placed_at",
                      ["mid"]).join(fills, "order_id", "left")
    # Both ends of an order's span, where there is one.
    ends = filled.where("last_fill >= placed_at").select("order_id", "symbol", F.inline(F.array(
        F.struct(F.col("placed_at").alias("at"), F.lit(False).alias("is_end")),
        F.struct(F.col("last_fill").alias("at"), F.lit(True).alias("is_end")))))
    totals = totals_at(ends, trades, ["symbol"], "at",
                       {"units": _money(True), "rest": _money(False), "traded": F.col("volume")}, "is_end", "traded_at")

    def between(name: str) -> Column:
        return F.sum(F.when(F.col("is_end"), F.col(name)).otherwise(-F.col(name)))

    market = totals.groupBy("order_id").agg(
        ((between("units").cast("double") + between("rest")) / between("traded")).alias("market_vwap"))
    side = F.upper(F.regexp_replace("side", r"^\s+|\s+$", ""))
    cost = 10000 * (F.col("avg_fill_price") - F.col("arrival_mid")) / F.when(F.col("arrival_mid") > 0, F.col("arrival_mid"))
    cost = F.when(side == "BUY", cost).when(side == "SELL", -cost)
    return filled.join(market, "order_id", "left").withColumn("arrival_mid", F.col("quote.mid")).select(
        "order_id", "symbol", F.coalesce("fills", F.lit(0)).alias("fills"),
        F.coalesce("filled_volume", F.lit(0)).alias("filled_volume"), "avg_fill_price", "arrival_mid", "market_vwap",
        F.when(F.abs(cost) < SAME, 0.0).otherwise(cost).alias("slippage_bps"))


def event_price_impact(ticks: DataFrame, horizons: tuple[int, ...] = (1, 5, 10), block_seconds: int = 4 * 3600) -> DataFrame:
    """How far prices have moved some minutes after ticks of each market event, per symbol.

    ``ticks`` are mid quotes with their ``market_event``. The price some minutes
    later is the quote standing then. Ticks too close to the end of their
    symbol's log, or without a positive price, don't count for that horizon.

    That quote is the tick itself or a later one, so a block of time needs no
    more than its own ticks and those within the longest horizon after it. One
    sort per block serves all horizons.
    """
    second = day_seconds("timestamp")
    first, own = (F.floor(at / block_seconds) for at in (second - 60 * max(horizons), second))
    blocks = ticks.select("symbol", "market_event", "timestamp", "seq", "mid", own.alias("_own"),
                          F.explode(F.sequence(first, own)).alias("_block"))

    def standing_after(minutes: int) -> Column:
        return F.expr("max(struct(timestamp, seq, mid)) OVER (PARTITION BY symbol, _block ORDER BY timestamp "
                      f"RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '{minutes}' MINUTE FOLLOWING)")["mid"]

    later = blocks.select("*", *[standing_after(h).alias(f"_later_{h}") for h in horizons]).where("_block = _own AND mid > 0")
    ends = ticks.groupBy("symbol").agg(F.max("timestamp").alias("last_tick"))
    asked = join_group_stats(later.drop("seq", "_block", "_own"), ends, ["symbol"])

    def moves(minutes: int) -> Column:
        counts = F.col("timestamp") + F.make_dt_interval(mins=F.lit(minutes)) <= F.col("last_tick")
        move = F.when(counts, F.col(f"_later_{minutes}") - F.col("mid"))
        return F.struct(F.lit(minutes).alias("horizon_minutes"), F.count(move).alias("ticks"),
                        F.count_if(F.abs(move) > SAME).alias("moved"), F.avg(10000 * move / F.col("mid")).alias("avg_move_bps"))

    found = asked.groupBy("symbol", "market_event").agg(F.array(*[moves(h) for h in horizons]).alias("moves"))
    return found.select("symbol", "market_event", F.inline("moves")).where("ticks > 0")


def trade_bars(trades: DataFrame, width: str = "1 minute") -> DataFrame:
    """Open, high, low, close, volume and average price per symbol and time bucket, from counted trades.

    The first and last trade are the least and greatest by time, then id, which
    partial aggregates merge: no bar's trades are ever gathered.
    """
    order = F.struct("traded_at", "trade_id")
    return counted_trades(trades).groupBy("symbol", time_bucket(width, "traded_at").alias("bar_start")).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.sum("volume").alias("volume"),
        (F.sum(F.col("price") * F.col("volume")) / F.sum("volume")).alias("vwap"), F.count("*").alias("trades"))
