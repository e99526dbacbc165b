"""Schemas and fixed constants of the tick data model."""

from pyspark.sql import types as T

# Column order of the feed's CSV header (the seven tick fields).
TICK_FIELDS = [
    "timestamp",
    "bid_price",
    "ask_price",
    "bid_volume",
    "ask_volume",
    "order_flow",
    "market_event",
]

# The raw log as stored: arrival number, instrument, log file, then the tick
# fields, every one of them as text.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
    + [T.StructField(name, T.StringType()) for name in TICK_FIELDS]
)

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Strictly typed ticks.
TYPED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("bid_price", T.DoubleType()),
        T.StructField("ask_price", T.DoubleType()),
        T.StructField("bid_volume", T.IntegerType()),
        T.StructField("ask_volume", T.IntegerType()),
        T.StructField("order_flow", T.StringType()),
        T.StructField("market_event", T.StringType()),
    ]
)

TYPED_COLUMNS = [f.name for f in TYPED_SCHEMA.fields]
ENRICHED_COLUMNS = TYPED_COLUMNS + ["momentum", "volatility"]

# Fixed numeric codes of the model input (exact, case-sensitive names).
ORDER_FLOW_CODES = {"HOLD": 0, "BUY": 1, "SELL": 2}
MARKET_EVENT_CODES = {"NORMAL": 0, "SPIKE": 1, "DROP": 2}

# Reasons a raw tick fails strict typing, in the order the checks run.
REJECT_REASONS = [
    "bad_timestamp",
    "bad_bid_price",
    "bad_ask_price",
    "bad_bid_volume",
    "bad_ask_volume",
]

# Record schema of one element of a feed response body: all strings.
PAYLOAD_RECORD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in TICK_FIELDS]
)

TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
