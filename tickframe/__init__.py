"""tickframe: Spark-native analytics for market quote ticks.

The package turns a raw, dirty quote-tick log into typed ticks, per-symbol
analytics (volume-weighted prices, event metrics, order-flow distributions,
rolling averages, correlations, volatility anomalies), model features, MLlib
models and data-quality reports. Every operator is a function from DataFrame to
DataFrame built on the public DataFrame, MLlib and Structured Streaming APIs.
"""

__version__ = "0.1.0"
