"""barflow: price-bar analytics on Spark.

Indicators, entry signals, stop/take exits, cash-constrained backtests and
price-direction models over many (symbol, timeframe) series at once, written
as DataFrame and Spark ML operations.
"""

SERIES = ("symbol", "timeframe")
