"""pricecast: commodity-price history, features, forecasts and reports on Spark.

The package turns landed auction ("tender") price reports and external factor
payloads into a deduplicated price history, daily price panels, point-in-time
features, walk-forward backtests, per-market models, multi-step forecasts and
report / notification tables.  Every operator takes and returns Spark
DataFrames; query entry points in ``pricecast.plans`` read Parquet tables from
a folder given as an argument.
"""

__all__ = ["session"]
