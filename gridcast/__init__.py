"""gridcast: half-hourly electricity imbalance data preparation and forecasting on Spark.

The package turns landed market-feed tables (imbalance volumes, demand forecast vintages,
outturn loads, balancing adjustment payloads, unit listings and unit schedule segments)
into a half-hourly training dataset, builds time-series features, fits and evaluates
forecasting models with Spark ML and writes batch forecasts with prediction intervals.

Sub-packages:
  sources    reading landed tables and raw API payloads, the source registry
  functions  column-level expressions (timestamp parsing, calendar, Fourier terms)
  operators  reusable DataFrame operators (dedup, as-of vintage selection, segment
             expansion, ordered windows on long series, grid reindexing, quality checks)
  plans      the jobs and queries composed from operators
  modeling   splits, preprocessing statistics, model fitting, search and bundles
  streaming  incremental (Structured Streaming) upsert of landed records
"""

__version__ = "0.1.0"
