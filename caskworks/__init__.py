"""caskworks: retail liquor sales analytics on Spark DataFrames.

The library reads sale lines from warehouse tables or CSV exports, coerces dirty
values to a fixed schema, computes line cost and margin, totals lines per store and
item, and answers reporting, data-quality, ranking, time-series, streaming and
modelling questions over the same tables. Every function takes and returns Spark
DataFrames or Columns; the caller owns the SparkSession.
"""

__version__ = "0.1.0"
