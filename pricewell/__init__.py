"""pricewell: daily market price analytics as Spark DataFrame operators.

Operators take DataFrames and return DataFrames; they never collect data to the
driver. Jobs in :mod:`pricewell.plans` compose them over a folder of Parquet
tables and write their results where a job is meant to persist something.
"""

__version__ = "0.1.0"
