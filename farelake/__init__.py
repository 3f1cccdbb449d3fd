"""Load taxi trips, zones and weather into a Parquet lake on Spark, and report on them."""

__version__ = "0.1.0"
