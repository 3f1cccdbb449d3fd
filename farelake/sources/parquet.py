"""Read Parquet files produced by external writers."""

from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from farelake.functions.clock import wall_clock
from farelake.operators.conform import lowercase_column_names
from farelake.runtime import session_settings
from farelake.schema import DROPOFF, PICKUP


def read_trip_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read trips and lowercase the column names. Supports files with nanosecond timestamps."""
    try:
        return lowercase_column_names(
            spark.read.option("mergeSchema", True).parquet(path)
        )
    except AnalysisException as error:
        if "NANOS" not in str(error):
            raise
    return _read_nanosecond_times(spark, path)


def _read_nanosecond_times(spark: SparkSession, path: str) -> DataFrame:
    with session_settings(spark, {"spark.sql.legacy.parquet.nanosAsLong": "true"}):
        schema = spark.read.option("mergeSchema", True).parquet(path).schema
    trips = lowercase_column_names(spark.read.schema(schema).parquet(path))
    epoch = wall_clock(datetime(1970, 1, 1))
    microsecond = lit(timedelta(microseconds=1))
    nanos_cols = [
        name for name in (PICKUP, DROPOFF) if (name, "bigint") in trips.dtypes
    ]
    return trips.withColumns(
        {name: epoch + microsecond * expr(f"{name} div 1000") for name in nanos_cols}
    )
