"""Streaming source for Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default, Spark ignores files modified more than a week before the newest file.
_MAX_FILE_AGE = "1000000d"


def stream_files(
    spark: SparkSession, path: str, schema: StructType, **options
) -> DataFrame:
    """Stream each Parquet file at `path` once, regardless of its modification time."""
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge=_MAX_FILE_AGE, **options)
        .parquet(path)
    )
