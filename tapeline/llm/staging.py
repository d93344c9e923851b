"""Staging of intermediate tables in shared storage, where they survive executor loss."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tapeline.session import default_settings
from tapeline.storage import PublishedFolder, resolve_job_folder

_SETTINGS = {
    # Once a table is written, its upstream shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process blocks of a few megabytes, so larger batches would only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def stage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `df` as Parquet at `path` (a new location by default) and read it back."""
    spark = df.sparkSession
    path = path or resolve_job_folder(spark).path
    with default_settings(spark, _SETTINGS):
        df.write.option("parquet.block.size", 16 << 20).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Context manager that stages temporary tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = PublishedFolder(spark, resolve_job_folder(spark).path)
        self._numbers = itertools.count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.withdraw()

    def stage(self, df: DataFrame) -> DataFrame:
        return stage(df, f"{self._folder.path}/{next(self._numbers)}")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_prefix_sum(
    df: DataFrame, output_col: str, value: Column, order: Sequence[Column | str]
) -> DataFrame:
    """Add the exclusive prefix sum of `value`, ordered by `order`, as `output_col`.

    The single-task global window processes only one row per range partition.
    """
    staged = stage(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    totals = staged.groupBy("_range").agg(F.sum(value).alias("_total"))
    partition_offset = F.sum("_total").over(Window.orderBy("_range")) - col("_total")
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        staged.join(
            totals.select("_range", partition_offset.alias("_earlier")), "_range"
        )
        .withColumn(output_col, col("_earlier") + F.sum(value).over(window) - value)
        .drop("_range", "_earlier")
    )
