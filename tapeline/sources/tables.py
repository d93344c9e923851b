"""Readers for the input tables at `<data_dir>/<name>.parquet`, each a Parquet file or folder.

Timestamps are stored in UTC without a time zone. The declared schemas read the same microsecond
values as instants, which needs no conversion and is independent of the session time zone.
"""

from pyspark.sql import DataFrame, SparkSession

from tapeline.sources.files import stream_files
from tapeline.sources.schemas import TABLE_SCHEMAS
from tapeline.storage import Folder

# Parsing JSON costs far more than shuffling it. If messages or responses span fewer Parquet row
# groups than there are cores, set this to repartition them across that many tasks before parsing.
PARSE_TASKS_SETTING = "spark.tapeline.parseTasks"

_JSON_TABLES = ("tick_records", "quote_responses")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    table = _locate_table(spark, data_dir, name)
    return _repartition_for_parsing(
        spark.read.schema(TABLE_SCHEMAS[name]).parquet(table.path), name
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table as a stream. Existing rows form the first micro-batch."""
    _locate_table(spark, data_dir, name)
    # The file stream source rejects a single file path, but accepts a glob that matches it.
    df = stream_files(spark, f"{data_dir}/{{{name}.parquet}}", TABLE_SCHEMAS[name])
    return _repartition_for_parsing(df, name)


def _locate_table(spark: SparkSession, data_dir: str, name: str) -> Folder:
    table = Folder(spark, f"{data_dir}/{name}.parquet")
    if not table.exists():
        raise FileNotFoundError(table.path)
    return table


def _repartition_for_parsing(df: DataFrame, name: str) -> DataFrame:
    num_tasks = df.sparkSession.conf.get(PARSE_TASKS_SETTING, None)
    return (
        df.repartition(int(num_tasks), df.columns[0])
        if num_tasks and name in _JSON_TABLES
        else df
    )
