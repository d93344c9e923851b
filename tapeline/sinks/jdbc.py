"""JDBC sink that appends batches to a table in a relational database such as PostgreSQL."""

import functools
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from itertools import pairwise

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tapeline.functions.clock import from_ntz_timestamps, to_ntz_timestamps
from tapeline.storage import create_empty_df

_STAGING_ATTEMPTS = 3
_BATCH_KEY = ("run_id", "batch_id")


class JdbcTable:
    """JDBC equivalent of `RevisionTable`.

    A missing table is created with `run_id` and `batch_id`, plus an index on `window_start` if
    that column is present. An existing table is never altered and only needs the `schema` columns.

    Executors write each batch to a staging table in parallel, using at most `connections`
    connections. A single transaction then copies it to the target table and records it in the
    `<name>_batches` commit log, so appends are atomic and replayed batches are detected.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        schema: StructType,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        if not re.fullmatch(r"\w+(\.\w+)?", name):
            raise ValueError(f"not a plain table name: {name!r}")
        self.spark = spark
        self.url = url
        self.name = name
        self.schema = schema
        self.properties = dict(properties or {})
        self.connections = connections
        self._ledger = f"{name}_batches"

    def append(self, df: DataFrame, run_id: int, batch_id: int) -> bool:
        """Append a batch idempotently. Return True if written, or False if already committed."""
        batch = self._as_stored(df, run_id, batch_id).select(*self._columns)
        batch_predicate = f'"run_id" = {run_id} AND "batch_id" = {batch_id}'
        if self._number(f"SELECT COUNT(*) FROM {self._ledger} WHERE {batch_predicate}"):
            return False
        commit_log_sql = f"INSERT INTO {self._ledger} VALUES ({run_id}, {batch_id})"
        batch.persist()
        try:
            for _ in range(_STAGING_ATTEMPTS):
                if self._load_through_staging(batch, commit_log_sql):
                    return True
        finally:
            batch.unpersist()
        raise RuntimeError(
            f"batch {batch_id} kept arriving in {self.name} with repeated rows"
        )

    def read(self) -> DataFrame:
        """Read all rows, range-partitioned by `batch_id` if present, else by `window_start`."""
        partition_column = "batch_id" if "batch_id" in self._columns else "window_start"
        quoted_column = self._columns[partition_column]
        bounds_sql = f"SELECT MIN({quoted_column}) AS lowest, MAX({quoted_column}) AS highest FROM {self.name}"
        lower_bound, upper_bound = to_ntz_timestamps(self._fetch(bounds_sql)).first()
        if lower_bound == upper_bound:
            return self._fetch(self._all_rows())
        partition_ids = range(self.connections)
        boundaries = [
            _to_sql_literal(
                lower_bound + (upper_bound - lower_bound) * i // self.connections
            )
            for i in partition_ids
        ]
        predicates = [
            f'"{partition_column}" >= {start} AND "{partition_column}" < {end}'
            for start, end in pairwise(boundaries)
        ]
        predicates.append(
            f'"{partition_column}" >= {boundaries[-1]} OR "{partition_column}" IS NULL'
        )
        return self._fetch(self._all_rows(), predicates)

    def newest(self, num_windows: int) -> DataFrame:
        """Read rows starting no earlier than the latest `num_windows` windows, using pushdown."""
        start_column = self._columns["window_start"]
        symbol_sort_key = self._symbol_order()
        latest_windows_sql = f"""SELECT DISTINCT {start_column} AS began, {symbol_sort_key} AS named FROM {self.name}
            ORDER BY began DESC FETCH FIRST {num_windows:d} ROWS ONLY"""
        window_starts = [
            start
            for start, _ in to_ntz_timestamps(self._fetch(latest_windows_sql)).collect()
        ]
        predicate = (
            f"{start_column} >= {_to_sql_literal(min(window_starts))}"
            if window_starts
            else "1 = 0"
        )
        return self._fetch(f"{self._all_rows()} WHERE {predicate}")

    def latest_rows(self, limit: int) -> DataFrame:
        """Read the latest rows by window start, then symbol, pushing down the sort and limit."""
        order_by = [
            f"{self._columns['window_start']} DESC",
            f"{self._symbol_order()} NULLS LAST",
        ]
        order_by += [
            f"{self._columns[name]} DESC"
            for name in _BATCH_KEY
            if name in self._columns
        ]
        return self._fetch(
            f"{self._all_rows()} ORDER BY {', '.join(order_by)} FETCH FIRST {limit:d} ROWS ONLY"
        )

    @functools.cached_property
    def _columns(self) -> dict[str, str]:
        """Map column names to their quoted database identifiers, creating any missing tables."""
        empty_df = self._as_stored(create_empty_df(self.spark, self.schema), 0, 0)
        index_prefix = self.name.rpartition(".")[2]
        if self._create(empty_df, self.name) and "window_start" in empty_df.columns:
            self._run(
                f'CREATE INDEX {index_prefix}_newest ON {self.name} ("window_start" DESC)'
            )
        if self._create(empty_df.select(*_BATCH_KEY), self._ledger):
            self._run(
                f'CREATE UNIQUE INDEX {index_prefix}_once ON {self._ledger} ("run_id", "batch_id")'
            )
        db_columns = {
            name.lower(): name
            for name in self._fetch(f"SELECT * FROM {self.name}").columns
        }
        if missing := [name for name in self.schema.names if name not in db_columns]:
            raise ValueError(f"the table {self.name} lacks the columns {missing}")
        return {
            name: f'"{db_columns[name]}"'
            for name in empty_df.columns
            if name in db_columns
        }

    def _all_rows(self) -> str:
        columns = ", ".join(
            f'{quoted_column} AS "{name}"'
            for name, quoted_column in self._columns.items()
        )
        return f"SELECT {columns} FROM {self.name}"

    def _symbol_order(self) -> str:
        """Return a sortable SQL expression that orders symbols by code point."""
        if self.url.startswith("jdbc:postgresql"):
            return f'{self._columns["symbol"]} COLLATE "C"'
        return f"CAST({self._columns['symbol']} AS VARCHAR(4000))"

    def _load_through_staging(self, batch: DataFrame, commit_log_sql: str) -> bool:
        """Load the batch through a staging table and return whether it was committed.

        A task retried after its commit can stage duplicates, so the row counts must match.
        """
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        insert_target = f"{self.name} ({', '.join(self._columns.values())})"
        self._create(batch.limit(0), staging_table)
        try:
            self._write(batch, staging_table, "append")
            counts_match = (
                self._number(f"SELECT COUNT(*) FROM {staging_table}") == batch.count()
            )
            if counts_match:
                self._run(
                    commit_log_sql,
                    f"INSERT INTO {insert_target} SELECT * FROM {staging_table}",
                )
            return counts_match
        finally:
            self._run(f"DROP TABLE {staging_table}")

    def _as_stored(self, df: DataFrame, run_id: int, batch_id: int) -> DataFrame:
        return to_ntz_timestamps(df.select(self.schema.names)).withColumns(
            {"run_id": lit(run_id).cast("long"), "batch_id": lit(batch_id).cast("long")}
        )

    def _create(self, empty_df: DataFrame, table: str) -> bool:
        """Create a table with the schema of `empty_df`. Return False if it already exists."""
        try:
            self._write(empty_df, table, "error")
        except AnalysisException as exc:
            if "already exists" not in str(exc):
                raise
            return False
        return True

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        options = {
            **self.properties,
            "numPartitions": str(self.connections),
            "batchsize": "10000",
        }
        df.write.jdbc(self.url, table, mode, options)

    def _fetch(self, query: str, predicates: list[str] | None = None) -> DataFrame:
        options = {
            **self.properties,
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
        }
        reader = self.spark.read
        subquery = f"({query}) fetched"
        return from_ntz_timestamps(
            reader.jdbc(self.url, subquery, predicates=predicates, properties=options)
        )

    def _run(self, *statements: str) -> None:
        with self._transaction() as statement:
            for sql in statements:
                statement.executeUpdate(sql)

    def _number(self, sql: str) -> int:
        with self._transaction() as statement:
            result = statement.executeQuery(sql)
            result.next()
            return result.getLong(1)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _to_sql_literal(value: int | datetime) -> str:
    return (
        f"CAST('{value}' AS TIMESTAMP)" if isinstance(value, datetime) else f"{value:d}"
    )
