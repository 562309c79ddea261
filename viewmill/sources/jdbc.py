"""Serving tables in a SQL database, such as a PostgreSQL instance backing a dashboard.

Spark's JDBC writer commits per task, so a failed job would leave a partial load. Executors
therefore write to a staging table in parallel, and a single database transaction copies its
rows into the target table. No rows pass through the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from viewmill.sources.atomic import Combine, LoadId

LEDGER_TABLE = "applied_loads"
_ROWS_PER_INSERT = 10_000


@dataclass(frozen=True)
class Database:
    """Database connection settings. The JDBC driver JAR must be on Spark's classpath."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    text_type: str = "TEXT"
    max_connections: int = 8


class JdbcTable:
    """A JDBC table with a primary key and atomic writes."""

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        schema: StructType,
        key: Sequence[str],
    ) -> None:
        self.spark = spark
        self.database = database
        self.name = name
        self.schema = schema
        self.key = list(key)
        self._table = _quote_identifier(name)

    def exists(self) -> bool:
        with self._transaction() as connection:
            return _has_table(connection, self.name)

    def read(self) -> DataFrame:
        """Read the table lazily, so the result reflects its contents at evaluation time.

        The read is range-partitioned across connections on the first key column, which must be
        a timestamp.
        """
        column = _quote_identifier(self.key[0])
        num_partitions = self.database.max_connections
        bounds_query = f"SELECT MIN({column}) AS earliest, MAX({column}) AS latest FROM {self._table}"
        low, high = self._reader().option("query", bounds_query).load().first()
        boundaries = (
            [low + (high - low) * i / num_partitions for i in range(1, num_partitions)]
            if low
            else []
        )
        upper_bounds = [
            f"{column} < '{boundary.isoformat(' ')}'" for boundary in boundaries
        ]
        predicates = [
            f"NOT ({a}) AND {b}" for a, b in pairwise(["1 = 0", *upper_bounds, "1 = 1"])
        ]
        return self._reader().jdbc(
            self.database.url, self._table, predicates=predicates
        )

    def count(self) -> int:
        """Return the row count, computed in the database."""
        query = f"SELECT COUNT(*) AS row_total FROM {self._table}"
        return self._reader().option("query", query).load().first()[0]

    def maximum(self, column: str) -> DataFrame:
        """Return a single row with the maximum of `column`, computed in the database."""
        query = f"SELECT MAX({_quote_identifier(column)}) AS {_quote_identifier(column)} FROM {self._table}"
        return self._reader().option("query", query).load()

    def create_if_absent(self) -> None:
        """Create the table and the shared ledger of applied loads if they do not exist."""
        definitions = {
            self.name: f"{self._column_definitions()}, PRIMARY KEY ({_join_quoted_identifiers(self.key)})",
            LEDGER_TABLE: "target VARCHAR(128), source VARCHAR(800), load_sequence BIGINT, "
            "PRIMARY KEY (target, source, load_sequence)",
        }
        with self._transaction() as connection:
            for name, definition in definitions.items():
                if not _has_table(connection, name):
                    _prepare_statement(
                        connection,
                        f"CREATE TABLE {_quote_identifier(name)} ({definition})",
                    ).execute()

    def replace(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        """Overwrite the table with `df`."""
        self._load(df, load_id, delete_where="1 = 1")

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> int:
        """Append `df` and return the number of rows inserted."""
        return self._load(df, load_id)

    def merge(
        self, df: DataFrame, combine: Combine, load_id: LoadId | None = None
    ) -> None:
        """Upsert `df`. `combine` reduces the new and existing rows to one row per key."""
        existing_df = self.read().join(df, self.key, "left_semi")
        key_condition = " AND ".join(
            f"s.{key} = {self._table}.{key}" for key in map(_quote_identifier, self.key)
        )
        delete_condition = f"EXISTS (SELECT 1 FROM {{staging}} s WHERE {key_condition})"
        self._load(
            combine(existing_df.unionByName(df)), load_id, delete_where=delete_condition
        )

    def _load(
        self, df: DataFrame, load_id: LoadId | None, delete_where: str | None = None
    ) -> int:
        columns = _join_quoted_identifiers(self.schema.names)
        with self._staged(df) as staging, self._transaction() as connection:
            if load_id and not self._note_in_ledger(connection, load_id):
                return 0
            if delete_where:
                condition = delete_where.format(staging=staging)
                _prepare_statement(
                    connection, f"DELETE FROM {self._table} WHERE {condition}"
                ).execute()
            # Deduplicate, because a task retried after its commit stages its rows twice.
            insert_sql = f"INSERT INTO {self._table} ({columns}) SELECT DISTINCT {columns} FROM {staging}"
            return _prepare_statement(connection, insert_sql).executeLargeUpdate()

    def _note_in_ledger(self, connection: JavaObject, load_id: LoadId) -> bool:
        """Record `load_id` in the ledger, or return False if it was already applied."""
        ledger = _quote_identifier(LEDGER_TABLE)
        entry = (self.name, load_id.source, load_id.sequence)
        lookup_sql = f"SELECT 1 FROM {ledger} WHERE target = ? AND source = ? AND load_sequence >= ?"
        if _prepare_statement(connection, lookup_sql, *entry).executeQuery().next():
            return False
        _prepare_statement(
            connection, f"INSERT INTO {ledger} VALUES (?, ?, ?)", *entry
        ).execute()
        return True

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        staging = _quote_identifier(f"staging_{uuid4().hex}")
        with self._transaction() as connection:
            _prepare_statement(
                connection, f"CREATE TABLE {staging} ({self._column_definitions()})"
            ).execute()
        try:
            writer = df.select(self.schema.names).write.options(
                batchsize=_ROWS_PER_INSERT, numPartitions=self.database.max_connections
            )
            writer.jdbc(
                self.database.url, staging, "append", dict(self.database.properties)
            )
            yield staging
        finally:
            with self._transaction() as connection:
                _prepare_statement(connection, f"DROP TABLE {staging}").execute()

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.database.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.database.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            url=self.database.url, preferTimestampNTZ="true", **self.database.properties
        )

    def _column_definitions(self) -> str:
        sql_types = {
            "timestamp_ntz": "TIMESTAMP",
            "long": "BIGINT",
            "string": self.database.text_type,
        }
        return ", ".join(
            f"{_quote_identifier(column.name)} {sql_types[column.dataType.typeName()]}"
            for column in self.schema
        )


def _has_table(connection: JavaObject, name: str) -> bool:
    tables = connection.getMetaData().getTables(
        None, connection.getSchema(), name, None
    )
    while tables.next():
        if tables.getString("TABLE_NAME") == name:
            return True
    return False


def _prepare_statement(
    connection: JavaObject, sql: str, *values: str | int
) -> JavaObject:
    statement = connection.prepareStatement(sql)
    for index, value in enumerate(values, start=1):
        statement.setObject(index, value)
    return statement


def _quote_identifier(identifier: str) -> str:
    if not re.fullmatch(r"\w+", identifier):
        raise ValueError(f"not a plain SQL name: {identifier!r}")
    return f'"{identifier}"'


def _join_quoted_identifiers(identifiers: Sequence[str]) -> str:
    return ", ".join(map(_quote_identifier, identifiers))
