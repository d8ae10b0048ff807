"""Publish tables to a relational database over JDBC, and read any of its tables in parallel."""

import math
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType

from hemline.runtime import is_local_mode

SETTING_PREFIX = "spark.hemline.jdbc"

_JDBC_BATCH_SIZE = "10000"


@dataclass(frozen=True)
class Database:
    """A JDBC database. The URL and properties may contain credentials, so they are kept out of ``repr`` and logs."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def replace_table(
        self, table: str, df: DataFrame, column_types: Mapping[str, str] | None = None
    ) -> None:
        """Load the staging table ``<table>_staged`` using at most ``connections`` connections, then swap it in.

        ``column_types``, e.g. ``{"sku": "VARCHAR(100)"}``, overrides Spark's type mapping. JDBC writes commit per
        task, so a task retried after its commit inserts duplicates. The staging table's row count is therefore
        validated, and the write is retried on a mismatch.
        """
        spark = df.sparkSession
        staging_table = f"{table}_staged"
        options = self._options() | {
            "dbtable": staging_table,
            "numPartitions": self.connections,
        }
        swap_statements = [
            f"ALTER TABLE {staging_table} RENAME TO {table.rpartition('.')[2]}"
        ]
        if self.url.startswith("jdbc:derby:"):
            swap_statements = _build_derby_swap_statements(
                staging_table, table, df.columns, column_types
            )
        elif column_types:
            options["createTableColumnTypes"] = ", ".join(
                f"`{name}` {dtype}" for name, dtype in column_types.items()
            )
        expected_count = df.count()
        for _ in range(3):
            df.write.format("jdbc").options(**options).save(mode="overwrite")
            if (
                self._query(
                    spark, f"SELECT COUNT(*) AS stored_rows FROM {staging_table}"
                ).first()[0]
                == expected_count
            ):
                return self._swap(spark, table, swap_statements)
        raise RuntimeError(
            f"The database table {staging_table} doesn't hold the {expected_count} rows written to it."
        )

    def read_table(
        self, spark: SparkSession, table: str, split_by: str = "date"
    ) -> DataFrame:
        """Read a table with lowercase column names. Filters and projections are pushed down to the database.

        The read is range-partitioned on the date or numeric column ``split_by``, one range per connection. Date
        ranges have roughly equal row counts, even with mistyped years; numeric ranges have equal width.
        """
        reader = spark.read.format("jdbc").options(**self._options(), dbtable=table)
        columns = {column.name.lower(): column for column in reader.load().schema}
        if split_by not in columns:
            raise ValueError(
                f"The database table {table} has no column {split_by} to split the read by."
            )
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        column = dialect.quoteIdentifier(columns[split_by].name)
        if isinstance(columns[split_by].dataType, DateType):
            predicates = self._date_ranges(spark, table, column)
            return spark.read.jdbc(
                self.url, table, predicates=predicates, properties=self._options()
            ).toDF(*columns)
        low, high = self._query(
            spark, f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}"
        ).first()
        bounds = {
            "lowerBound": math.floor(low or 0),
            "upperBound": math.ceil(high or 0),
        }
        return reader.load(
            partitionColumn=column, numPartitions=self.connections, **bounds
        ).toDF(*columns)

    def _date_ranges(self, spark: SparkSession, table: str, column: str) -> list[str]:
        """Build partition predicates from daily row counts. Every row matches exactly one predicate."""
        query = f"SELECT {column}, COUNT(*) AS day_rows FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"
        day_counts = sorted(self._query(spark, query).collect())
        *row_offsets, total_rows = accumulate(
            (count for _, count in day_counts), initial=0
        )
        buckets = [offset * self.connections // total_rows for offset in row_offsets]
        bounds = [
            f"{{d '{day}'}}"
            for (day, _), (prev, curr) in zip(day_counts[1:], pairwise(buckets))
            if curr > prev
        ]
        if not bounds:
            return ["1 = 1"]
        inner_predicates = [
            f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
        ]
        return [
            f"{column} < {bounds[0]} OR {column} IS NULL",
            *inner_predicates,
            f"{column} >= {bounds[-1]}",
        ]

    def _swap(
        self, spark: SparkSession, table: str, swap_statements: list[str]
    ) -> None:
        """Drop ``table`` and recreate it with ``swap_statements``. Atomic only on databases with transactional DDL."""
        java = spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            statement = connection.createStatement()
            try:
                statement.executeQuery(f"SELECT 1 FROM {table} WHERE 1 = 0").close()
                swap_statements = [f"DROP TABLE {table}", *swap_statements]
            except Py4JJavaError:
                pass  # Assume the table doesn't exist yet. If it does, the rename will fail.
            connection.setAutoCommit(False)
            try:
                for sql in swap_statements:
                    statement.executeUpdate(sql)
                connection.commit()
            finally:
                connection.rollback()

    def _query(self, spark: SparkSession, query: str) -> DataFrame:
        return spark.read.format("jdbc").options(**self._options()).load(query=query)

    def _options(self) -> dict[str, str]:
        return {
            **self.properties,
            "url": self.url,
            "fetchsize": _JDBC_BATCH_SIZE,
            "batchsize": _JDBC_BATCH_SIZE,
        }


def _build_derby_swap_statements(
    staging_table: str,
    table: str,
    columns: list[str],
    column_types: Mapping[str, str] | None,
) -> list[str]:
    """Build the table swap in Derby's dialect. Derby rejects Spark's VARCHAR nulls, so casts run in the database."""
    if not column_types:
        return [f"RENAME TABLE {staging_table} TO {table.rpartition('.')[2]}"]
    casts = {
        name: f'CAST("{name}" AS {dtype}) AS "{name}"'
        for name, dtype in column_types.items()
    }
    select_list = ", ".join(casts.get(name, f'"{name}"') for name in columns)
    return [
        f"CREATE TABLE {table} AS SELECT {select_list} FROM {staging_table} WITH NO DATA",
        f"INSERT INTO {table} SELECT {select_list} FROM {staging_table}",
        f"DROP TABLE {staging_table}",
    ]


def get_configured_database(spark: SparkSession) -> Database | None:
    """The database that the session names in ``spark.hemline.jdbc.url``, ``.user`` and ``.password``, if any."""
    settings = {
        name: spark.conf.get(f"{SETTING_PREFIX}.{name}", None)
        for name in ("url", "user", "password")
    }
    url = settings.pop("url")
    return (
        Database(url, {name: value for name, value in settings.items() if value})
        if url
        else None
    )


def create_embedded_database(spark: SparkSession, path: str) -> Database:
    """Create an embedded Derby database in a local directory for development. No port is opened.

    It is accessible only to the process that opened it, so it can't be used on a cluster.
    """
    uri = urlparse(path)
    if not is_local_mode(spark) or uri.scheme not in ("", "file"):
        raise RuntimeError(
            f"An embedded database needs a local session and folder; set {SETTING_PREFIX}.url."
        )
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return Database(f"jdbc:derby:{uri.path};create=true")
