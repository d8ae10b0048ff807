"""Tables stored as plain Parquet directories that any Spark job can read.

A ``_table.json`` metadata file records the table's schema and the loads applied to it. Each change is
written once, to a staging directory, so a failed write leaves the table unchanged. The change is then
marked as pending and committed by renaming files. If that is interrupted, the next write completes the commit.

Superseded files are moved to ``_retired`` and are never deleted by the library. Concurrent writers
are not supported.
"""

from collections.abc import Collection, Sequence
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hemline.operators.joins import LookupTable
from hemline.runtime import to_nullable_schema, materialize_with_metric
from hemline.sources.files import HadoopFileSystem, ScratchFolder

MONTH_COLUMN = "year_month"
BUCKET_COLUMN = "key_bucket"
UNDATED_PARTITION = 0


class MissingTableError(FileNotFoundError):
    """Raised when a table does not exist or its last commit is incomplete."""


class LoadId(NamedTuple):
    """Idempotency key for a load. Each source's loads are numbered in the order they are applied."""

    source: str
    number: int = 0


def month_partition_value(day: date) -> int:
    """Return the month partition value for a date, such as 202405."""
    return day.year * 100 + day.month


class Table:
    """A Parquet table that is updated by full overwrite."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = HadoopFileSystem(spark)
        self._marker = f"{self.path}/_table.json"

    def create(self, schema: StructType | str) -> None:
        """Create an empty table if its directory does not exist. Existing data is never modified."""
        if not self._files.exists(self.path):
            self._files.write_json(
                self._marker, self._fresh_state(to_nullable_schema(schema))
            )

    def read(self) -> DataFrame:
        """Read the table. Raises :class:`MissingTableError` rather than exposing a partial commit."""
        return self.spark.read.schema(self._schema()).parquet(self.path)

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table's data and schema, and return the number of rows written."""
        self._files.check_replaceable(self.path)
        return self._change(
            df, self._entries_in(self.path), self._fresh_state(df.schema)
        )

    def recover(self) -> None:
        """Complete any commit left pending by an earlier run."""
        state = self._state()
        if state["pending"]:
            self._publish(state)

    def _change(
        self, df: DataFrame, superseded: Collection[str], state: dict[str, Any]
    ) -> int:
        """Replace the ``superseded`` files or partitions with ``df``, and return the number of rows written."""
        staging = ScratchFolder(self._files, f"{self.path}/_staged", "change")
        observation = Observation()
        output_df = self._laid_out(df).observe(observation, F.count("*").alias("rows"))
        try:
            output_df.write.partitionBy(output_df.columns[len(df.columns) :]).parquet(
                staging.path
            )
        except Exception:
            staging.remove()
            raise
        state = state | {
            "pending": {"change": staging.name, "superseded": sorted(superseded)}
        }
        self._files.write_json(self._marker, state)
        self._publish(state)
        staging.remove()
        return observation.get["rows"]

    def _publish(self, state: dict[str, Any]) -> None:
        """Commit by moving superseded files out and staged files in. Every step is safe to retry."""
        change_id = state["pending"]["change"]
        staging_dir = f"{self.path}/_staged/{change_id}"
        retired_dir = f"{self.path}/_retired/{change_id}"
        if not self._files.exists(staging_dir):
            raise MissingTableError(
                f"The staged files of a change to {self.path} are gone. Reload the table."
            )
        for name in state["pending"]["superseded"]:
            if not self._files.exists(f"{retired_dir}/{name}"):
                self._files.move(f"{self.path}/{name}", f"{retired_dir}/{name}")
        existing_entries = set(self._entries_in(self.path))
        for entry in self._entries_in(staging_dir):
            children = (
                self._entries_in(f"{staging_dir}/{entry}")
                if entry in existing_entries
                else None
            )
            for name in (
                [entry]
                if children is None
                else [f"{entry}/{file}" for file in children]
            ):
                self._files.move(f"{staging_dir}/{name}", f"{self.path}/{name}")
        self._files.write_json(self._marker, state | {"pending": None})

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Apply the table's write layout. Any appended columns are used as partition columns."""
        return df

    def _entries_in(self, directory: str) -> list[str]:
        return [
            name
            for name in self._files.names_in(directory)
            if not name.startswith(("_", "."))
        ]

    def _fresh_state(self, schema: StructType) -> dict[str, Any]:
        return {"schema": schema.jsonValue(), "loads": {}, "pending": None}

    def _state(self) -> dict[str, Any]:
        if not self._files.exists(self._marker):
            raise MissingTableError(
                f"The table {self.path} is missing or half-written. Run its load first."
            )
        return self._files.read_json(self._marker)

    def _schema(self) -> StructType:
        state = self._state()
        if state["pending"]:
            raise MissingTableError(
                f"A change to the table {self.path} hasn't finished. Run it again."
            )
        return StructType.fromJson(state["schema"])


class PartitionedTable(Table):
    """A table partitioned by ``column``, an integer derived from the SQL ``expression``.

    Updates scan only the relevant partitions and rewrite only the affected files.
    """

    def __init__(self, spark: SparkSession, path: str, column: str, expression: str):
        super().__init__(spark, path)
        self._column = column
        self._expression = expression

    def partition(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return F.expr(self._expression).alias(self._column)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table, optionally restricted to ``partitions``."""
        return self.scan(partitions).drop(self._column)

    def scan(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Like :meth:`read`, but include the partition column so that filters on it prune partitions."""
        df = self.spark.read.schema(
            self._schema().add(self._column, "integer")
        ).parquet(self.path)
        return (
            df
            if partitions is None
            else df.filter(F.col(self._column).isin(sorted(partitions)))
        )

    def stored_partitions(self) -> set[int]:
        return set(map(partition_of, self._entries_in(self.path)))

    def prepare(self, df: DataFrame) -> tuple[DataFrame, list[int]]:
        """Materialize ``df`` and collect its distinct partition values in a single pass."""
        df, partitions = materialize_with_metric(
            df, F.collect_set(F.expr(self._expression))
        )
        return df, sorted(partitions)

    def files_holding(self, keys: LookupTable, scan_df: DataFrame) -> list[str]:
        """List the files with rows matching ``keys``. ``scan_df`` is a :meth:`scan`, pre-filtered where safe."""
        file_path = F.concat(
            F.lit(f"{self._column}="), self._column, F.lit("/"), "_metadata.file_name"
        ).alias("_file")
        matched_df = keys.join(scan_df.select(*keys.keys, file_path), "left_semi")
        return sorted(
            file for (file,) in matched_df.select("_file").distinct().collect()
        )

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read the files returned by :meth:`files_holding`."""
        return self.spark.read.schema(self._schema()).parquet(
            *(f"{self.path}/{name}" for name in files)
        )

    def has_applied(self, load_id: LoadId) -> bool:
        return self._state()["loads"].get(load_id.source, -1) >= load_id.number

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        """Append rows without rewriting existing files. Skipped if ``load_id`` was already applied."""
        self.replace_files(df, (), load_id)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[int], load_id: LoadId | None = None
    ) -> None:
        """Replace the rows in ``partitions`` with ``df``, which may be derived from this table."""
        self.recover()
        existing_partitions = self.stored_partitions().intersection(partitions)
        self.replace_files(
            df,
            [f"{self._column}={partition}" for partition in existing_partitions],
            load_id,
        )

    def replace_files(
        self, df: DataFrame, files: Collection[str], load_id: LoadId | None = None
    ) -> None:
        """Replace the rows in ``files`` with ``df``, which may be derived from this table."""
        self.recover()
        if load_id and self.has_applied(load_id):
            return
        state = self._state()
        columns = [
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromJson(state["schema"])
        ]
        self._change(
            df.select(*columns),
            files,
            state | {"loads": state["loads"] | dict([load_id] if load_id else [])},
        )

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> list[int]:
        """Upsert one row per key using null-safe equality, and return the affected partitions.

        A key must always map to the same partition.
        """
        self.recover()
        updates_df, partitions = self.prepare(updates_df)
        if partitions:
            updated_keys = LookupTable(updates_df.select(*keys), keys)
            files = self.files_holding(updated_keys, self.scan(partitions))
            self.replace_files(
                updated_keys.join(self.read_files(files), "left_anti").unionByName(
                    updates_df
                ),
                files,
            )
        return partitions

    def _laid_out(self, df: DataFrame) -> DataFrame:
        # Rebalance so that each task doesn't write a file to every partition. Large partitions are still split.
        return df.select("*", self.partition()).hint("rebalance", self._column)

    def _fresh_state(self, schema: StructType) -> dict[str, Any]:
        return super()._fresh_state(schema) | {"partitioning": self._expression}

    def _state(self) -> dict[str, Any]:
        state = super()._state()
        if state.get("partitioning", self._expression) != self._expression:
            raise ValueError(
                f"The table {self.path} is partitioned by {state['partitioning']}."
            )
        return state


class MonthlyTable(PartitionedTable):
    """A table partitioned by the month of a date column, and sorted by date within each file."""

    def __init__(self, spark: SparkSession, path: str, date_column: str = "date"):
        month_expr = f"coalesce(year({date_column}) * 100 + month({date_column}), {UNDATED_PARTITION})"
        super().__init__(spark, path, MONTH_COLUMN, month_expr)
        self.date_column = date_column

    def read(
        self,
        partitions: Collection[int] | None = None,
        since: date | None = None,
        until: date | None = None,
    ) -> DataFrame:
        """Read the table, optionally filtered by month and by the inclusive date range ``since`` to ``until``."""
        df = self.scan(partitions)
        month_col = F.col(MONTH_COLUMN)
        date_col = F.col(self.date_column)
        if since:
            df = df.filter(
                (month_col >= month_partition_value(since)) & (date_col >= since)
            )
        if until:
            df = df.filter(
                (month_col <= month_partition_value(until)) & (date_col <= until)
            )
        return df.drop(MONTH_COLUMN)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return (
            super()._laid_out(df).sortWithinPartitions(MONTH_COLUMN, self.date_column)
        )


class BucketedTable(PartitionedTable):
    """A table hash-partitioned by ``keys``, for rows with no immutable date to partition on."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = 16
    ):
        super().__init__(
            spark,
            path,
            BUCKET_COLUMN,
            f"int(pmod(xxhash64({', '.join(keys)}), {buckets}))",
        )


def partition_of(name: str) -> int:
    """Parse the partition value from a directory or file path relative to the table root."""
    return int(name.partition("/")[0].partition("=")[2])
