"""Idempotent streaming sinks: reprocessing a batch after a restart leaves the table unchanged."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from hemline.sources.files import HadoopFileSystem
from hemline.sources.tables import LoadId, PartitionedTable


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint location and trigger settings for a streaming query.

    With an ``interval`` such as ``"5 minutes"``, the query runs until stopped. Without one, it processes the
    available data and exits, which suits scheduled runs. A backlog is split into batches of ``batch_bytes``.
    """

    checkpoint: str
    interval: str | None = None
    batch_bytes: int = 64 * 2**30

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a file stream reader limited to ``batch_bytes`` per trigger."""
        return spark.readStream.option("maxBytesPerTrigger", self.batch_bytes)


def append_exactly_once(
    stream_df: DataFrame, table: PartitionedTable, settings: StreamSettings
) -> StreamingQuery:
    """Append each batch exactly once. The table records the query's last batch ID so that retries are skipped."""
    table.create(stream_df.schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        load_id = LoadId(f"stream {query_id}", batch_id)
        table.recover()
        if table.has_applied(load_id):
            # Spark only commits a batch's state once the batch has been fully consumed.
            batch_df.write.format("noop").save(mode="append")
        else:
            table.append(batch_df, load_id)

    return start_foreach_batch(stream_df, "append", append_batch, settings)


def upsert_changes(
    aggregated_df: DataFrame,
    table: PartitionedTable,
    keys: Sequence[str],
    settings: StreamSettings,
    after_upsert: Callable[[list[int]], object] = lambda partitions: None,
) -> StreamingQuery:
    """Upsert the groups updated by each batch, then call ``after_upsert`` with the affected partitions.

    The aggregates come from the query's state, so a new query must start with an empty table.
    Otherwise it would overwrite stored totals with values that exclude historical data.
    """
    table.create(aggregated_df.schema)
    if table.stored_partitions() and not HadoopFileSystem(table.spark).names_in(
        settings.checkpoint
    ):
        raise ValueError(
            f"The table {table.path} has rows that this stream doesn't know. Replay into an empty one."
        )
    return start_foreach_batch(
        aggregated_df,
        "update",
        lambda batch_df, _: after_upsert(table.upsert(batch_df, keys)),
        settings,
    )


def start_foreach_batch(
    stream_df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], object],
    settings: StreamSettings,
) -> StreamingQuery:
    """Start a query with ``write_batch`` as its ``foreachBatch`` sink. The function must be idempotent."""
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", settings.checkpoint).start()
