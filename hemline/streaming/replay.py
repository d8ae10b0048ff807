"""Replay historical data through a streaming job to backfill its state and table before it goes live.

The job stops after each delivery and restarts from its checkpoint for the next.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hemline.runtime import create_scratch_folder
from hemline.sources.csv_feeds import CsvLayout, write_export
from hemline.sources.files import HadoopFileSystem


def replay_deliveries(
    deliveries: Sequence[DataFrame],
    input_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Append each delivery to ``input_dir`` as Parquet, running the query to completion after each one."""
    for delivery_df in deliveries:
        delivery_df.write.parquet(input_dir, mode="append")
        start_query(
            delivery_df.sparkSession.readStream.schema(delivery_df.schema).parquet(
                input_dir
            )
        ).awaitTermination()


def replay_export(
    lines_df: DataFrame,
    layout: CsvLayout,
    start_query: Callable[[str], StreamingQuery],
    num_batches: int = 2,
) -> None:
    """Replay export lines as ``num_batches`` batches of CSV files in the directory passed to ``start_query``."""
    spark = lines_df.sparkSession
    fs = HadoopFileSystem(spark)
    scratch_dir = create_scratch_folder(spark, "replay")
    staging_dir = f"{scratch_dir.path}/waiting"
    input_dir = f"{scratch_dir.path}/inbox"
    write_export(
        lines_df,
        layout,
        staging_dir,
        files=max(num_batches, spark.sparkContext.defaultParallelism),
    )
    part_files = [name for name in fs.names_in(staging_dir) if name.startswith("part-")]
    fs.make_folder(input_dir)
    for batch_index in range(num_batches):
        for name in part_files[batch_index::num_batches]:
            fs.move(f"{staging_dir}/{name}", f"{input_dir}/{name}")
        start_query(input_dir).awaitTermination()
    scratch_dir.remove()
