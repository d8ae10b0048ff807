"""SparkSession setup and utilities for caching and materializing intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hemline.sources.files import HadoopFileSystem, ScratchFolder

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "hemline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. Master, memory and parallelism are left to ``spark-submit``.

    In local mode, the shuffle partition count defaults to the number of cores. Streaming queries
    commit every partition in each micro-batch, and Spark doesn't coalesce them as it does in batch jobs.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    if is_local_mode(spark) and spark.conf.get(PARTITIONS_SETTING, None) is None:
        spark.conf.set(PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, the directory for intermediate results shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        temp_dir = ScratchFolder(
            HadoopFileSystem(spark), f"file:{tempfile.gettempdir()}", "hemline"
        )
        temp_dir.remove_at_exit()
        checkpoint_dir = temp_dir.path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> ScratchFolder:
    """Create a scratch directory under the shared directory and register it for deletion on exit."""
    scratch_dir = ScratchFolder(
        HadoopFileSystem(spark), get_shared_folder(spark), prefix
    )
    scratch_dir.remove_at_exit()
    return scratch_dir


def materialize(rows: DataFrame, as_table: bool = False) -> DataFrame:
    """Materialize ``rows`` in the shared directory so the result survives executor loss.

    A checkpoint (the default) has less setup overhead. Parquet (``as_table``) is faster to re-read for large
    data and gives the optimizer accurate size statistics, whereas a checkpoint keeps the original plan's estimate.
    """
    if as_table:
        return _materialize_to_parquet(
            rows, create_scratch_folder(rows.sparkSession, "intermediate")
        )
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` as Parquet in the shared directory for the duration of the ``with`` block."""
    scratch_dir = create_scratch_folder(rows.sparkSession, "staged")
    try:
        yield _materialize_to_parquet(rows, scratch_dir)
    finally:
        scratch_dir.remove()


def _materialize_to_parquet(rows: DataFrame, scratch_dir: ScratchFolder) -> DataFrame:
    rows.write.parquet(scratch_dir.path, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir.path)


def materialize_with_metric(
    rows: DataFrame, metric: Column, as_table: bool = False
) -> tuple[DataFrame, Any]:
    """Run :func:`materialize` and compute the aggregate ``metric`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, metric.alias("measure")), as_table
    )
    return materialized_df, observation.get["measure"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Partitions are recomputed after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Results are returned in the order of ``actions``. Exceptions propagate only after all actions finish.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def to_nullable_schema(schema: StructType | str) -> StructType:
    """Convert a StructType or DDL string to a schema with every column nullable."""
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a run summary, via Arrow so reading it doesn't start Python workers."""
    nullable_schema = to_nullable_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(nullable_schema)),
        nullable_schema,
    )
