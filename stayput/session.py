"""Spark session setup, shared scratch directories, and helpers for materializing intermediate results."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unlike INT96, this encoding has Parquet statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Epochs and micro-batches rerun the same plans, so they benefit from a larger codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # With one user per session, an isolated class loader only slows down compiling generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site costs several JVM calls per column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8
ROW_GROUP_BYTES = 128 << 20
MIN_TASK_BYTES = 64 << 10
# A task holds the rows it sorts or groups in memory, at a few hundred bytes per row.
ROWS_PER_TASK = 250_000

_checkpoint_setup_lock = threading.Lock()
_job_folders: list[str] = []


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also run in any other session."""
    builder = SparkSession.builder.appName("stayput").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_conf(spark: SparkSession, overrides: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="stayput-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder that lasts as long as the process.
    A cluster without it is an error, because no folder of one machine would do.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            shared_dir = _get_process_temp_dir().name
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{_job_folders[-1] if _job_folders else get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it on exit."""
    temp_dir = new_scratch_path(spark, "job")
    path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(path)
    try:
        yield temp_dir
    finally:
        file_system.delete(path, True)


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect scratch files from all threads to one temporary directory and delete it on exit.

    Results are backed by those files, so write or collect them before leaving the context.
    """
    with temporary_folder(spark) as scratch_dir:
        _job_folders.append(scratch_dir)
        try:
            yield
        finally:
            _job_folders.remove(scratch_dir)


def materialized(
    df: DataFrame, path: str | None = None, bucket_by: tuple[int, str] | None = None
) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory or at a new ``path``, so it survives executor loss.

    Downstream steps benefit from column pruning and accurate size statistics for join planning.
    With ``bucket_by=(num_buckets, column)``, grouping the result by that column needs no shuffle.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(df.sparkSession, "rows")
    if bucket_by is None:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    # Spark reads bucketing metadata only from the catalog. Once resolved, the DataFrame needs just the files.
    table_name = f"rows_{uuid.uuid4().hex}"
    df.write.bucketBy(*bucket_by).saveAsTable(table_name, "parquet", path=path)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike :func:`materialized`, this preserves partitioning and row order."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` and unpersist it on exit. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(df: DataFrame) -> DataFrame:
    """Repartition an input that may be a single Parquet row group to parallelize expensive per-row work."""
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes <= ROW_GROUP_BYTES
        else df
    )


def estimate_num_partitions(num_rows: int) -> int:
    """Estimate the number of partitions needed to sort or group ``num_rows`` rows."""
    return math.ceil(num_rows / ROWS_PER_TASK)


def repartition_by_row_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by high-cardinality ``keys`` before a sort or aggregation, sizing partitions by row count.

    By default, Spark sizes tasks by compressed bytes. This triggers a count, so ``df`` should be backed by files.
    """
    num_tasks = estimate_num_partitions(df.count())
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores * math.ceil(num_tasks / num_cores), *keys)
        if num_tasks > 1
        else df
    )


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model weights. Reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)
