"""Spark session setup, materialization of intermediate results and bounded collects."""

import gc
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Writes a DataFrame to the shared directory and returns a DataFrame backed by those files.
Materializer = Callable[[DataFrame], DataFrame]


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run in any other session."""
    builder = SparkSession.builder.appName("payscope").config(
        map=SESSION_SETTINGS | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def parallelism(df: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's Spark context."""
    return df.sparkSession.sparkContext.defaultParallelism


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which all executors must be able to access.

    It must be configured on a cluster. Local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="payscope-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, grouped by application for easy cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/payscope-{app_id}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss.

    The checkpoint files are deleted on application exit, unless Spark cleans them up earlier.
    """
    shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    checkpoint_file = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    )
    if checkpoint_file.isDefined():
        _delete_on_exit(df.sparkSession, checkpoint_file.get())
    return checkpointed_df


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory.

    Prefer this to `checkpoint` for large tables that benefit from column pruning. The staging
    directory is deleted on application exit.
    """
    path = new_scratch_path(df.sparkSession, "stage")
    staged_df = _materialize_to_path(df, path)
    _delete_on_exit(df.sparkSession, path)
    return staged_df


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch directory and delete it when the context exits."""
    path = new_scratch_path(spark, "scratch")
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like `stage` whose files are deleted when the context exits."""
    with scratch_folder(spark) as path:
        yield lambda df: _materialize_to_path(df, f"{path}/{uuid.uuid4().hex}")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, for a block that materializes every step.

    Otherwise shuffle files remain until garbage collection and accumulate on disk across steps.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def shrink_heaps(spark: SparkSession) -> None:
    """Trigger garbage collection to release unused memory to the OS. Briefly pauses each JVM.

    Spark retains broadcasts until a GC on the driver, and a JVM stays at its peak heap size until
    a full GC. Both reduce the memory available to Python workers in later steps.
    """
    gc.collect()
    spark._jvm.System.gc()
    if not is_local(spark):
        num_tasks = spark.sparkContext.defaultParallelism
        tasks_df = spark.range(num_tasks, numPartitions=num_tasks)
        tasks_df.selectExpr("reflect('java.lang.System', 'gc')").collect()


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and fully qualified `Path` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect up to `limit` rows. Raise a ValueError rather than truncate if there are more."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit:,} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small set of driver-side rows, such as coefficients or scores."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows, strict=True)) or [()] * len(struct_type)
    arrays = [pa.array(list(column)) for column in columns]
    return spark.createDataFrame(
        pa.table(arrays, names=struct_type.fieldNames()), struct_type
    )


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent steps concurrently so that short stages do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=at_once or len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def _materialize_to_path(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _delete_on_exit(spark: SparkSession, own_folder: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, own_folder)
    file_system.deleteOnExit(hadoop_path)
