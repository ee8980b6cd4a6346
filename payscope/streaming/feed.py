"""Helpers for running checkpointed, resumable streaming queries over the feed."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from payscope.runtime import checkpoint, is_local

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Only a few of the cluster's executors may have registered when a stream starts.
_MIN_CLUSTER_PARTITIONS = 200


def append_to(stream: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that appends each row of a stream to a Parquet table exactly once."""
    return stream.writeStream.format("parquet").option("path", path)


def foreach_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], mode: str = "append"
) -> DataStreamWriter:
    """Materialize each micro-batch of a stateful stream once and pass it to an idempotent handler.

    State is only committed when a batch is fully consumed, which `handler` may skip on a replay.
    """
    writer = stream.writeStream.outputMode(mode)
    return writer.foreachBatch(
        lambda batch_df, batch_id: handler(checkpoint(batch_df), batch_id)
    )


def run_available_now(out_dir: str, **writers: DataStreamWriter) -> None:
    """Run the queries until they have processed all available deliveries.

    Each query checkpoints to `<out_dir>/progress/<name>` and resumes from there on the next run.
    """
    queries = []
    try:
        for name, writer in writers.items():
            checkpointed_writer = writer.option(
                "checkpointLocation", f"{out_dir}/progress/{name}"
            )
            queries.append(checkpointed_writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


@contextmanager
def state_settings(spark: SparkSession, on_disk: bool = True) -> Iterator[None]:
    """Temporarily set shuffle partitions and the state store provider, unless already configured.

    A query's partition count is fixed on its first run, and each partition writes files per batch.
    Use `on_disk` to keep unbounded state in RocksDB rather than on the heap.
    """
    cores = spark.sparkContext.defaultParallelism
    defaults = {
        PARTITIONS_SETTING: (
            cores if is_local(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)
        )
    }
    if on_disk:
        defaults[STATE_STORE_SETTING] = _ROCKSDB
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
