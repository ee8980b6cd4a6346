"""Exact ranking without sorting a large group in a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from payscope.operators.joins import null_safe_join, size_in_bytes
from payscope.runtime import checkpoint, parallelism

# Up to this total size across all groups, a plain window is the cheaper plan. Sizes are in bytes
# because the values can be anything from a number to a full posting.
SINGLE_SORT_BYTES = 8 * 2**20
BYTES_PER_SLICE = 256 * 2**20


def value_counts(rows: DataFrame, *columns: str) -> DataFrame:
    """Count rows per key as `n`. Partial aggregation combines duplicates before the shuffle."""
    return rows.groupBy(*columns).agg(F.count("*").alias("n"))


def running_counts(
    counts: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Compute cumulative counts within each group, in ascending order.

    Adds `before`, the sum of `n` over the group's preceding values, and `total`, the sum over the
    whole group. A value therefore occupies positions `before` to `before + n - 1`.
    """
    counts = checkpoint(counts)
    size_bytes = size_in_bytes(counts)
    if size_bytes > SINGLE_SORT_BYTES:
        n_partitions = max(parallelism(counts), math.ceil(size_bytes / BYTES_PER_SLICE))
        return _sliced_running_counts(counts, group_cols, order_cols, n_partitions)
    return running_counts_in_window(counts, group_cols, order_cols)


def running_counts_in_window(
    counts: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Compute `running_counts` with a plain window, for groups that are known to be small."""
    window = Window.partitionBy(*group_cols)
    return counts.withColumns(
        {
            "before": _preceding_count(window, order_cols),
            "total": _total(window, order_cols),
        }
    )


def _sliced_running_counts(
    counts: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    n_partitions: int,
) -> DataFrame:
    """Compute running counts per range partition, then add offsets from preceding partitions.

    Range boundaries are sampled, so the partitions are checkpointed before being read twice. Only
    a partition's first and last groups can span other partitions, which bounds the broadcast size.
    """
    range_partitioned = counts.repartitionByRange(
        n_partitions, *group_cols, *order_cols
    )
    checkpointed = checkpoint(
        range_partitioned.withColumn("_slice", F.spark_partition_id())
    )
    keys = ["_slice", *group_cols]
    window = Window.partitionBy(*group_cols)
    offsets = (
        checkpointed.groupBy(*keys)
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "_offset": _preceding_count(window, ["_slice"]),
                "_total": _total(window, ["_slice"]),
            }
        )
        .filter(F.col("_total") > F.col("n"))
        .drop("n")
    )
    local_counts = running_counts_in_window(
        checkpointed.repartitionById(n_partitions, "_slice"), keys, order_cols
    )
    return (
        null_safe_join(local_counts, F.broadcast(offsets), keys, "left")
        .withColumn("before", F.col("before") + F.zeroifnull("_offset"))
        .withColumn("total", F.coalesce("_total", "total"))
        .drop("_slice", "_offset", "_total")
    )


def _preceding_count(window: WindowSpec, order_cols: Sequence[str]) -> Column:
    cumulative_window = window.orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum("n").over(cumulative_window) - F.col("n")


def _total(window: WindowSpec, order_cols: Sequence[str]) -> Column:
    """Sum `n` per group, ordered like `_preceding_count` to share its sort and window operator."""
    full_window = window.orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum("n").over(full_window)


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    size: int,
) -> DataFrame:
    """Return the first `size` rows of each group, with a 1-based `position`.

    Spark turns the filter on a row number into a limit that each task applies before the
    shuffle, so even a large group shuffles only a few rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return rows.withColumn("position", position).filter(F.col("position") <= size)
