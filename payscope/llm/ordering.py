"""Range partitioning and prefix sums over a global ordering, without a single-partition sort."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from payscope.operators.joins import join_lookup

# Approximate cap on the number of ranges. Beyond it, ranges grow in size instead.
MAX_RANGES = 2**16

# Oversampling factor: only every nth sampled key becomes a splitter, which evens out range sizes.
_SAMPLES_PER_RANGE = 8


@dataclass(frozen=True)
class Ranges:
    """Contiguous ranges of a sort key. Each but the last ends at a splitter, a key from the data.

    Splitters are sampled at random. They affect how work is distributed, but never the result.
    """

    key: Column
    splitters: Column
    count: int

    @classmethod
    def of(
        cls, df: DataFrame, key: Column, target_size: int, weight: Column | int = 1
    ) -> "Ranges":
        """Build ranges of about `target_size` rows each, or that much total `weight`."""
        keys = df.select(key.alias("key"), F.lit(weight).alias("weight"))
        total_weight = keys.agg(F.sum("weight")).first()[0] or 0
        sample_interval = (
            max(target_size, total_weight / MAX_RANGES) / _SAMPLES_PER_RANGE
        )
        sampled_keys = keys.filter(F.rand(0) * sample_interval < F.col("weight"))
        sorted_keys = F.sort_array(F.collect_set("key"))
        splitters = F.filter(
            sorted_keys, lambda _, index: (index + 1) % _SAMPLES_PER_RANGE == 0
        )
        splitters_df = sampled_keys.agg(splitters.alias("splitters"))
        splitters_json, n_splitters = splitters_df.select(
            F.to_json("splitters"), F.array_size("splitters")
        ).first()
        return cls(
            key,
            F.from_json(F.lit(splitters_json), splitters_df.schema[0].dataType),
            n_splitters + 1,
        )

    def number(self) -> Column:
        """Return a row's zero-based range index using binary search. Null keys go to range 0."""
        steps = [2**power for power in reversed(range(self.count.bit_length()))]

        def advance(index: Column, step: Column) -> Column:
            is_below_key = F.get(self.splitters, index + step - 1) < self.key
            return F.when(is_below_key, index + step).otherwise(index)

        return F.aggregate(F.lit(steps), F.lit(0), advance)


def exclusive_running_sum(value: Column | str, window: WindowSpec) -> Column:
    """Sum a value over the preceding rows of a window, excluding the current row."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(preceding), F.lit(0))


def with_prefix_sums(
    df: DataFrame,
    value_col: str,
    ranges: Ranges,
    group_cols: Sequence[str] = (),
    narrow_df: DataFrame | None = None,
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of an integer column within each group.

    Range totals are aggregated before the shuffle, and each range is offset by the preceding
    totals, so groups can be any size. `narrow_df` is an optional DataFrame with the same keys and
    values that is cheaper to aggregate.
    """
    partition_cols = [*group_cols, "range"]
    narrow_df = (df if narrow_df is None else narrow_df).withColumn(
        "range", ranges.number()
    )
    range_totals = narrow_df.groupBy(*partition_cols).agg(
        F.sum(value_col).alias("total")
    )
    group_window = Window.partitionBy(*group_cols).orderBy("range")
    range_offsets = range_totals.select(
        *partition_cols, exclusive_running_sum("total", group_window).alias("before")
    )
    with_offsets = join_lookup(
        df.withColumn("range", ranges.number()), range_offsets, partition_cols
    )
    local_sum = exclusive_running_sum(
        value_col, Window.partitionBy(*partition_cols).orderBy(ranges.key)
    )
    return with_offsets.withColumn("before", F.col("before") + local_sum).drop("range")
