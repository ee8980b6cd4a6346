"""Joins that handle skewed keys and lookup tables too large to broadcast."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from payscope.functions.columns import quoted
from payscope.runtime import checkpoint

BROADCAST_BYTES = 64 * 2**20

# Per-row overhead in a broadcast hash table, excluding the values themselves.
_HASHED_ROW_BYTES = 80

# Approximate row count at which a key is hot. Salting only the top `_MAX_HOT_KEYS` is enough: no
# other key can account for more than one row in 10,000.
HOT_KEY_ROWS = 10_000
_MAX_HOT_KEYS = 10_000
_SAMPLES_PER_HOT_KEY = 50
_MAX_SALT_BUCKETS = 2**14


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality. Each key column appears once in the result."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed rows to a lookup with one row per key (inner, left, semi or anti).

    The lookup is materialized and measured first. If small enough, it is broadcast to avoid
    shuffling `rows`. Otherwise both sides are shuffled, with the hot keys of `rows` salted.
    """
    return join_materialized_lookup(rows, checkpoint(lookup), keys, how)


def join_materialized_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `join_lookup`, for a lookup that is already materialized and cheap to measure."""
    if fits_in_broadcast(lookup):
        return null_safe_join(rows, F.broadcast(lookup), keys, how)
    return join_salted(rows, lookup.hint("merge"), keys, how, find_hot_keys(rows, keys))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to the number of salt buckets it needs.

    Counts are estimated from a sample, which can affect a join's partitioning but never its result.
    """
    return find_hot_keys_in_sample(
        rows.select(F.xxhash64(*keys).alias("key")).sample(
            hot_key_sample_fraction(), seed=0
        )
    )


def hot_key_sample_fraction() -> float:
    """Return the sampling fraction needed to detect hot keys."""
    return min(1.0, _SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS)


def find_hot_keys_in_sample(sample: DataFrame) -> dict[int, int]:
    """Map each hot `key` to its salt bucket count, given a `hot_key_sample_fraction` sample."""
    key_counts = sample.groupBy("key").count()
    fraction = hot_key_sample_fraction()
    hot_key_counts = key_counts.filter(
        F.col("count") >= fraction * HOT_KEY_ROWS
    ).orderBy(F.desc("count"))
    return {
        key: min(
            2 ** math.ceil(sample_count / fraction / HOT_KEY_ROWS).bit_length(),
            _MAX_SALT_BUCKETS,
        )
        for key, sample_count in hot_key_counts.take(_MAX_HOT_KEYS)
    }


def is_hot(keys: Sequence[str], hot: Sequence[int]) -> Column:
    """Return whether a row's key hash is in `hot`, the hashes from `find_hot_keys`."""
    if not hot:
        return F.lit(False)
    hash_literals = ", ".join(f"{key}L" for key in hot)
    return F.expr(f"xxhash64({', '.join(map(quoted, keys))}) IN ({hash_literals})")


def salt_bucket_count(keys: Sequence[str], hot: Mapping[int, int]) -> Column:
    """Return the salt bucket count for a row's key, given the result of `find_hot_keys`."""
    n_buckets = F.lit(1)
    for count in set(hot.values()):
        key_hashes = [
            key for key, required_buckets in hot.items() if required_buckets == count
        ]
        n_buckets = F.when(is_hot(keys, key_hashes), count).otherwise(n_buckets)
    return n_buckets


def join_salted(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    left_hot_keys: Mapping[int, int],
    right_hot_keys: Mapping[int, int] | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting each side's hot keys to spread them across tasks."""
    if right_hot_keys and how != "inner":
        raise ValueError("Only an inner join can be salted on both sides")
    salt_cols = []
    if left_hot_keys:
        rows, other = _salt(rows, other, keys, left_hot_keys, "_salt")
        salt_cols.append("_salt")
    if right_hot_keys:
        other, rows = _salt(other, rows, keys, right_hot_keys, "_second_salt")
        salt_cols.append("_second_salt")
    return null_safe_join(rows, other, [*keys, *salt_cols], how).drop(*salt_cols)


def _salt(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot: Mapping[int, int],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Split hot keys into salt buckets and replicate the matching `other` rows to every bucket.

    The salt is derived from the partition id, so unlike a random salt it is stable across retries.
    """
    n_buckets = salt_bucket_count(keys, hot)
    return (
        skewed.withColumn(salt_col, F.spark_partition_id() % n_buckets),
        other.withColumn(salt_col, F.explode(F.sequence(F.lit(0), n_buckets - 1))),
    )


def fits_in_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is small enough to broadcast."""
    return size_in_bytes(df, _HASHED_ROW_BYTES) <= BROADCAST_BYTES


def size_in_bytes(df: DataFrame, row_overhead_bytes: int = 16) -> int:
    """Estimate the size of a materialized DataFrame of text, numbers and numeric arrays or structs."""
    size_exprs = [f"{row_overhead_bytes}L"]
    for field in df.schema:
        name = quoted(field.name)
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"16 + coalesce(octet_length({name}), 0)")
        elif isinstance(field.dataType, ArrayType):
            element_bytes = _fixed_bytes(field.dataType.elementType)
            size_exprs.append(
                f"24 + {element_bytes}L * coalesce(array_size({name}), 0)"
            )
        else:
            size_exprs.append(str(_fixed_bytes(field.dataType)))
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def _fixed_bytes(kind: DataType) -> int:
    return 16 + 8 * len(kind) if isinstance(kind, StructType) else 8
