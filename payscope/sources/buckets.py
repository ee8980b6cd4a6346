"""Large tables bucketed and sorted by key hash, so they can be joined without being shuffled."""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.columns import quoted
from payscope.operators.joins import find_hot_keys, salt_bucket_count, size_in_bytes
from payscope.runtime import resolve_hadoop_path, scratch_tables
from payscope.sources.storage import exists, read_json, write_json

# A single task sorts and joins each bucket. Even narrow rows have memory overhead, so limit both
# bytes and rows.
BUCKET_BYTES = 512 * 2**20
BUCKET_ROWS = 1_000_000
_MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class BucketedTable:
    """A table bucketed by `slot`, a salted key hash. Each `hot` key spans multiple salt values.

    Spark reads bucketing metadata only from its catalog. The files are registered there
    temporarily on write and read, so no persistent metastore is required.
    """

    rows: DataFrame
    keys: Sequence[str]
    count: int
    hot: Mapping[int, int]

    @staticmethod
    def exist(spark: SparkSession, path: str) -> bool:
        return exists(spark, f"{path}/layout.json")

    @staticmethod
    def write(df: DataFrame, path: str, keys: Sequence[str]) -> None:
        """Size the buckets, write them to a new directory and commit by writing `layout.json`."""
        spark = df.sparkSession
        folder = f"rows-{uuid.uuid4().hex}"
        with scratch_tables(spark) as materialize, _temporary_table_name(
            spark
        ) as table_name:
            df = materialize(df)
            hot_keys = find_hot_keys(df, keys)
            required_buckets = max(
                size_in_bytes(df) / BUCKET_BYTES, df.count() / BUCKET_ROWS
            )
            num_buckets = min(math.ceil(required_buckets) or 1, _MAX_BUCKETS)
            salt = F.pmod(
                F.hash(*map(quoted, df.columns)), salt_bucket_count(keys, hot_keys)
            )
            partitioned_df = df.withColumn(
                "slot", _salted_key_hash(keys, salt)
            ).repartition(num_buckets, "slot")
            writer = partitioned_df.write.bucketBy(num_buckets, "slot").sortBy("slot")
            writer.saveAsTable(
                table_name,
                "parquet",
                path=_resolve_path_string(spark, f"{path}/{folder}"),
            )
        schema_ddl = partitioned_df.schema.toNullable().toDDL()
        layout = {
            "folder": folder,
            "keys": keys,
            "count": num_buckets,
            "hot": list(hot_keys.items()),
        }
        write_json(spark, f"{path}/layout.json", layout | {"columns": schema_ddl})

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        layout = read_json(spark, f"{path}/layout.json")
        data_path = _resolve_path_string(spark, f"{path}/{layout['folder']}")
        num_buckets = layout["count"]
        escaped_path = data_path.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({layout['columns']}) USING parquet "
                f"CLUSTERED BY (slot) SORTED BY (slot) INTO {num_buckets} BUCKETS LOCATION '{escaped_path}'"
            )
            return cls(
                spark.table(table_name),
                layout["keys"],
                num_buckets,
                dict(layout["hot"]),
            )

    def without(self, other_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key is not in `other_df`, using a null-safe anti join."""
        exploded_salts = F.explode(
            F.sequence(F.lit(0), salt_bucket_count(self.keys, self.hot) - 1)
        )
        keys_df = (
            other_df.select(*self.keys).distinct().withColumn("piece", exploded_salts)
        )
        return self._unmatched(
            self.rows,
            keys_df.withColumn("slot", _salted_key_hash(self.keys, F.col("piece"))),
        )

    def new_keys(self, other_df: DataFrame) -> DataFrame:
        """Return the distinct keys in `other_df` not yet stored. Stored keys must be unique."""
        return self._unmatched(
            self._dealt(other_df.select(*self.keys).distinct()), self.rows
        )

    def merged(
        self, other_df: DataFrame, merge_fn: Callable[[Column, Column], Column]
    ) -> DataFrame:
        """Return the stored rows with `other_df` upserted. Keys must be unique on each side.
        For matching keys, `merge_fn` combines the stored and incoming structs into one.
        """
        join_inputs = {"stored": self.rows, "other": self._dealt(other_df)}
        columns = self.rows.drop("slot").columns
        stored_df, incoming_df = (
            df.select("slot", F.struct(columns).alias(name))
            for name, df in join_inputs.items()
        )
        joined_df = stored_df.join(
            incoming_df, (stored_df.slot == incoming_df.slot) & self._same_key(), "full"
        )
        is_matched = stored_df.stored.isNotNull() & incoming_df.other.isNotNull()
        merged_row = F.coalesce(
            F.when(is_matched, merge_fn(stored_df.stored, incoming_df.other)),
            "stored",
            "other",
        )
        return joined_df.select(merged_row.alias("row")).select("row.*")

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.withColumn("slot", _salted_key_hash(self.keys, F.lit(0)))

    def _unmatched(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        join_condition = (
            F.col("stored.slot") == F.col("other.slot")
        ) & self._same_key()
        return (
            left_df.alias("stored")
            .join(right_df.alias("other"), join_condition, "anti")
            .drop("slot")
        )

    def _same_key(self) -> Column:
        """Compare the key columns to rule out hash collisions. Uses `between` because an equality
        would add a join key that the table is not bucketed by."""
        stored_key = F.struct(*(f"stored.{quoted(key)}" for key in self.keys))
        other_key = F.struct(*(f"other.{quoted(key)}" for key in self.keys))
        return stored_key.between(other_key, other_key)


def _salted_key_hash(keys: Sequence[str], salt: Column) -> Column:
    return F.xxhash64(*keys, salt)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, then drop the table, leaving its files intact."""
    table_name = f"payscope_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _resolve_path_string(spark: SparkSession, path: str) -> str:
    return resolve_hadoop_path(spark, path)[1].toString()
