"""The two keyed posting tables that are updated from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from payscope.operators.versions import combine_histories, combine_two_histories
from payscope.schema import POSTING_SCHEMA
from payscope.sources.keyed_table import Combiner, KeyedTable


def merged_postings(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of postings merged with later scrapes. `origin` is each row's source."""
    return KeyedTable(spark, path, _build_store_schema("origin string"), ["job_id"])


def latest_postings(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each feed job's latest version, first scrape time and delivery count."""
    schema = _build_store_schema("first_scraped_at timestamp, n_deliveries bigint")
    combiner = Combiner(combine_histories, combine_two_histories)
    return KeyedTable(spark, path, schema, ["job_id"], combiner)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the merged or latest postings table at `path`, detecting which from its columns."""
    merged = merged_postings(spark, path)
    return (
        merged if merged.has_declared_columns() else latest_postings(spark, path)
    ).read()


def _build_store_schema(extra_columns_ddl: str) -> StructType:
    metadata_schema = StructType.fromDDL(
        f"delivery_id bigint, scraped_at timestamp, {extra_columns_ddl}"
    )
    return StructType([*POSTING_SCHEMA, *metadata_schema])
