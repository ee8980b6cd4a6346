"""Helpers for the documents table, and the word definition shared by all operators.

A document is a row with an integer `doc_id` and a `text`. Operators read only the columns they
need and pass all others through unchanged, regardless of their names.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.runtime import parallelism
from payscope.sources.storage import folder_size_bytes
from payscope.sources.tables import table_path

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

_SMALL_TABLE_BYTES = 256 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from a data directory.

    A small table with few files is repartitioned to use all cores. Larger tables are not shuffled.
    """
    path = table_path(spark, data_dir, "documents")
    documents = spark.read.parquet(path)
    n_partitions = parallelism(documents)
    if (
        len(documents.inputFiles()) * 2 < n_partitions
        and folder_size_bytes(spark, path) < _SMALL_TABLE_BYTES
    ):
        return documents.repartition(n_partitions)
    return documents


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def word_count(text_col: str = "text") -> Column:
    """Return the number of words in a text, or 0 if it is null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def nest_input_rows(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` alongside the input row, nested in a struct to avoid name collisions."""
    return documents.select(F.struct("*").alias("document"), *columns)


def unnest_input_rows(nested_df: DataFrame) -> DataFrame:
    """Restore the input rows nested by `nest_input_rows`."""
    return nested_df.select("document.*")
