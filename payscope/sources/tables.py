"""Readers for the input tables, each stored in a data folder as `<name>.parquet`."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.operators.validation import validate
from payscope.runtime import collect_bounded, parallelism, stage
from payscope.schema import (
    FEED_SCHEMA,
    REPORT_SCHEMA,
    conform_to_schema,
    require_columns,
)
from payscope.settings import DEFAULTS, Settings
from payscope.sources import exports, storage
from payscope.sources.keyed_table import KeyedTable
from payscope.sources.posting_stores import read_store
from payscope.sources.text_values import cast_posting_columns

MAX_KEYWORDS = 10_000


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's path, raising FileNotFoundError if it does not exist."""
    path = f"{str(data_dir).rstrip('/')}/{name}.parquet"
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"No {name} table at {path}")
    return path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, data_dir, name))


def read_postings(
    spark: SparkSession, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read postings from a data folder, a job's output table, or a .parquet, .csv or .xlsx file.

    Raises FileNotFoundError if the path does not exist, and ValueError for an unsupported format
    or missing required columns.
    """
    path = str(path).rstrip("/")
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"No postings at {path}")
    suffix = posixpath.splitext(path)[1].lower()
    if suffix == ".parquet":
        return conform_to_schema(spark.read.parquet(path))
    if suffix == exports.CSV:
        return read_postings_csv(spark, path, settings.csv.multi_line)
    if storage.is_folder(spark, path):
        return conform_to_schema(_read_folder(spark, path))
    if suffix == exports.WORKBOOK:
        return _read_workbook(spark, path)
    raise ValueError(f"Unsupported file type {suffix!r}: use .parquet, .csv or .xlsx")


def load_postings(
    spark: SparkSession, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Call `read_postings` and warn about any unexpected countries or job levels."""
    postings = read_postings(spark, path, settings)
    validate(postings, settings.categories)
    return postings


def read_postings_csv(
    spark: SparkSession, path: str, multi_line: bool = True
) -> DataFrame:
    """Read CSV files of any size that share one header, resolving columns by name.

    Multiline CSV files are not splittable. If no field contains a line break, pass
    `multi_line=False` so that a single large file is read in parallel. Records follow the
    same parsing rules as in `payscope.sources.exports`.
    """
    raw_df = spark.read.csv(
        path, header=True, multiLine=multi_line, escape='"', enforceSchema=False
    )
    require_columns(raw_df)
    return raw_df.select(*cast_posting_columns())


def read_posting_files(spark: SparkSession, path: str) -> DataFrame:
    """Read uploaded exports from the `posting_files` table, falling back to the files at `path`."""
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"No exports at {path}")
    if not storage.exists(spark, f"{path}/posting_files.parquet"):
        return exports.read_drop_folder(spark, str(path))
    files = read_table(spark, path, "posting_files")
    # Decoding is expensive per stored byte, so even a table with few splits is worth repartitioning.
    n_partitions = parallelism(files)
    return (
        files.repartition(n_partitions, "file_id")
        if files.rdd.getNumPartitions() < n_partitions
        else files
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all feed deliveries to date as a batch DataFrame."""
    return conform_to_schema(read_table(spark, data_dir, "posting_feed"), FEED_SCHEMA)


def read_feed_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the `posting_feed` table as a stream of deliveries, using its declared schema.

    With an explicit schema, missing columns are read as nulls, so the files are validated first.
    """
    path = table_path(spark, data_dir, "posting_feed")
    require_columns(spark.read.parquet(path), FEED_SCHEMA.fieldNames())
    if not storage.is_folder(spark, path):
        # The file stream source needs a folder or a glob, so pass a single file as a glob.
        parent, _, name = path.rpartition("/")
        path = f"{parent}/{{{name}}}"
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return conform_to_schema(reader.parquet(path), FEED_SCHEMA)


def read_keywords(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the configured skill keywords, lowercased, deduplicated and sorted by code point."""
    keywords = read_table(spark, data_dir, "skill_keywords").select(F.lower("keyword"))
    rows = collect_bounded(keywords.dropna().distinct(), MAX_KEYWORDS, "skill keywords")
    return sorted(row[0] for row in rows)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per `metrics.json` file matching the path or glob."""
    return spark.read.json(path, REPORT_SCHEMA, multiLine=True, mode="FAILFAST")


def _read_folder(spark: SparkSession, path: str) -> DataFrame:
    if not storage.exists(spark, f"{path}/postings.parquet"):
        if KeyedTable.exists(spark, path):
            return read_store(spark, path)
        if storage.is_table(spark, path):
            return spark.read.parquet(path)
    return read_table(spark, path, "postings")


def _read_workbook(spark: SparkSession, path: str) -> DataFrame:
    decoded = exports.decode_exports(exports.read_drop_folder(spark, path))
    decoded = stage(decoded.repartition(parallelism(decoded)))
    summary = exports.summarize_file_statuses(decoded).first()
    if summary is None or summary.status == exports.UNREADABLE:
        raise ValueError(f"Not a readable workbook: {path}")
    if summary.status == exports.MISSING_COLUMNS:
        raise ValueError(
            f"Missing required columns: {summary.missing_columns.replace(',', ', ')}"
        )
    return exports.loaded_postings(decoded).drop("file_id")
