"""Jobs that ingest postings from uploaded exports and the incremental scrape feed."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.operators.joins import join_lookup
from payscope.operators.training_set import TrainingSet
from payscope.operators.validation import validate
from payscope.operators.versions import get_feed_upserts, build_initial_store
from payscope.runtime import new_scratch_path, run_concurrently, stage
from payscope.schema import POSTING_COLUMNS
from payscope.settings import DEFAULTS, Settings
from payscope.sources import exports
from payscope.sources.posting_stores import merged_postings
from payscope.sources.storage import (
    commit_table,
    committed_folders,
    read_committed,
    write_json,
    write_table,
)
from payscope.sources.tables import read_feed, read_posting_files, read_postings

log = logging.getLogger(__name__)


def ingest_posting_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load new CSV and workbook exports into one postings table and return each file's status.

    Writes the `postings` and `files` tables, partitioned by `load`. Files already in `files` are
    skipped. A load completes when its statuses are committed; a restart retries an incomplete load.
    """
    out_dir = out_dir or new_scratch_path(spark, "ingest")
    status_path = f"{out_dir}/files"
    files = read_posting_files(spark, data_dir)
    n_loads = len(committed_folders(spark, status_path))
    if n_loads:
        processed_files = read_committed(spark, status_path, exports.FILE_STATUS_SCHEMA)
        new_file_ids = files.select("file_id").join(processed_files, "file_id", "anti")
        if new_file_ids.isEmpty():
            return processed_files
        files = join_lookup(files, new_file_ids, ["file_id"], "semi")

    decoded_df = stage(exports.decode_exports(files))
    postings = write_table(
        exports.loaded_postings(decoded_df), f"{out_dir}/postings/load={n_loads}"
    )
    validate(postings, settings.categories)
    _write_file_statuses(decoded_df, f"{status_path}/load={n_loads}", settings)
    return read_committed(spark, status_path, exports.FILE_STATUS_SCHEMA)


def scan_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read typed postings from all valid CSV exports and write each file's status to `files`."""
    return _scan_exports(
        spark, data_dir, exports.CSV, out_dir or new_scratch_path(spark, "scan")
    )


def scan_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read typed postings from all valid workbooks and write each file's status to `files`."""
    return _scan_exports(
        spark, data_dir, exports.WORKBOOK, out_dir or new_scratch_path(spark, "scan")
    )


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each required column's presence and position per export to detect schema drift."""
    return exports.check_headers(read_posting_files(spark, data_dir))


def files_to_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build feature matrices from raw exports and write `train`, `test` and `features.json`."""
    out_dir = out_dir or new_scratch_path(spark, "matrix")
    decoded_df = stage(exports.decode_exports(read_posting_files(spark, data_dir)))
    postings = (
        exports.loaded_postings(decoded_df).drop("file_id").dropna(subset="job_id")
    )
    data, _ = run_concurrently(
        spark,
        lambda: TrainingSet.prepare(postings, settings),
        lambda: _write_file_statuses(decoded_df, f"{out_dir}/files", settings),
    )
    columns = ["job_id", "split", data.space.vector().alias("features"), "log_salary"]
    train, test = run_concurrently(
        spark,
        lambda: write_table(data.train.select(*columns), f"{out_dir}/train"),
        lambda: write_table(data.test.select(*columns), f"{out_dir}/test"),
    )
    write_json(spark, f"{out_dir}/features.json", data.space.to_document())
    return train.unionByName(test)


def merge_feed_into_postings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each job's latest scrape into the stored postings, and return them with `origin`.

    The first run initializes the table with the deduplicated postings. Each merge is atomic and
    writes only the changed rows.
    """
    feed = read_feed(spark, data_dir)
    table = merged_postings(
        spark, f"{out_dir or new_scratch_path(spark, 'merge')}/postings"
    )
    if table.last_commit() < 0:
        table.upsert(build_initial_store(read_postings(spark, data_dir)), commit=0)
    upserts = stage(get_feed_upserts(table.read(), feed))
    if not upserts.isEmpty():
        table.upsert(upserts, table.last_commit() + 1)
    return table.read().select(*POSTING_COLUMNS, "origin")


def _scan_exports(
    spark: SparkSession, data_dir: str, suffix: str, out_dir: str
) -> DataFrame:
    files = read_posting_files(spark, data_dir).filter(exports.has_suffix(suffix))
    decoded_df = stage(exports.decode_exports(files))
    _write_file_statuses(decoded_df, f"{out_dir}/files", DEFAULTS)
    return exports.loaded_postings(decoded_df)


def _write_file_statuses(
    decoded_df: DataFrame, path: str, settings: Settings
) -> DataFrame:
    statuses = commit_table(
        exports.summarize_file_statuses(decoded_df, settings.categories), path
    )
    n_rejected = statuses.filter(F.col("status") != exports.LOADED).count()
    if n_rejected:
        log.warning("Skipped %d files; the reasons are in %s", n_rejected, path)
    return statuses
