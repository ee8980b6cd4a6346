"""Jobs that clean and correct raw postings."""

import logging

from pyspark.sql import DataFrame, SparkSession

from payscope.functions.skills import skill_items
from payscope.operators.cleaning import correct_currency, labelled, unlabelled
from payscope.runtime import new_scratch_path, run_concurrently
from payscope.schema import SALARY_COLUMNS
from payscope.settings import DEFAULTS, Settings
from payscope.sources.storage import write_json, write_table
from payscope.sources.tables import load_postings, read_postings

log = logging.getLogger(__name__)


def clean_postings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return deduplicated postings that disclose a salary, with their skills parsed.

    Writes them to `labelled`, the rest to `unlabelled` for pricing, and counts to `counts.json`.
    """
    out_dir = out_dir or new_scratch_path(spark, "clean")
    postings = load_postings(spark, data_dir, settings)
    cleaned_df = labelled(postings).distinct().withColumn("skills_list", skill_items())
    labelled_df, n_unlabelled, n_raw = run_concurrently(
        spark,
        lambda: write_table(cleaned_df, f"{out_dir}/labelled"),
        lambda: write_table(unlabelled(postings), f"{out_dir}/unlabelled").count(),
        postings.count,
    )
    counts = {"labelled_rows": labelled_df.count(), "unlabelled_rows": n_unlabelled}
    counts["duplicate_rows"] = n_raw - sum(counts.values())
    write_json(spark, f"{out_dir}/counts.json", counts)
    log.info("Cleaned %d postings: %s", n_raw, counts)
    return labelled_df


def filter_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings flagged as disclosing a salary, including duplicates."""
    return labelled(read_postings(spark, data_dir))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate labelled and unlabelled postings on all columns."""
    return read_postings(spark, data_dir).distinct()


def currency_correction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Convert salaries that were stored in rupees to USD, and write all rows to `corrected`."""
    corrected_df = correct_currency(
        read_postings(spark, data_dir, settings), settings.currency
    )
    stored_df = write_table(
        corrected_df, f"{out_dir or new_scratch_path(spark, 'currency')}/corrected"
    )
    return stored_df.select("job_id", "country", "converted", *SALARY_COLUMNS)
