"""Data quality reports for the raw postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.operators import validation
from payscope.operators.cleaning import summarize_cleaning
from payscope.settings import DEFAULTS, Settings
from payscope.sources.tables import read_postings


def unexpected_categories(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return unexpected country and job level values with their row counts."""
    postings = read_postings(spark, data_dir, settings)
    return validation.find_unexpected_categories(postings, settings.categories)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each required column."""
    return validation.count_missing_values(read_postings(spark, data_dir))


def job_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find job IDs that violate uniqueness by appearing on rows with different content."""
    return validation.find_conflicting_ids(read_postings(spark, data_dir))


def reposted_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings that were reposted under a new job ID, returning one row per ID.

    Deduplication does not remove reposts, so labelled ones can leak across the train/test split.
    """
    return validation.find_reposts(read_postings(spark, data_dir))


def employer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employer names with multiple spellings, which fragment per-company aggregates."""
    return validation.find_spelling_variants(read_postings(spark, data_dir), "company")


def consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings that violate consistency rules on the salary, flag or skill columns."""
    return validation.count_rule_violations(read_postings(spark, data_dir))


def row_counts(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down the raw row count into unlabelled, duplicate, unusable, train and test rows."""
    test_share = settings.split.test_share
    usable_expr = "(labelled_rows - unusable_rows)"
    test_expr = f"({usable_expr} * {test_share.numerator} + {test_share.denominator - 1}) DIV {test_share.denominator}"
    return summarize_cleaning(read_postings(spark, data_dir, settings)).withColumns(
        {
            "train_rows": F.expr(f"{usable_expr} - {test_expr}"),
            "test_rows": F.expr(test_expr),
        }
    )
