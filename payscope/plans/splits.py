"""Train/test splits and cross-validation fold assignments for the postings."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from payscope.operators.cleaning import select_modelling_rows
from payscope.operators.splitting import assign_folds, split_train_test, with_sample_key
from payscope.settings import DEFAULTS, Settings, Split
from payscope.sources.tables import read_postings

_OUTPUT_COLUMNS = ("job_id", "job_level", "salary_avg")


def split_stratified(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the seeded train/test split shared by all models, stratified by job level."""
    return _split(read_postings(spark, data_dir, settings), settings.split).select(
        *_OUTPUT_COLUMNS, "split"
    )


def split_random(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a seeded, exact-size train/test split without stratification or grouping by job."""
    split_config = replace(settings.split, stratify=None, by_job=False)
    return _split(read_postings(spark, data_dir, settings), split_config).select(
        *_OUTPUT_COLUMNS, "split"
    )


def kfold_assign(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each training row to a cross-validation fold."""
    postings = read_postings(spark, data_dir, settings)
    train_df = _split(postings, settings.split).filter("split = 'train'")
    return assign_folds(train_df, postings, settings.split).select(
        *_OUTPUT_COLUMNS, "fold"
    )


def _split(postings: DataFrame, split_config: Split) -> DataFrame:
    columns = dict.fromkeys([*_OUTPUT_COLUMNS, split_config.stratify or "job_id"])
    keyed_df = with_sample_key(select_modelling_rows(postings, *columns), split_config)
    return split_train_test(keyed_df, postings, split_config)
