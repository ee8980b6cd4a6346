"""Filtering, deduplication and correction of postings. Inputs come from `schema.conform_to_schema`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.functions.columns import row_hash, quoted
from payscope.functions.salary import (
    is_modelling_eligible,
    has_valid_salary,
    is_local_currency,
    to_usd,
    is_labelled,
)
from payscope.schema import POSTING_COLUMNS, SALARY_COLUMNS
from payscope.settings import DEFAULTS, CurrencyRule


def labelled(postings: DataFrame) -> DataFrame:
    """Return the postings that disclose pay, including duplicates."""
    return postings.filter(is_labelled())


def unlabelled(postings: DataFrame) -> DataFrame:
    """Return the postings that do not disclose pay and need a prediction."""
    return postings.filter(~is_labelled())


def unusable(postings: DataFrame) -> DataFrame:
    """Return the postings that are marked as disclosing pay but have no valid salary."""
    return postings.filter(is_labelled() & ~has_valid_salary())


def row_key() -> Column:
    """Return a content hash that identifies a posting, since `job_id` is not unique."""
    return row_hash(POSTING_COLUMNS)


def deduplicate_postings(
    postings: DataFrame, *keep_cols: str, **derived_cols: Column
) -> DataFrame:
    """Return one row per distinct posting, with its `row_key` and only the requested columns.

    Rows are compared on all posting columns, but descriptions make up most of the bytes and few
    jobs need them downstream, so the row hash is shuffled instead.
    """
    return deduplicate_with_counts(postings, *keep_cols, **derived_cols).drop("copies")


def deduplicate_with_counts(
    postings: DataFrame, *keep_cols: str, **derived_cols: Column
) -> DataFrame:
    """Deduplicate like `deduplicate_postings`, adding each posting's total row count as `copies`."""
    aliased_cols = [expr.alias(name) for name, expr in derived_cols.items()]
    columns = [quoted(name) for name in dict.fromkeys(keep_cols)]
    keyed_df = postings.select(row_key().alias("row_key"), *columns, *aliased_cols)
    return keyed_df.groupBy(*map(quoted, keyed_df.columns)).agg(
        F.count("*").alias("copies")
    )


def select_modelling_rows(
    postings: DataFrame, *keep_cols: str, **derived_cols: Column
) -> DataFrame:
    """Filter to postings with a disclosed, valid salary and apply `deduplicate_postings`."""
    return deduplicate_postings(
        postings.filter(is_modelling_eligible()), *keep_cols, **derived_cols
    )


def summarize_cleaning(postings: DataFrame) -> DataFrame:
    """Return a one-row summary of row counts by cleaning outcome, computed in a single scan."""
    key = F.when(is_labelled(), row_key()).alias("row_key")
    key_counts = postings.groupBy(key, is_modelling_eligible().alias("usable")).count()
    row_count = F.col("count")
    has_label = F.col("row_key").isNotNull()
    counts = {
        "raw_rows": F.sum(row_count),
        "unlabelled_rows": F.sum(F.when(~has_label, row_count)),
        "duplicate_rows": F.sum(F.when(has_label, row_count - 1)),
        "labelled_rows": F.count_if(has_label),
        "unusable_rows": F.count_if(has_label & ~F.col("usable")),
    }
    return key_counts.agg(*(F.zeroifnull(n).alias(name) for name, n in counts.items()))


def get_excluded_rows(
    postings: DataFrame, labelled_with_counts: DataFrame
) -> DataFrame:
    """Return the `job_id`, `reason` and `n_rows` of the raw rows excluded from modelling."""
    unlabelled_df = unlabelled(postings).select(
        "job_id", F.lit("unlabelled").alias("reason"), F.lit(1).alias("n_rows")
    )
    exclusion_counts = [
        (F.col("copies") - 1).alias("duplicate"),
        (~has_valid_salary()).cast("long").alias("unusable"),
    ]
    dropped_df = labelled_with_counts.unpivot(
        "job_id", exclusion_counts, "reason", "n_rows"
    )
    return unlabelled_df.unionByName(dropped_df.filter(F.col("n_rows") > 0))


def correct_currency(
    postings: DataFrame, rule: CurrencyRule = DEFAULTS.currency
) -> DataFrame:
    """Convert salaries stated in local currency to USD, and mark those rows as `converted`."""
    salaries = {name: to_usd(name, rule) for name in SALARY_COLUMNS}
    return postings.withColumns({"converted": is_local_currency(rule), **salaries})
