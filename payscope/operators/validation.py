"""Data quality checks on raw postings. They report issues without dropping rows."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from payscope.functions.columns import (
    row_hash,
    is_finite,
    is_unexpected_value,
    percent,
    quoted,
    has_multiple_values,
)
from payscope.functions.salary import is_labelled
from payscope.functions.skills import skill_count
from payscope.operators.cleaning import row_key
from payscope.operators.joins import join_lookup
from payscope.runtime import stage
from payscope.schema import CONTENT_COLUMNS
from payscope.settings import DEFAULTS, Categories

log = logging.getLogger(__name__)

MIDPOINT_TOLERANCE = 0.01
_MAX_VALUES_IN_WARNING = 50
_WHITESPACE_PATTERN = r"[ \t\r\n\u00a0]+"


def validate(postings: DataFrame, expected: Categories = DEFAULTS.categories) -> None:
    """Warn about unexpected categories, listing the most frequent, and log missing salary counts."""
    unexpected = find_unexpected_categories(postings, expected)
    top_values = unexpected.orderBy(F.desc("n_rows"), "value").take(
        _MAX_VALUES_IN_WARNING
    )
    for column, value, n_rows in top_values:
        log.warning("Unexpected %s value %r in %d rows", column, value, n_rows)
    if len(top_values) == _MAX_VALUES_IN_WARNING:
        n_values, n_rows = unexpected.agg(F.count("*"), F.sum("n_rows")).first()
        if n_remaining := n_values - len(top_values):
            n_rows -= sum(row.n_rows for row in top_values)
            log.warning(
                "%d more unexpected values occur %d times in all", n_remaining, n_rows
            )
    if log.isEnabledFor(logging.INFO):
        salary_stats = count_missing_values(postings.select("salary_avg")).first()
        log.info(
            "salary_avg is missing in %d of %d rows",
            salary_stats.n_missing,
            salary_stats.n_rows,
        )


def find_unexpected_categories(
    postings: DataFrame, expected: Categories = DEFAULTS.categories
) -> DataFrame:
    """Return the countries and levels outside the expected sets, with their row counts."""
    allowed_by_col = {"country": expected.countries, "job_level": expected.levels}
    unexpected_exprs = [
        F.when(is_unexpected_value(name, allowed), F.col(name)).alias(name)
        for name, allowed in allowed_by_col.items()
    ]
    values = postings.select(*unexpected_exprs).unpivot(
        [], list(allowed_by_col), "column_name", "value"
    )
    return (
        values.dropna()
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n_rows"))
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column."""
    conditions = {}
    for field in df.schema:
        value = F.col(quoted(field.name))
        can_be_nan = isinstance(field.dataType, DoubleType | FloatType)
        conditions[field.name] = (
            value.isNull() | F.isnan(value) if can_be_nan else value.isNull()
        )
    return _count_by_condition(df, conditions).toDF(
        "column_name", "n_rows", "n_missing", "missing_pct"
    )


def count_rule_violations(postings: DataFrame) -> DataFrame:
    """Count the postings that violate each documented cross-column constraint."""
    salary_min = F.col("salary_min")
    salary_max = F.col("salary_max")
    salary_avg = F.col("salary_avg")
    all_finite = is_finite(salary_min) & is_finite(salary_max) & is_finite(salary_avg)
    rules = {
        "flag_without_salary": is_labelled() & salary_avg.isNull(),
        "salary_without_flag": ~is_labelled() & salary_avg.isNotNull(),
        "min_above_max": salary_min > salary_max,
        "not_midpoint": all_finite
        & (F.abs(salary_avg - (salary_min + salary_max) / 2) > MIDPOINT_TOLERANCE),
        "malformed_skills": F.col("skills").isNotNull() & F.col("n_items").isNull(),
        "wrong_skill_count": F.col("num_skills") != F.col("n_items"),
    }
    counts = _count_by_condition(postings.withColumn("n_items", skill_count()), rules)
    return counts.drop("n_rows").toDF("rule", "n_failed", "failed_pct")


def _count_by_condition(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Count rows matching each condition in one pass, returning name, n_rows, count and percentage."""
    counts = [
        F.struct(F.lit(name).alias("name"), F.count_if(condition).alias("n"))
        for name, condition in conditions.items()
    ]
    totals = df.agg(F.count("*").alias("n_rows"), F.array(*counts).alias("counts"))
    exploded = totals.select("n_rows", F.inline("counts"))
    return exploded.select("name", "n_rows", "n", percent(F.col("n"), F.col("n_rows")))


def find_conflicting_ids(postings: DataFrame) -> DataFrame:
    """Find job IDs shared by conflicting rows, and the columns in which those rows differ.

    A first pass over the ID column alone finds the few duplicate IDs. Only their rows are
    compared, using hashes in place of string values.
    """
    id_counts = postings.groupBy("job_id").count()
    duplicate_ids = id_counts.filter(F.col("count") > 1).select("job_id")
    compare_cols = {}
    for field in postings.drop("job_id").schema:
        value = F.col(field.name)
        is_string = isinstance(field.dataType, StringType)
        compare_cols[field.name] = (
            F.when(value.isNotNull(), F.xxhash64(value)) if is_string else value
        )
    hashed = postings.withColumns({"row_key": row_key(), **compare_cols})
    candidates = join_lookup(hashed, duplicate_ids, ["job_id"])
    versions = candidates.groupBy("job_id", "row_key", *compare_cols).count()
    differing_cols = [
        F.when(
            has_multiple_values(name) | F.count(name).between(1, F.count("*") - 1), name
        )
        for name in compare_cols
    ]
    jobs = versions.groupBy("job_id").agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.concat_ws(",", *differing_cols).alias("differing_columns"),
    )
    return jobs.filter(F.col("n_versions") > 1)


def find_reposts(postings: DataFrame) -> DataFrame:
    """Find job IDs whose posting also appears under another ID with all other columns equal."""
    content_hash = row_hash(CONTENT_COLUMNS).alias("advert")
    hashed = stage(
        postings.select(
            content_hash, "job_id", is_labelled().alias("labelled")
        ).distinct()
    )
    content_groups = hashed.groupBy("advert").agg(
        F.min("job_id").alias("first_job_id"), F.count("*").alias("n_job_ids")
    )
    reposts = join_lookup(
        hashed, content_groups.filter(F.col("n_job_ids") > 1), ["advert"]
    )
    return reposts.select("job_id", "first_job_id", "n_job_ids", "labelled")


def find_spelling_variants(postings: DataFrame, column: str) -> DataFrame:
    """Find names that differ only in case and whitespace, with their canonical `usual_name`.

    The canonical name is the most frequent spelling, with ties broken by code point order.
    """
    normalized = F.trim(F.regexp_replace(F.lower(column), _WHITESPACE_PATTERN, " "))
    counts = (
        postings.dropna(subset=column).groupBy(column).agg(F.count("*").alias("n_rows"))
    )
    spellings = stage(counts.withColumn("folded", normalized))
    canonical_names = spellings.groupBy("folded").agg(
        F.min_by(column, F.struct(-F.col("n_rows"), column)).alias("usual_name"),
        F.count("*").alias("n_spellings"),
    )
    variants = join_lookup(
        spellings, canonical_names.filter(F.col("n_spellings") > 1), ["folded"]
    )
    return variants.select(column, "usual_name", "n_rows", "n_spellings")
