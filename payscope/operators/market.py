"""Salary benchmarks by country, level, job family, skill and employer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.columns import fill_unknown, percent, string_array
from payscope.functions.features import is_senior
from payscope.functions.salary import is_labelled
from payscope.functions.skills import skill_items
from payscope.operators.cleaning import deduplicate_postings, select_modelling_rows
from payscope.operators.features import with_matched_keywords
from payscope.operators.joins import join_lookup
from payscope.operators.quantiles import (
    group_medians,
    group_quantiles,
    medians_against_rest,
)
from payscope.operators.ranking import running_counts, top_n_per_group, value_counts
from payscope.runtime import stage
from payscope.settings import DEFAULTS, FeatureRules

ALL = "All"
DISCLOSURE_DIMENSIONS = ("country", "job_level", "search_keyword", "company")


def pay_bands(postings: DataFrame) -> DataFrame:
    """Compute the salary mean and quartiles by country, level and job family, with subtotals.

    `grain` is the number of dimensions a row is grouped by; rolled-up dimensions are set to 'All'.
    """
    dimensions = {
        "country_name": "country",
        "level_name": "job_level",
        "family": "search_keyword",
    }
    salaries = _materialize_salaries(
        postings, **{name: fill_unknown(source) for name, source in dimensions.items()}
    )
    grains = salaries.withColumn(
        "grain", F.explode(F.sequence(F.lit(0), F.lit(len(dimensions))))
    )
    rollup_cols = {
        name: F.when(F.col("grain") > depth, F.col(name)).otherwise(ALL)
        for depth, name in enumerate(dimensions)
    }
    group_cols = ["grain", *dimensions]
    quartiles = {"p25": 0.25, "median": 0.5, "p75": 0.75}
    bands = group_quantiles(
        grains.withColumns(rollup_cols), group_cols, quartiles, pay=F.col("value")
    )
    return bands.select(
        *group_cols, "n", (F.col("pay") / F.col("n")).alias("mean_salary"), *quartiles
    )


def compare_market_medians(
    postings: DataFrame, threshold: float = DEFAULTS.currency.threshold
) -> DataFrame:
    """Compare each country's median salary with the median across all other countries.

    A large ratio indicates a currency mismatch.
    """
    rows = select_modelling_rows(
        postings.dropna(subset="country"), "country", value=F.col("salary_avg")
    )
    meets_threshold = (F.col("value") >= threshold).cast("long")
    return medians_against_rest(rows, "country", n_million=meets_threshold).select(
        "country",
        "n",
        "n_million",
        F.col("median").alias("median_salary"),
        "median_elsewhere",
        F.try_divide("median", "median_elsewhere").alias("scale_ratio"),
    )


def disclosure_rates_by(
    postings: DataFrame, dimensions: Sequence[str] = DISCLOSURE_DIMENSIONS
) -> DataFrame:
    """Compute the salary disclosure rate of deduplicated postings for each dimension value."""
    dimension_cols = {name: fill_unknown(name) for name in dimensions}
    deduplicated = deduplicate_postings(
        postings, disclosed=is_labelled(), **dimension_cols
    )
    unpivoted = deduplicated.unpivot(
        "disclosed", list(dimensions), "dimension", "group_name"
    )
    return unpivoted.groupBy("dimension", "group_name").agg(
        F.count("*").alias("n"),
        F.count_if("disclosed").alias("n_disclosed"),
        percent(F.count_if("disclosed"), F.count("*")).alias("disclosed_pct"),
    )


def compute_seniority_premium(
    postings: DataFrame, rules: FeatureRules = DEFAULTS.features
) -> DataFrame:
    """Compute the salary premium of senior roles over all others, per country and job family."""
    group_cols = {
        "country_name": fill_unknown("country"),
        "family": fill_unknown("search_keyword"),
    }
    salaries = _materialize_salaries(postings, **group_cols, marked=is_senior(rules))
    return _compute_median_premium(salaries, list(group_cols), "premium", "standard")


def compute_skill_premiums(postings: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Compute the salary premium of postings matching each keyword over the rest, per country.

    Postings are exploded to one row per keyword and aggregated within the same task, so the
    exploded rows are never materialized or shuffled.
    """
    keywords = sorted({keyword.lower() for keyword in keywords})
    flagged = with_matched_keywords(postings, keywords)
    per_keyword = (
        _materialize_salaries(flagged, "matched", country_name=fill_unknown("country"))
        .withColumn("keyword", F.explode(string_array(keywords)))
        .withColumn("marked", F.array_contains("matched", F.col("keyword")))
    )
    return _compute_median_premium(
        per_keyword, ["keyword", "country_name"], "with", "without"
    )


def most_requested_skills(postings: DataFrame, top_n: int) -> DataFrame:
    """Return the most frequent skills per country and job family, with their share of postings."""
    group_cols = {
        "country_name": fill_unknown("country"),
        "family": fill_unknown("search_keyword"),
    }
    normalized_skills = F.transform(skill_items(), lambda item: F.trim(F.lower(item)))
    # Add an empty sentinel skill to every posting. It ranks first, and its count is the group size.
    skill = F.explode(F.array_union(F.array(F.lit("")), normalized_skills)).alias(
        "skill"
    )
    posting_skills = deduplicate_postings(postings, "skills", **group_cols).select(
        *group_cols, skill
    )
    counts = value_counts(posting_skills, *group_cols, "skill")
    top_skills = top_n_per_group(
        counts, list(group_cols), [F.desc("n"), "skill"], top_n + 1
    )
    return top_skills.select(
        *group_cols,
        (F.col("position") - 1).alias("position"),
        "skill",
        F.col("n").alias("n_postings"),
        (F.col("n") / F.max("n").over(Window.partitionBy(*group_cols))).alias("share"),
    ).filter(F.col("position") > 0)


def pay_index(postings: DataFrame) -> DataFrame:
    """Compute each employer's median ratio of salary to the median for that country and level."""
    market_keys = ["country", "job_level"]
    salaries = _materialize_salaries(postings, "company", *market_keys)
    market_medians = (
        group_medians(salaries, market_keys).filter(F.col("median") > 0).drop("n")
    )
    salary = F.col("value")
    market_median = F.col("median")
    ratios = join_lookup(
        salaries.dropna(subset="company"), market_medians, market_keys
    ).select(
        "company",
        (salary / market_median).alias("value"),
        (salary > market_median).cast("long").alias("above"),
    )
    indices = group_medians(ratios, ["company"], n_above_market=F.col("above"))
    return indices.withColumnRenamed("median", "pay_index")


def compute_market_percentiles(postings: DataFrame) -> DataFrame:
    """Compute each posting's salary percentile rank within its country and level.

    The rank is the percentage of lower salaries plus half the percentage of equal ones. Only
    distinct salaries are ranked, so repeated values do not add to the ranking cost.
    """
    market_keys = ["country", "job_level"]
    salaries = _materialize_salaries(postings, "job_id", *market_keys)
    join_keys = [*market_keys, "value"]
    ranked = running_counts(
        value_counts(salaries, *join_keys), market_keys, ["value"]
    ).select(
        *join_keys,
        F.col("total").alias("n_market"),
        percent(F.col("before") + F.col("n") / 2, F.col("total")).alias("percentile"),
    )
    return join_lookup(salaries, ranked, join_keys).withColumnRenamed(
        "value", "salary_avg"
    )


def _materialize_salaries(
    postings: DataFrame, *passthrough_cols: str, **derived_cols: Column
) -> DataFrame:
    """Materialize the modelling rows with the given columns and the salary as `value`."""
    rows = select_modelling_rows(
        postings, *passthrough_cols, **derived_cols, value=F.col("salary_avg")
    )
    return stage(rows.drop("row_key"))


def _compute_median_premium(
    salaries: DataFrame,
    group_cols: Sequence[str],
    marked_suffix: str,
    baseline_suffix: str,
) -> DataFrame:
    """Compare the median of each group's `marked` rows with that of its other rows."""
    cohorts = {marked_suffix: F.col("marked"), baseline_suffix: ~F.col("marked")}
    counts = {
        name: F.sum(F.when(condition, F.col("n")).otherwise(0))
        for name, condition in cohorts.items()
    }
    medians = {
        name: F.max(F.when(condition, F.col("median")))
        for name, condition in cohorts.items()
    }
    return (
        group_medians(salaries, [*group_cols, "marked"])
        .groupBy(*group_cols)
        .agg(
            *(count.alias(f"n_{name}") for name, count in counts.items()),
            *(median.alias(f"median_{name}") for name, median in medians.items()),
            (
                100
                * (F.try_divide(medians[marked_suffix], medians[baseline_suffix]) - 1)
            ).alias("premium_pct"),
        )
    )
