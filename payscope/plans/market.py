"""Salary benchmarks computed directly from the postings, without a pricing model."""

from pyspark.sql import DataFrame, SparkSession

from payscope.functions.salary import to_usd, log_salary
from payscope.models.premiums import premiums_by_country
from payscope.operators import market
from payscope.operators.encoding import FeatureSpace
from payscope.operators.features import engineer_modelling_features
from payscope.operators.trend import pay_trend
from payscope.operators.versions import pay_revisions
from payscope.runtime import new_scratch_path, stage
from payscope.settings import DEFAULTS, Settings
from payscope.sources.storage import write_table
from payscope.sources.tables import read_feed, read_keywords, read_postings

SKILLS_PER_GROUP = 20


def salary_benchmark_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `pay_bands`, the salary lookup table by country, level and job family."""
    bands = market.pay_bands(read_postings(spark, data_dir))
    return write_table(
        bands, f"{out_dir or new_scratch_path(spark, 'benchmark')}/pay_bands"
    )


def market_scale_check(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each country's median salary with all other markets to detect mixed currencies."""
    postings = read_postings(spark, data_dir, settings)
    return market.compare_market_medians(postings, settings.currency.threshold)


def disclosure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary disclosure rates to find groups under-represented in the training data."""
    return market.disclosure_rates_by(read_postings(spark, data_dir))


def seniority_premium(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the salary premium for senior roles by country and job family."""
    return market.compute_seniority_premium(
        read_postings(spark, data_dir, settings), settings.features
    )


def skill_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the salary premium for each configured skill by country."""
    return market.compute_skill_premiums(
        read_postings(spark, data_dir), read_keywords(spark, data_dir)
    )


def adjusted_premiums(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the adjusted salary premium for remote work and each skill flag by country.

    Controls for level, experience and the other skills. INR salaries are converted to USD first.
    """
    rules = settings.features
    features_df = engineer_modelling_features(
        read_postings(spark, data_dir, settings), rules
    ).drop("row_key")
    features_df = stage(
        features_df.withColumn(
            "log_salary", log_salary(to_usd("salary_avg", settings.currency))
        )
    )
    controls = [column for column in rules.encoded_columns if column != "country"]
    feature_space = FeatureSpace.learn(
        features_df, rules.base_features, controls, rules.max_categories
    )
    return premiums_by_country(
        features_df, feature_space, ["is_remote_int", *rules.skill_flags]
    )


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most requested skills by country and job family, to help select skill flags."""
    return market.most_requested_skills(
        read_postings(spark, data_dir), SKILLS_PER_GROUP
    )


def company_pay_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employer's salaries with the market for the same country and level."""
    return market.pay_index(read_postings(spark, data_dir))


def market_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact percentile of each disclosed salary within its country and level."""
    return market.compute_market_percentiles(read_postings(spark, data_dir))


def salary_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed postings whose salary was raised, cut, disclosed or withdrawn between scrapes.

    Frequent revisions indicate that stored salary labels go stale quickly.
    """
    return pay_revisions(read_feed(spark, data_dir))


def salary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly and rolling four-week median advertised salaries by country and level."""
    return pay_trend(read_feed(spark, data_dir))
