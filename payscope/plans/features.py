"""Feature engineering jobs that turn postings into model inputs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions import features, skills
from payscope.functions.columns import quoted
from payscope.functions.salary import is_modelling_eligible, log_salary
from payscope.operators.cleaning import select_modelling_rows, unusable
from payscope.operators.encoding import FeatureSpace, summarize_columns, one_hot_encode
from payscope.operators.features import (
    engineer_modelling_features,
    fit_feature_space,
    with_base_features,
    with_matched_keywords,
)
from payscope.operators.text import tfidf
from payscope.operators.training_set import TrainingSet
from payscope.runtime import create_local_df, new_scratch_path, run_concurrently
from payscope.schema import POSTING_COLUMNS
from payscope.settings import DEFAULTS, Settings
from payscope.sources.storage import read_json, write_json, write_table
from payscope.sources.tables import (
    load_postings,
    read_feed,
    read_keywords,
    read_postings,
)


def build_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the target, base features and active indicators for postings eligible for modelling.

    Writes them to `features`, and labelled postings without a usable salary to `unusable`.
    """
    out_dir = out_dir or new_scratch_path(spark, "features")
    postings = load_postings(spark, data_dir, settings)
    rules = settings.features
    features_df = engineer_modelling_features(postings, rules).select(
        "job_id",
        "log_salary",
        *map(quoted, rules.base_features),
        features.active_indicators(rules).alias("indicators"),
    )
    stored_df, _ = run_concurrently(
        spark,
        lambda: write_table(features_df, f"{out_dir}/features"),
        lambda: write_table(unusable(postings).distinct(), f"{out_dir}/unusable"),
    )
    return stored_df


def export_engineered_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the wide table `engineered` for downstream tools and return a summary of its columns.

    It contains the deduplicated modelling rows with their text, features and one-hot encoded level
    and country. See `escape_column_names` for how case-insensitive name collisions are avoided.
    """
    postings = load_postings(spark, data_dir, settings)
    rules = settings.features
    fitted_space = feature_space(postings, settings)
    space = replace(
        fitted_space, vocabularies=dict(reversed(fitted_space.vocabularies.items()))
    )
    features_df = with_base_features(
        postings.filter(is_modelling_eligible()).distinct(), rules
    ).select(
        *POSTING_COLUMNS,
        skills.skill_items().alias("skills_list"),
        log_salary().alias("log_salary"),
        *map(
            quoted,
            ["is_senior", "experience_tier", *rules.skill_flags, "is_remote_int"],
        ),
    )
    path = f"{out_dir or new_scratch_path(spark, 'engineered')}/engineered"
    stored_df = write_table(one_hot_encode(features_df, space), path)
    return summarize_columns(stored_df, len(space.names) - len(space.numeric))


def parse_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each posting's skills into an array, empty unless the text is a well-formed list."""
    return read_postings(spark, data_dir).select(
        "job_id",
        skills.skill_items().alias("skills_list"),
        skills.is_well_formed().alias("well_formed"),
    )


def skill_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each posting's skills against the `skill_keywords` table."""
    matches_df = with_matched_keywords(
        read_postings(spark, data_dir), read_keywords(spark, data_dir)
    )
    return matches_df.select("job_id", "matched", F.size("matched").alias("n_matched"))


def log_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salary and log salary of each posting eligible for modelling."""
    eligible_df = select_modelling_rows(
        read_postings(spark, data_dir), "job_id", "salary_avg"
    )
    return eligible_df.select("job_id", "salary_avg", log_salary().alias("log_salary"))


def seniority_flag(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag whether each posting's job level is senior."""
    flag = features.is_senior(settings.features).cast("int").alias("is_senior")
    return read_postings(spark, data_dir, settings).select("job_id", "job_level", flag)


def segment_label(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each posting to the premium or standard salary segment used in reports."""
    label = features.segment(settings.features).alias("segment")
    return read_postings(spark, data_dir, settings).select("job_id", "job_level", label)


def experience_tier(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Bucket each posting's required experience into a tier."""
    tier = features.experience_tier(settings.features).alias("experience_tier")
    return read_postings(spark, data_dir, settings).select(
        "job_id", "experience_required", tier
    )


def remote_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each posting is remote, as 1, 0 or null."""
    flag = features.remote_flag().alias("is_remote_int")
    return read_postings(spark, data_dir).select("job_id", flag)


def one_hot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit vocabularies on postings, save them to `features.json`, and one-hot encode the feed."""
    path = f"{out_dir or new_scratch_path(spark, 'encoder')}/features.json"
    postings = read_postings(spark, data_dir, settings)
    write_json(spark, path, feature_space(postings, settings).to_document())
    saved_space = FeatureSpace.from_document(read_json(spark, path))
    return read_feed(spark, data_dir).select(
        "delivery_id",
        "job_id",
        saved_space.flags("country").alias("country_flags"),
        saved_space.flags("job_level").alias("level_flags"),
    )


def feature_columns(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ordered feature allow-list, which prevents target leakage from salary columns."""
    space = feature_space(read_postings(spark, data_dir, settings), settings)
    rows = [
        (position, name, "base" if position <= len(space.numeric) else "indicator")
        for position, name in enumerate(space.names, 1)
    ]
    return create_local_df(spark, rows, "position int, feature string, kind string")


def design_matrix(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the feature vector and log salary of each posting eligible for modelling."""
    postings = read_postings(spark, data_dir, settings)
    vector = feature_space(postings, settings).vector().alias("features")
    return engineer_modelling_features(postings, settings.features).select(
        "job_id", vector, "log_salary"
    )


def description_tfidf(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute TF-IDF weights for each description's terms, fitted on the training set only."""
    data = TrainingSet.prepare(
        load_postings(spark, data_dir, settings), settings, "description"
    )
    return tfidf(data.rows, data.train, "job_id", "split")


def feature_space(postings: DataFrame, settings: Settings = DEFAULTS) -> FeatureSpace:
    """Fit the feature space on raw postings. Duplicates add no categories, so they can remain."""
    return fit_feature_space(
        postings.filter(is_modelling_eligible()), settings.features
    )
