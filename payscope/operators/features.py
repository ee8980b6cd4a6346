"""Feature engineering for postings, in both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.columns import string_array
from payscope.functions.features import experience_tier, is_senior, remote_flag
from payscope.functions.salary import has_valid_salary, log_salary
from payscope.functions.skills import searchable_skills
from payscope.operators.cleaning import deduplicate_with_counts, labelled
from payscope.operators.encoding import FeatureSpace
from payscope.settings import DEFAULTS, FeatureRules

# Temporary column, so the skills list is parsed once per row rather than once per keyword.
_SKILL_TEXT = "_skill_text"


def with_base_features(
    postings: DataFrame, rules: FeatureRules = DEFAULTS.features
) -> DataFrame:
    """Add the columns listed in `rules.base_features`. Missing inputs stay null."""
    skill_flags = {
        name: F.zeroifnull(F.col(_SKILL_TEXT).contains(skill.lower()).cast("int"))
        for name, skill in rules.skill_flags.items()
    }
    derived_cols = {
        "experience_tier": experience_tier(rules),
        "is_senior": is_senior(rules).cast("int"),
        "is_remote_int": remote_flag(),
    }
    skill_text_df = postings.withColumn(_SKILL_TEXT, searchable_skills(rules.skills))
    return skill_text_df.withColumns(derived_cols | skill_flags).drop(_SKILL_TEXT)


def with_matched_keywords(postings: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Add `matched`: the lowercased keywords that occur within any item of the skills list."""
    keyword_array = string_array([keyword.lower() for keyword in keywords])
    text = F.col(_SKILL_TEXT)
    # Reference the text outside the lambda too, or the optimizer would inline its parsing there.
    matched = F.when(
        text.isNotNull(), F.filter(keyword_array, lambda term: text.contains(term))
    )
    skill_text_df = postings.withColumn(_SKILL_TEXT, searchable_skills(keywords))
    return skill_text_df.withColumn(
        "matched", matched.otherwise(string_array([]))
    ).drop(_SKILL_TEXT)


def engineer_labelled_features(
    postings: DataFrame, rules: FeatureRules = DEFAULTS.features, *keep_cols: str
) -> DataFrame:
    """Return deduplicated labelled postings with `copies`, the target, features and `keep_cols`."""
    report_cols = ("job_id", "country", "job_level", "salary_avg")
    features_df = with_base_features(labelled(postings), rules)
    deduplicated = deduplicate_with_counts(
        features_df, *report_cols, *rules.inputs, *keep_cols
    )
    return deduplicated.withColumn("log_salary", log_salary())


def engineer_modelling_features(
    postings: DataFrame, rules: FeatureRules = DEFAULTS.features, *keep_cols: str
) -> DataFrame:
    """Return the modelling rows with their target, base features, categories and `keep_cols`."""
    return (
        engineer_labelled_features(postings, rules, *keep_cols)
        .filter(has_valid_salary())
        .drop("copies")
    )


def fit_feature_space(
    df: DataFrame, rules: FeatureRules = DEFAULTS.features
) -> FeatureSpace:
    """Fit a feature space of the base features followed by one indicator per category in `df`."""
    max_categories = rules.max_categories
    return FeatureSpace.learn(
        df, rules.base_features, rules.encoded_columns, max_categories
    )
