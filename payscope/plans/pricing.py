"""Salary prediction for unlabelled postings and feature drift monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.dates import utc_week
from payscope.functions.salary import is_modelling_eligible, to_usd, log_salary
from payscope.models.linear import LinearModel
from payscope.models.moments import collect_moments
from payscope.models.ranges import with_prediction_intervals
from payscope.models.salary_model import SalaryModel
from payscope.models.selection import fit_forest_model, fit_ridge_model
from payscope.operators.cleaning import deduplicate_postings, unlabelled
from payscope.operators.drift import population_stability_index
from payscope.operators.features import with_base_features
from payscope.operators.propagation import group_keys, propagate_labels
from payscope.plans.training import load_training_set
from payscope.runtime import new_scratch_path
from payscope.settings import DEFAULTS, FeatureRules, Settings
from payscope.sources.storage import write_table
from payscope.sources.tables import read_feed, read_postings

ESTIMATE_COLUMNS = ("unknown_category", "pred_log", "pred_salary")
_OUTPUT_COLUMNS = ("job_id", "country", "job_level")


def save_pricing_model(
    spark: SparkSession, data_dir: str, model_dir: str, settings: Settings = DEFAULTS
) -> str:
    """Fit the ridge model on the postings, save it and return `model_dir`."""
    fit_ridge_model(load_training_set(spark, data_dir, settings)).save(spark, model_dir)
    return model_dir


def score_unlabelled(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score the deduplicated unlabelled postings and write the `estimates` table.

    Loads the model from `model_dir` if given; otherwise fits and saves a ridge model first.
    """
    out_dir = out_dir or new_scratch_path(spark, "pricing")
    model_dir = model_dir or save_pricing_model(
        spark, data_dir, f"{out_dir}/model", settings
    )
    model = SalaryModel.load(spark, model_dir)
    estimates = _price_unlabelled(model, read_postings(spark, data_dir, settings))
    return write_table(estimates, f"{out_dir}/estimates")


def price_ranges(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a prediction interval for each deduplicated unlabelled posting to `ranges`.

    Interval widths are calibrated on the ridge model's test residuals for the same market.
    """
    dataset = load_training_set(spark, data_dir, settings)
    model = fit_ridge_model(dataset)
    estimates = _price_unlabelled(model, dataset.postings)
    intervals = with_prediction_intervals(
        estimates, model.regressor.predict(dataset.test), settings.ranges
    )
    return write_table(
        intervals, f"{out_dir or new_scratch_path(spark, 'ranges')}/ranges"
    )


def price_breakdown(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose each unlabelled posting's ridge prediction into feature contributions.

    `typical_log` is the baseline prediction at the training feature means. Each input has an
    `effect_` column with its contribution; the baseline and contributions sum to `pred_log`.
    """
    dataset = load_training_set(spark, data_dir, settings)
    moments = collect_moments(dataset.train, dataset.space)
    model = LinearModel.from_moments(moments, dataset.space, settings.ridge.alpha)
    means = moments[0, 1:] / moments[0, 0]
    return _unlabelled_inputs(dataset.postings, settings.features).select(
        *_OUTPUT_COLUMNS,
        model.prediction().alias("pred_log"),
        F.lit(float(means[-1])).alias("typical_log"),
        *(
            effect.alias(f"effect_{name}")
            for name, effect in model.effects(means[:-1]).items()
        ),
    )


def predict(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score all raw postings with the model in `model_dir`, or fit a ridge model if omitted."""
    if model_dir:
        model = SalaryModel.load(spark, model_dir)
    else:
        model = fit_ridge_model(load_training_set(spark, data_dir, settings))
    predictions = model.price(read_postings(spark, data_dir, settings))
    return predictions.select("job_id", "salary_avg", *ESTIMATE_COLUMNS)


def model_roundtrip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score the feed with the fitted and the reloaded random forest to verify the saved `model`."""
    model_path = f"{out_dir or new_scratch_path(spark, 'forest')}/model"
    model = fit_forest_model(load_training_set(spark, data_dir, settings))
    model.save(spark, model_path)
    before_df = model.price(read_feed(spark, data_dir)).withColumnRenamed(
        "pred_log", "pred_before"
    )
    after_df = (
        SalaryModel.load(spark, model_path)
        .price(before_df)
        .withColumnRenamed("pred_log", "pred_after")
    )
    return after_df.select("delivery_id", "job_id", "pred_before", "pred_after")


def propagate_salary_labels(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute undisclosed salaries from labelled postings with the same employer or job title."""
    label = F.when(
        is_modelling_eligible(), log_salary(to_usd("salary_avg", settings.currency))
    )
    postings = read_postings(spark, data_dir, settings)
    deduplicated_df = deduplicate_postings(
        postings, "job_id", known=label, **group_keys()
    )
    return propagate_labels(deduplicated_df.drop("row_key")).select(
        "job_id",
        F.col("estimate").alias("est_log"),
        F.expm1("estimate").alias("est_salary"),
    )


def feature_drift_psi(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the weekly population stability index of feed features against the training set."""
    dataset = load_training_set(spark, data_dir, settings)
    feed_df = read_feed(spark, data_dir).withColumn(
        "week_start", utc_week("scraped_at")
    )
    features_df = with_base_features(feed_df, settings.features)
    return population_stability_index(
        dataset.train, features_df, settings.features, "week_start"
    )


def _price_unlabelled(model: SalaryModel, postings: DataFrame) -> DataFrame:
    features_df = _unlabelled_inputs(postings, model.rules)
    return model.price_engineered(features_df).select(
        *_OUTPUT_COLUMNS, *ESTIMATE_COLUMNS
    )


def _unlabelled_inputs(postings: DataFrame, rules: FeatureRules) -> DataFrame:
    features_df = with_base_features(unlabelled(postings), rules)
    return deduplicate_postings(features_df, *_OUTPUT_COLUMNS, *rules.inputs)
