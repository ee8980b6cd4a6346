"""Model lifecycle jobs: evaluation on new postings, retraining and promotion."""

import uuid
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from payscope.models.salary_model import SalaryModel
from payscope.models.selection import fit_ridge_model, tune_linear_models
from payscope.operators.evaluation import residual, scores, with_residuals
from payscope.operators.features import engineer_modelling_features
from payscope.operators.joins import join_lookup
from payscope.operators.training_set import TrainingSet
from payscope.operators.validation import validate
from payscope.plans.ingest import merge_feed_into_postings
from payscope.plans.pricing import save_pricing_model
from payscope.plans.training import load_training_set
from payscope.runtime import create_local_df, new_scratch_path, run_concurrently, stage
from payscope.settings import DEFAULTS, Settings
from payscope.sources.storage import write_json, write_table
from payscope.sources.tables import read_feed, read_postings

# Raw source columns for features, retained so that each model can apply its own feature rules.
_FEATURE_SOURCES = ("experience_required", "is_remote", "skills")

_PROMOTION_LOG_SCHEMA = (
    "role string, alpha double, n_train bigint, n_features int, n_judged bigint, "
    "mae double, rmse double, r2 double, is_live boolean"
)


def score_saved_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute a saved model's error and bias on new feed jobs, overall and by market and segment.

    Loads any model type from `model_dir`; if omitted, fits and saves the ridge model first. Jobs
    also in the postings table are excluded because the model may have been trained on them.
    """
    feed = read_feed(spark, data_dir)
    existing_jobs = read_postings(spark, data_dir, settings)[["job_id"]]
    if model_dir is None:
        model_dir = save_pricing_model(
            spark, data_dir, new_scratch_path(spark, "model"), settings
        )
    validate(feed, settings.categories)
    return evaluate_model(SalaryModel.load(spark, model_dir), feed, existing_jobs)


def evaluate_model(
    model: SalaryModel, postings: DataFrame, excluded_jobs: DataFrame | None = None
) -> DataFrame:
    """Evaluate a model on deduplicated labelled postings, skipping any in `excluded_jobs`."""
    features_df = engineer_modelling_features(
        postings, model.rules, *model.encoded_by_pay
    )
    if excluded_jobs is not None:
        features_df = _exclude_jobs(features_df, excluded_jobs)
    residuals_df = with_residuals(model.price_engineered(features_df), model.rules)
    dimensions = [
        F.lit("All").alias("all"),
        F.col("country_name").alias("country"),
        F.col("level_name").alias("job_level"),
        "segment",
    ]
    unpivoted_df = residuals_df.unpivot(
        ["salary_avg", "pred_log"], dimensions, "dimension", "group_name"
    )
    return scores(
        unpivoted_df, "dimension", "group_name", mean_residual=F.avg(residual())
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge the feed, tune and fit a new ridge model, and promote it only if its MAE is lower.

    Both models are evaluated on the merged table's test set, excluding jobs either was trained on.
    Every model is retained under `models` with its training job IDs, and every run adds a log to
    `runs`. Pricing jobs load `live`, which is replaced atomically. The first run initializes `live`
    with a ridge model trained on the pre-merge postings.
    """
    out_dir = out_dir or new_scratch_path(spark, "retraining")
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    def get_or_create_live_model() -> SalaryModel:
        if not SalaryModel.is_saved(spark, f"{out_dir}/live"):
            data = load_training_set(spark, data_dir, settings)
            initial_model = _register_model(
                fit_ridge_model(data), data, out_dir, f"{run_id}-first"
            )
            initial_model.save(spark, f"{out_dir}/live")
        return SalaryModel.load(spark, f"{out_dir}/live")

    def train_candidate_model() -> tuple[SalaryModel, TrainingSet]:
        merged_df = merge_feed_into_postings(spark, data_dir, out_dir).drop("origin")
        validate(merged_df, settings.categories)
        data = TrainingSet.prepare(merged_df, settings, *_FEATURE_SOURCES)
        _, ridge, _ = tune_linear_models(data)
        return _register_model(ridge, data, out_dir, run_id), data

    current, (retrained, data) = run_concurrently(
        spark, get_or_create_live_model, train_candidate_model
    )
    models = {"current": current, "retrained": retrained}
    job_id_paths = (
        f"{out_dir}/models/{model.parameters['version']}/jobs"
        for model in models.values()
    )
    holdout_df = stage(_exclude_jobs(data.test, spark.read.parquet(*job_id_paths)))
    results = {
        role: scores(model.price(holdout_df)).first() for role, model in models.items()
    }
    should_promote = (
        results["current"].n > 0 and results["retrained"].mae < results["current"].mae
    )
    live_role = "retrained" if should_promote else "current"

    entries = [
        _build_log_entry(role, models[role], results[role], role == live_role)
        for role in models
    ]
    write_json(
        spark, f"{out_dir}/runs/{run_id}.json", {"run": run_id, "models": entries}
    )
    models[live_role].save(spark, f"{out_dir}/live")
    promotion_log = create_local_df(
        spark, map(dict.values, entries), f"{_PROMOTION_LOG_SCHEMA}, version string"
    )
    return promotion_log.drop("version")


def _register_model(
    model: SalaryModel, data: TrainingSet, out_dir: str, version: str
) -> SalaryModel:
    """Save a model under a new version, along with the job ID of each training row."""
    model_dir = f"{out_dir}/models/{version}"
    n_train = write_table(data.train.select("job_id"), f"{model_dir}/jobs").count()
    model = replace(
        model, parameters={**model.parameters, "version": version, "n_train": n_train}
    )
    model.save(data.rows.sparkSession, model_dir)
    return model


def _exclude_jobs(df: DataFrame, excluded_jobs: DataFrame) -> DataFrame:
    return join_lookup(
        df, excluded_jobs.select("job_id").distinct(), ["job_id"], "anti"
    )


def _build_log_entry(
    role: str, model: SalaryModel, metrics: Row, is_live: bool
) -> dict:
    return {
        "role": role,
        "alpha": float(model.parameters["alpha"]),
        "n_train": model.parameters["n_train"],
        "n_features": len(model.regressor.space.names),
        "n_judged": metrics.n,
        **{name: metrics[name] for name in ("mae", "rmse", "r2")},
        "is_live": is_live,
        "version": model.parameters["version"],
    }
