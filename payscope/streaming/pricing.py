"""Score deliveries as they arrive, and incrementally retrain the pricing model."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.models.linear import LinearModel
from payscope.models.moments import collect_moments
from payscope.models.salary_model import RIDGE, SalaryModel
from payscope.operators.joins import join_lookup
from payscope.plans.pricing import ESTIMATE_COLUMNS, save_pricing_model
from payscope.plans.training import load_training_set
from payscope.runtime import new_scratch_path
from payscope.settings import DEFAULTS, Settings
from payscope.sources.buckets import BucketedTable
from payscope.sources.storage import (
    commit_table,
    exists,
    read_committed,
    read_json,
    write_json,
)
from payscope.sources.tables import read_feed_stream, read_postings
from payscope.streaming.feed import run_available_now, foreach_batch, state_settings
from payscope.streaming.tables import deduplicate_labelled_rows

_ESTIMATES_SCHEMA = (
    "delivery_id bigint, job_id bigint, unknown_category boolean, pred_log double, "
    "pred_salary double"
)


def load_or_fit_pricing_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    model_dir: str | None,
    settings: Settings,
) -> SalaryModel:
    """Load the model in `model_dir`, or by default a ridge model fitted and saved on first run."""
    if model_dir is None:
        model_dir = f"{out_dir}/model"
        if not SalaryModel.is_saved(spark, model_dir):
            save_pricing_model(spark, data_dir, model_dir, settings)
    return SalaryModel.load(spark, model_dir)


def stream_price_postings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score every delivery with a saved model and append the results to the `estimates` table.

    Each micro-batch overwrites its own partition, so replays after a failure are idempotent.
    """
    out_dir = out_dir or new_scratch_path(spark, "stream-prices")
    feed = read_feed_stream(spark, data_dir, settings.feed.files_per_batch)
    model = load_or_fit_pricing_model(spark, data_dir, out_dir, model_dir, settings)

    def write_estimates(batch_df: DataFrame, batch_id: int) -> None:
        estimates = model.price(batch_df).select(
            "delivery_id", "job_id", *ESTIMATE_COLUMNS
        )
        commit_table(estimates, f"{out_dir}/estimates/batch={batch_id}")

    run_available_now(out_dir, estimates=feed.writeStream.foreachBatch(write_estimates))
    return read_committed(spark, f"{out_dir}/estimates", _ESTIMATES_SCHEMA)


def stream_ridge_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refit the ridge `model` after each batch of new labelled postings; return its coefficients.

    Training is incremental: each batch's moments are added to those in `moments.json`, which also
    records the last applied batch ID. Jobs already in the postings table are excluded to prevent
    test postings from leaking into training. The first run writes their IDs to the bucketed
    `known_jobs` table, so each lookup shuffles only the batch's IDs.
    """
    out_dir = out_dir or new_scratch_path(spark, "stream-refresh")
    model_dir = f"{out_dir}/model"
    state_path = f"{out_dir}/moments.json"
    feed = read_feed_stream(spark, data_dir, settings.feed.files_per_batch)
    alpha = settings.ridge.alpha

    def fit_and_save(moments: np.ndarray, batch_id: int) -> None:
        regressor = LinearModel.from_moments(moments, feature_space, alpha)
        SalaryModel(RIDGE, regressor, rules, {"alpha": alpha}).save(spark, model_dir)
        write_json(spark, state_path, {"batch": batch_id, "moments": moments.tolist()})

    if exists(spark, state_path):
        saved_model = SalaryModel.load(spark, model_dir)
        feature_space, rules = saved_model.regressor.space, saved_model.rules
    else:
        training_set = load_training_set(spark, data_dir, settings)
        feature_space, rules = training_set.space, settings.features
        fit_and_save(collect_moments(training_set.train, feature_space), -1)
    if not BucketedTable.exist(spark, jobs_path := f"{out_dir}/known_jobs"):
        job_ids = read_postings(spark, data_dir, settings).select("job_id").distinct()
        BucketedTable.write(job_ids, jobs_path, ["job_id"])
    known_jobs = BucketedTable.read(spark, jobs_path)

    def refresh_model(batch_df: DataFrame, batch_id: int) -> None:
        state = read_json(spark, state_path)
        if batch_id > state["batch"]:
            new_jobs = join_lookup(
                batch_df, known_jobs.new_keys(batch_df), ["job_id"], "semi"
            )
            fit_and_save(
                np.array(state["moments"]) + collect_moments(new_jobs, feature_space),
                batch_id,
            )

    with state_settings(spark):
        run_available_now(
            out_dir,
            model=foreach_batch(deduplicate_labelled_rows(feed, rules), refresh_model),
        )
    n_train = int(read_json(spark, state_path)["moments"][0][0])
    coefficients = SalaryModel.load(spark, model_dir).regressor.coefficient_table(spark)
    return coefficients.withColumn("n_train", F.lit(n_train).cast("long"))
