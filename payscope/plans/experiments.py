"""Experiments that compare alternative approaches to the ridge model on the same test set."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.columns import UNKNOWN, fill_unknown
from payscope.functions.salary import to_usd, log_salary
from payscope.models.linear import LinearModel
from payscope.models.moments import (
    collect_moments,
    collect_group_moments,
    zero_out_features,
)
from payscope.models.salary_model import RIDGE, SalaryModel
from payscope.models.selection import fit_ridge_model
from payscope.models.self_training import self_train
from payscope.models.text_model import predict_with_text
from payscope.operators.cleaning import deduplicate_postings, unlabelled
from payscope.operators.evaluation import error_metrics_by, scores, with_residuals
from payscope.operators.features import with_base_features
from payscope.operators.joins import join_lookup
from payscope.operators.propagation import GROUPINGS, group_keys
from payscope.operators.quantiles import group_medians
from payscope.operators.target_encoding import TargetEncoder
from payscope.operators.training_set import TrainingSet
from payscope.plans.training import load_training_set
from payscope.runtime import (
    collect_bounded,
    create_local_df,
    new_scratch_path,
    run_concurrently,
    stage,
)
from payscope.settings import DEFAULTS, Settings
from payscope.sources.tables import load_postings

# Ablation label for the baseline model, which keeps all features.
NO_ABLATION = "(nothing)"


def median_baseline(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the ridge model to the global median and a median lookup by country and level."""
    data = load_training_set(spark, data_dir, settings)
    lookup_keys = ["country", "job_level"]
    salaries = data.train.withColumn("value", F.col("salary_avg"))

    def compute_medians(*group_cols: str) -> DataFrame:
        return group_medians(salaries, group_cols).drop("n")

    model, global_median, test = run_concurrently(
        spark,
        lambda: fit_ridge_model(data).regressor,
        lambda: F.lit(compute_medians("split").first()["median"]),
        lambda: join_lookup(
            data.test, compute_medians(*lookup_keys), lookup_keys, "left"
        ),
    )
    predictions = {
        "Median": log_salary(global_median),
        "Lookup": log_salary(F.coalesce("median", global_median)),
        RIDGE: model.prediction(),
    }
    return _score_predictions(test, predictions, "model_name")


def currency_corrected_refit(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare error and bias by country before and after converting rupees to USD and refitting."""
    data = load_training_set(spark, data_dir, settings)
    salaries = {
        "raw": F.col("salary_avg"),
        "corrected": to_usd("salary_avg", settings.currency),
    }
    unpivoted_df = _unpivot(data.rows, salaries, "variant", "salary").withColumns(
        {"salary_avg": F.col("salary"), "log_salary": log_salary("salary")}
    )
    variants = replace(data, rows=unpivoted_df)
    moments = collect_group_moments(variants.train, data.space, F.col("variant"))
    raw_pred, corrected_pred = (
        LinearModel.from_moments(
            moments[name], data.space, settings.ridge.alpha
        ).prediction()
        for name in salaries
    )
    prediction = F.when(F.col("variant") == "raw", raw_pred).otherwise(corrected_pred)
    predictions_df = variants.test.withColumn("pred_log", prediction)
    return error_metrics_by(with_residuals(predictions_df), "variant", "country_name")


def remote_experience_interaction(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the ridge model with and without a remote-by-experience interaction term."""
    data = load_training_set(spark, data_dir, settings)
    term = "remote_x_experience"
    interaction_df = data.rows.withColumn(
        term, F.col("is_remote_int") * F.col("experience_tier")
    )
    interaction_data = replace(data, rows=interaction_df)
    space = replace(data.space, numeric=(*data.space.numeric, term))
    base_model, interaction_model = run_concurrently(
        spark,
        lambda: fit_ridge_model(data).regressor,
        lambda: LinearModel.fit(interaction_data.train, space, settings.ridge.alpha),
    )
    predictions = {
        "base": base_model.prediction(),
        "interaction": interaction_model.prediction(),
    }
    effect = interaction_model.coefficients[space.names.index(term)]
    coefficient = F.when(F.col("variant") == "interaction", effect).alias("coefficient")
    metrics = _score_predictions(interaction_data.test, predictions, "variant")
    return metrics.select("variant", "n", coefficient, "mae", "rmse", "r2")


def feature_ablation(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refit the ridge model without each input column in turn and return the test metrics.

    This ranks features when the best model is linear and has no built-in feature importances.
    Dropping a redundant column does not increase the error. All models are fitted in one pass.
    """
    data = load_training_set(spark, data_dir, settings)
    space = data.space
    moments = collect_moments(data.train, data.space)

    def predict_without(dropped_col: str) -> Column:
        ablated_moments = zero_out_features(moments, space.positions(dropped_col))
        return LinearModel.from_moments(
            ablated_moments, space, settings.ridge.alpha
        ).prediction()

    predictions = {
        name: predict_without(name) for name in (NO_ABLATION, *space.columns)
    }
    results = collect_bounded(
        _score_predictions(data.test, predictions, "name"), len(predictions), "fits"
    )
    (baseline,) = (row for row in results if row.name == NO_ABLATION)
    rows = [(*row, row.mae - baseline.mae) for row in results]
    schema = "left_out string, n bigint, mae double, rmse double, r2 double, mae_change double"
    return create_local_df(spark, rows, schema)


def per_country_models(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare per-country ridge models, all fitted in one pass, to the global model."""
    data = load_training_set(spark, data_dir, settings)
    country = fill_unknown("country")
    alpha = settings.ridge.alpha
    # Country indicators are constant within a group, so they get zero weight. The exception is
    # the UNKNOWN group, which mixes missing countries with values literally equal to that label.
    vocabularies = data.space.vocabularies.items()
    space = replace(
        data.space,
        vocabularies={
            name: (UNKNOWN,) if name == "country" else v for name, v in vocabularies
        },
    )
    moments_by_country, global_model = run_concurrently(
        spark,
        lambda: collect_group_moments(data.train, space, country),
        lambda: fit_ridge_model(data).regressor,
    )
    model_rows = [
        (
            name,
            int(moments[0, 0]),
            LinearModel.from_moments(moments, space, alpha).parameters(),
        )
        for name, moments in moments_by_country.items()
    ]
    models_df = create_local_df(
        spark, model_rows, "country_name string, n_train bigint, own array<double>"
    )

    predictions = {
        "local": LinearModel.apply(space, F.col("own")),
        "global": global_model.prediction(),
    }
    errors = {
        f"mae_{name}": F.expm1(p) - F.col("salary_avg")
        for name, p in predictions.items()
    }
    errors |= {
        f"log_mae_{name}": p - F.col("log_salary") for name, p in predictions.items()
    }
    joined_df = join_lookup(
        data.test.withColumn("country_name", country), models_df, ["country_name"]
    )
    return joined_df.groupBy("country_name", "n_train").agg(
        F.count("*").alias("n_test"),
        *(F.avg(F.abs(error)).alias(name) for name, error in errors.items()),
    )


def description_salary_model(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each row's ridge prediction with and without description text features."""
    data = TrainingSet.prepare(
        load_postings(spark, data_dir, settings), settings, "description"
    )
    base_model, text_predictions_df = run_concurrently(
        spark, lambda: fit_ridge_model(data), lambda: predict_with_text(data)
    )
    predictions_df = base_model.regressor.predict(text_predictions_df, "pred_base")
    return predictions_df.select(
        "job_id", "split", "log_salary", "pred_base", "pred_log"
    )


def target_encoded_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return company, title and location target encodings, and predictions with and without them.

    Saves the encodings and coefficients together as `model`, then reloads it to predict the test
    rows. Returns an empty DataFrame if there are fewer training rows than folds.
    """
    rules = settings.target_encoding
    alpha = settings.ridge.alpha
    data = TrainingSet.prepare(
        load_postings(spark, data_dir, settings), settings, *rules.columns
    )
    base_cols = ["job_id", "split", "log_salary"]
    derived_cols = [*rules.codes.values(), "pred_base", "pred_log"]
    if data.train.count() < settings.split.folds:
        return (
            data.rows.select(base_cols)
            .limit(0)
            .withColumns(dict.fromkeys(derived_cols, F.lit(0.0)))
        )

    base_model = fit_ridge_model(data).regressor
    encoder, train = TargetEncoder.fit(data.folds, rules, settings.split.folds)
    space = replace(data.space, numeric=(*data.space.numeric, *rules.codes.values()))
    encoded_model = LinearModel.fit(train, space, alpha)
    path = f"{out_dir or new_scratch_path(spark, 'encoded')}/model"
    SalaryModel(
        RIDGE, encoded_model, settings.features, {"alpha": alpha}, encoder
    ).save(spark, path)
    splits = encoded_model.predict(train), SalaryModel.load(
        spark, path
    ).price_engineered(data.test)
    train, test = (
        base_model.predict(df, "pred_base").select(*base_cols, *derived_cols)
        for df in splits
    )
    return train.unionByName(test)


def semi_supervised_training(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare test metrics after each round of pseudo-label training to the supervised baseline.

    Iteration 0 is the supervised model; a negative `mae_change` is an improvement on it.
    Salaries are converted to USD first so that no pseudo-label is derived from a rupee amount.
    """
    postings = load_postings(spark, data_dir, settings)
    features_df = with_base_features(unlabelled(postings), settings.features)
    deduplicated_df = deduplicate_postings(
        features_df, *settings.features.inputs, **group_keys()
    )
    data, unlabelled_df = run_concurrently(
        spark,
        lambda: TrainingSet.prepare(postings, settings, *GROUPINGS.values()),
        lambda: stage(deduplicated_df.drop("row_key")),
    )
    salary_usd = to_usd("salary_avg", settings.currency)
    corrected_df = data.rows.withColumns(
        {"salary_avg": salary_usd, "log_salary": log_salary(salary_usd), **group_keys()}
    )
    data = replace(data, rows=corrected_df)

    train = stage(data.train.drop("row_key", "draw", *GROUPINGS.values()))
    steps = list(self_train(train, unlabelled_df, data.space, settings.ridge.alpha))
    predictions = {step: model.prediction() for step, (model, _) in enumerate(steps)}
    metrics = _score_predictions(data.test, predictions, "step")
    results = sorted(collect_bounded(metrics, len(steps), "iterations"))
    n_labelled = train.count()
    rows = [
        (step, n_labelled, steps[step][1], n, mae, rmse, r2, mae - results[0].mae)
        for step, n, mae, rmse, r2 in results
    ]
    count_fields = "n_labelled bigint, n_estimated bigint, n_test bigint"
    metric_fields = "mae double, rmse double, r2 double, mae_change double"
    return create_local_df(
        spark, rows, f"iteration int, {count_fields}, {metric_fields}"
    )


def _unpivot(
    df: DataFrame, values: Mapping[str | int, Column], key_col: str, value_col: str
) -> DataFrame:
    """Expand each row into one row per entry of `values`, adding `key_col` and `value_col`."""
    pairs = [
        F.struct(F.lit(key).alias(key_col), value.alias(value_col))
        for key, value in values.items()
    ]
    return df.select("*", F.inline(F.array(*pairs)))


def _score_predictions(
    test: DataFrame, predictions: Mapping[str | int, Column], key_col: str
) -> DataFrame:
    return scores(_unpivot(test, predictions, key_col, "pred_log"), key_col)
