"""Salary model training, tuning and diagnostics. Models are fitted on the training split only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.models import selection, tuning
from payscope.models.collinearity import inflation_factors
from payscope.models.salary_model import SalaryModel
from payscope.operators.evaluation import (
    error_sort_key,
    error_metrics_by,
    with_residuals,
)
from payscope.operators.training_set import TrainingSet
from payscope.runtime import create_local_df, new_scratch_path
from payscope.settings import DEFAULTS, Settings
from payscope.sources.storage import write_json
from payscope.sources.tables import load_postings


def load_training_set(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> TrainingSet:
    """Read and clean the postings, engineer features and split into train and test sets."""
    return TrainingSet.prepare(load_postings(spark, data_dir, settings), settings)


def train_all(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Tune and fit all four models, and return each model's prediction for every row.

    Saves the model with the lowest test MAE as `best_model`, and the selected hyperparameters of
    all models as `parameters.json`.
    """
    out_dir = out_dir or new_scratch_path(spark, "training")
    comparison = selection.compare_models(load_training_set(spark, data_dir, settings))
    parameters = {name: model.parameters for name, model in comparison.models.items()}
    write_json(spark, f"{out_dir}/parameters.json", parameters)
    comparison.best.save(spark, f"{out_dir}/best_model")
    return comparison.predictions.select(
        "job_id",
        "split",
        "log_salary",
        *selection.PREDICTION_COLUMNS.values(),
        F.lit(float(comparison.ridge_search.best)).alias("ridge_alpha"),
    )


def cross_validated_scorecard(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the lowest cross-validated MAE for each model type and flag the best model.

    `train_all` selects its best model on the test set. This checks whether the training set alone
    leads to the same choice. Errors are in log salary, so no single market's currency dominates.
    """
    searches = selection.cross_validate_models(
        load_training_set(spark, data_dir, settings)
    )
    cv_errors = {name: min(search.errors) for name, search in searches.items()}
    best_model_name = min(cv_errors, key=lambda name: error_sort_key(cv_errors[name]))
    rows = [
        (name, len(search.candidates), cv_errors[name], name == best_model_name)
        for name, search in searches.items()
    ]
    schema = "model_name string, n_candidates int, cv_mae double, is_best boolean"
    return create_local_df(spark, rows, schema)


def linear_bias_by_country(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the linear model's bias (mean residual) on the test set by country."""
    dataset = load_training_set(spark, data_dir, settings)
    predictions = selection.fit_linear_model(dataset).regressor.predict(dataset.test)
    metrics_df = error_metrics_by(
        with_residuals(predictions, settings.features), "country_name"
    )
    return metrics_df.select("country_name", "n", "mean_residual")


def vif(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute variance inflation factors for the base features and flag multicollinearity."""
    dataset = load_training_set(spark, data_dir, settings)
    features = settings.features.base_features
    return inflation_factors(dataset.train, features, settings.diagnostics.vif_limit)


def vif_flags(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the base features whose VIF exceeds the limit; empty for a healthy feature set."""
    return (
        vif(spark, data_dir, settings=settings)
        .filter("is_high")
        .select("feature", "vif")
    )


def fit_linear(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the least-squares model and return predictions for the train and test sets."""
    dataset = load_training_set(spark, data_dir, settings)
    return _predictions(selection.fit_linear_model(dataset), dataset)


def fit_ridge(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the ridge model used to score new postings and return its coefficients."""
    model = selection.fit_ridge_model(load_training_set(spark, data_dir, settings))
    return model.regressor.coefficient_table(spark)


def fit_random_forest(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the random forest and return predictions for the train and test sets."""
    dataset = load_training_set(spark, data_dir, settings)
    return _predictions(selection.fit_forest_model(dataset), dataset)


def fit_gradient_boosting(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the gradient-boosted model and return predictions for the train and test sets."""
    dataset = load_training_set(spark, data_dir, settings)
    return _predictions(selection.fit_boosted_model(dataset), dataset)


def ridge_alpha_search(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cross-validated error for each ridge alpha and flag the best one."""
    dataset = load_training_set(spark, data_dir, settings)
    *_, search = selection.tune_linear_models(dataset)
    return tuning.alpha_curve(spark, search)


def grid_search_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each forest candidate's cross-validated MAE and save the refitted `best_model`."""
    model, search = selection.tune_forest(load_training_set(spark, data_dir, settings))
    model.save(spark, f"{out_dir or new_scratch_path(spark, 'forest')}/best_model")
    rows = [
        (index + 1, params.max_depth, params.n_trees, cv_mae, is_best)
        for index, params, cv_mae, is_best in search.results()
    ]
    schema = "candidate int, max_depth int, n_trees int, cv_mae double, is_best boolean"
    return create_local_df(spark, rows, schema)


def grid_search_boosting(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each boosting candidate's cross-validated MAE and save the `best_model`."""
    model, search = selection.tune_boosting(
        load_training_set(spark, data_dir, settings)
    )
    model.save(spark, f"{out_dir or new_scratch_path(spark, 'boosting')}/best_model")
    rows = [
        (
            index + 1,
            params.learning_rate,
            params.max_depth,
            params.n_trees,
            cv_mae,
            is_best,
        )
        for index, params, cv_mae, is_best in search.results()
    ]
    params_ddl = "learning_rate double, max_depth int, n_trees int"
    return create_local_df(
        spark, rows, f"candidate int, {params_ddl}, cv_mae double, is_best boolean"
    )


def depth_curve(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the forest's train and test R-squared by depth, and where overfitting starts."""
    dataset = load_training_set(spark, data_dir, settings)
    return tuning.forest_depth_curve(
        dataset.rows, dataset.space, settings.diagnostics, settings.forest.seed
    )


def overfit_depth(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the forest's depth curve in one row.

    Reports the depth where overfitting starts (if any), the largest train/test R-squared gap and
    the depth with the best test R-squared.
    """
    return depth_curve(spark, data_dir, settings=settings).agg(
        F.min("overfit_depth").alias("overfit_depth"),
        F.max(F.col("train_r2") - F.col("test_r2")).alias("largest_gap"),
        F.max_by("max_depth", F.struct("test_r2", -F.col("max_depth"))).alias(
            "best_test_depth"
        ),
    )


def boosting_curve(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the error after each boosting iteration, to help choose the number of trees."""
    dataset = load_training_set(spark, data_dir, settings)
    return tuning.error_by_tree_count(
        selection.fit_boosted_model(dataset).regressor, dataset.rows
    )


def top_importances(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the random forest's top feature importances and flag the seniority features."""
    model = selection.fit_forest_model(load_training_set(spark, data_dir, settings))
    return selection.importance_table(spark, model, settings.diagnostics.top_features)


def _predictions(model: SalaryModel, dataset: TrainingSet) -> DataFrame:
    return model.regressor.predict(dataset.rows).select(
        "job_id", "split", "log_salary", "pred_log"
    )
