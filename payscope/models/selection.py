"""Tune and fit the four model types on one training set, and select the best."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from payscope.models.boosting import cell_sums, fit_boosting
from payscope.models.ensemble import TreeEnsemble
from payscope.models.forest import fit_forest
from payscope.models.linear import LinearModel
from payscope.models.moments import collect_group_moments
from payscope.models.salary_model import BOOSTING, FOREST, LINEAR, RIDGE, SalaryModel
from payscope.models.tuning import Search, search_boosting, search_forests, search_ridge
from payscope.operators.evaluation import error_sort_key, scores
from payscope.operators.training_set import TrainingSet
from payscope.runtime import collect_bounded, create_local_df, run_concurrently
from payscope.settings import Boosting, Forest

log = logging.getLogger(__name__)

# Prediction column for each model, listed in tie-breaking order.
PREDICTION_COLUMNS = {
    LINEAR: "pred_linear",
    RIDGE: "pred_ridge",
    FOREST: "pred_forest",
    BOOSTING: "pred_boosting",
}


def fit_linear_model(data: TrainingSet) -> SalaryModel:
    return SalaryModel(
        LINEAR, LinearModel.fit(data.train, data.space), data.settings.features
    )


def fit_ridge_model(data: TrainingSet, alpha: float | None = None) -> SalaryModel:
    alpha = data.settings.ridge.alpha if alpha is None else alpha
    regressor = LinearModel.fit(data.train, data.space, alpha)
    return SalaryModel(RIDGE, regressor, data.settings.features, {"alpha": alpha})


def fit_forest_model(data: TrainingSet, config: Forest | None = None) -> SalaryModel:
    config = config or data.settings.forest
    parameters = {"max_depth": config.max_depth, "n_estimators": config.n_trees}
    regressor = fit_forest(data.train, data.space, config)
    return SalaryModel(FOREST, regressor, data.settings.features, parameters)


def fit_boosted_model(
    data: TrainingSet, config: Boosting | None = None, sums_df: DataFrame | None = None
) -> SalaryModel:
    """Fit a gradient-boosted model. Pass `sums_df` to reuse the training data's `cell_sums`."""
    config = config or data.settings.boosting
    sums_df = cell_sums(data.train, data.space) if sums_df is None else sums_df
    parameters = {
        "learning_rate": config.learning_rate,
        "max_depth": config.max_depth,
        "n_estimators": config.n_trees,
    }
    regressor = fit_boosting(sums_df, data.space, config)
    return SalaryModel(BOOSTING, regressor, data.settings.features, parameters)


def tune_linear_models(
    data: TrainingSet,
) -> tuple[SalaryModel, SalaryModel, Search[float]]:
    """Fit the least-squares model and a ridge model with `alpha` selected by cross-validation.

    Per-fold moments sum to those of the full training set, so refitting needs no extra scan.
    """
    fold_moments = collect_group_moments(data.folds, data.space, F.col("fold"))
    rules = data.settings.features
    search = search_ridge(data.folds, fold_moments, data.settings.ridge.search)
    moments = sum(fold_moments.values())
    linear, ridge = (
        LinearModel.from_moments(moments, data.space, a) for a in (0.0, search.best)
    )
    best_params = {"alpha": search.best}
    return (
        SalaryModel(LINEAR, linear, rules),
        SalaryModel(RIDGE, ridge, rules, best_params),
        search,
    )


def tune_forest(data: TrainingSet) -> tuple[SalaryModel, Search[Forest]]:
    """Cross-validate the forest grid, then refit the best candidate on the full training set."""
    candidates = data.settings.forest_grid.candidates(data.settings.forest.seed)
    search = search_forests(data.folds, data.space, candidates)
    return fit_forest_model(data, search.best), search


def tune_boosting(data: TrainingSet) -> tuple[SalaryModel, Search[Boosting]]:
    """Cross-validate the boosting grid, then refit the best candidate on the full training set."""
    candidates = data.settings.boosting_grid.candidates(data.settings.boosting.seed)
    sums_df = cell_sums(data.folds, data.space, "fold")
    search = search_boosting(data.folds, sums_df, data.space, candidates)
    return fit_boosted_model(data, search.best, sums_df), search


def cross_validate_models(data: TrainingSet) -> dict[str, Search]:
    """Cross-validate all four model types on the same folds, without refitting."""
    folds_df = data.folds
    space = data.space
    settings = data.settings
    forest_configs = settings.forest_grid.candidates(settings.forest.seed)
    boosting_configs = settings.boosting_grid.candidates(settings.boosting.seed)
    alphas = [0.0, *settings.ridge.search]
    linear_search, *tree_searches = run_concurrently(
        folds_df.sparkSession,
        lambda: search_ridge(
            folds_df, collect_group_moments(folds_df, space, F.col("fold")), alphas
        ),
        lambda: search_forests(folds_df, space, forest_configs),
        lambda: search_boosting(
            folds_df, cell_sums(folds_df, space, "fold"), space, boosting_configs
        ),
    )
    searches = (
        Search(alphas[:1], linear_search.errors[:1]),
        Search(alphas[1:], linear_search.errors[1:]),
        *tree_searches,
    )
    return dict(zip(PREDICTION_COLUMNS, searches, strict=True))


@dataclass(frozen=True)
class ModelComparison:
    """The four tuned models, their predictions for every row, and their test set metrics."""

    models: dict[str, SalaryModel]
    predictions: DataFrame
    scores: dict[str, Row]
    ridge_search: Search[float]
    train_rows: int

    @property
    def best(self) -> SalaryModel:
        """The model with the lowest test MAE. Selection bias makes its test metrics optimistic."""
        return min(
            self.models.values(),
            key=lambda model: error_sort_key(self.scores[model.name].mae),
        )


def compare_models(data: TrainingSet) -> ModelComparison:
    """Tune, fit and evaluate all four models, running the three searches concurrently."""
    n_train_rows = data.folds.count()
    (linear, ridge, ridge_search), (forest, _), (boosted, _) = run_concurrently(
        data.rows.sparkSession,
        lambda: tune_linear_models(data),
        lambda: tune_forest(data),
        lambda: tune_boosting(data),
    )
    models = {model.name: model for model in (linear, ridge, forest, boosted)}
    predictions_df = data.rows
    for name, column in PREDICTION_COLUMNS.items():
        predictions_df = models[name].regressor.predict(predictions_df, column)
    test_df = predictions_df.filter("split = 'test'").unpivot(
        "salary_avg", list(PREDICTION_COLUMNS.values()), "model", "pred_log"
    )
    results = collect_bounded(scores(test_df, "model"), len(models), "models")
    scores_by_column = {result.model: result for result in results}
    scores_by_model = {
        name: scores_by_column[column] for name, column in PREDICTION_COLUMNS.items()
    }
    for name, result in scores_by_model.items():
        log.info("%s %s: test MAE %.0f", name, models[name].parameters, result.mae)
    return ModelComparison(
        models, predictions_df, scores_by_model, ridge_search, n_train_rows
    )


def importance_table(spark: SparkSession, model: SalaryModel, top_n: int) -> DataFrame:
    """Return the top features by importance, tagging seniority ones. Empty for linear models."""
    is_tree_model = isinstance(model.regressor, TreeEnsemble)
    importances = model.regressor.importances() if is_tree_model else {}
    top_features = sorted(importances, key=lambda name: (-importances[name], name))[
        :top_n
    ]
    rows = [
        (rank, name, importances[name], "Seniority" if _is_seniority(name) else "Other")
        for rank, name in enumerate(top_features, 1)
    ]
    return create_local_df(
        spark, rows, "position int, feature string, importance double, tag string"
    )


def _is_seniority(feature: str) -> bool:
    return any(keyword in feature for keyword in ("level", "senior"))
