"""Tests for random forests and gradient boosting against reference trees fitted on raw rows."""

import gc
import threading
import weakref
from dataclasses import replace

import numpy as np
import pytest
from payscope.models.salary_model import SalaryModel
from payscope.models.selection import fit_forest_model
from payscope.operators.encoding import FeatureSpace
from payscope.plans import pricing, training
from payscope.runtime import create_local_df
from payscope.settings import (
    DEFAULTS,
    Boosting,
    BoostingGrid,
    Diagnostics,
    Forest,
    ForestGrid,
)
from tests import brute_force
from tests.building import write_data_folder, posting, make_postings_df, read_rows
from tests.comparing import assert_same_rows, collect_rows

SMALL_MODEL_SETTINGS = replace(
    DEFAULTS,
    forest=Forest(n_trees=20, max_depth=4),
    boosting=Boosting(n_trees=12, max_depth=3, learning_rate=0.3),
    forest_grid=ForestGrid(max_depth=(1, None), n_trees=(10, 20)),
    boosting_grid=BoostingGrid(
        learning_rate=(0.1, 0.5), max_depth=(1, 2), n_trees=(3, 6)
    ),
    diagnostics=Diagnostics(curve_trees=20, curve_depths=(1, 2, 4, 12)),
)

FEATURE_SPACE = FeatureSpace(("years", "remote"), {"country": ("UK", "USA")})


@pytest.fixture(scope="module")
def grid():
    """Return feature codes, folds and targets for every feature combination in each of 3 folds."""
    rows = np.array(list(np.ndindex(6, 2, 3, 3)) * 3, float)
    years, remote, country, folds = rows.T
    noise = np.random.default_rng(1).normal(0, 0.2, len(rows))
    return (
        rows[:, :3],
        folds,
        11 + np.sqrt(years) * (1 + remote) / 4 + (country == 2) + noise,
    )


@pytest.fixture(scope="module")
def grid_rows(spark, grid):
    countries = [None, *FEATURE_SPACE.vocabularies["country"]]
    rows = [
        (years, remote, countries[int(country)], int(fold), target)
        for years, remote, country, fold, target in np.column_stack(grid).tolist()
    ]
    schema = "years double, remote double, country string, fold int, log_salary double"
    return create_local_df(spark, rows, schema)


def _collect_predictions(model, df):
    """Return predictions sorted by ascending target value, which uniquely identifies each row."""
    return [
        p
        for _, p in sorted(
            collect_rows(model.predict(df).select("log_salary", "pred_log"))
        )
    ]


def test_boosting_matches_reference_on_training_rows(spark, awkward_dir, matrix):
    reference = brute_force.boosting(
        matrix.x[matrix.train], matrix.y[matrix.train], 12, 3, 0.3
    )
    expected = [row for row in matrix.listing(reference(matrix.x)) if row[1] == "train"]
    result = collect_rows(
        training.fit_gradient_boosting(
            spark, awkward_dir, settings=SMALL_MODEL_SETTINGS
        )
    )
    assert_same_rows([row for row in result if row[1] == "train"], expected, 1e-6)
    assert_same_rows([row[:3] for row in result], matrix.listing())

    curve = sorted(
        collect_rows(
            training.boosting_curve(spark, awkward_dir, settings=SMALL_MODEL_SETTINGS)
        )
    )
    n_trees, train_rmse, test_rmse, is_best = map(list, zip(*curve))
    assert n_trees == list(range(13))
    assert train_rmse == sorted(train_rmse, reverse=True)
    assert train_rmse[0] == pytest.approx(matrix.y[matrix.train].std())
    for split, rmse in {"train": train_rmse, "test": test_rmse}.items():
        residuals = [row[3] - row[2] for row in result if row[1] == split]
        assert rmse[-1] == pytest.approx(np.sqrt(np.mean(np.square(residuals))))
    assert is_best == [n == np.argmin(test_rmse) for n in n_trees]


def _cross_validated_mae(grid, fit, *hyperparams):
    x = FEATURE_SPACE.expand(grid[0])
    folds = grid[1]
    y = grid[2]
    masks = [(folds != fold, folds == fold) for fold in range(3)]
    residuals = [
        fit(x[train], y[train], *hyperparams)(x[val]) - y[val] for train, val in masks
    ]
    return np.mean([np.abs(fold_residuals).mean() for fold_residuals in residuals])


@pytest.mark.parametrize(
    ("job", "candidates", "names"),
    [
        (
            training.grid_search_forest,
            [(1, 10), (1, 20), (None, 10), (None, 20)],
            ["max_depth", "n_estimators"],
        ),
        (
            training.grid_search_boosting,
            [
                (rate, depth, n)
                for rate in (0.1, 0.5)
                for depth in (1, 2)
                for n in (3, 6)
            ],
            ["learning_rate", "max_depth", "n_estimators"],
        ),
    ],
)
def test_grid_search_saves_best_model(
    spark, awkward_dir, tmp_path, job, candidates, names
):
    result = sorted(
        collect_rows(
            job(spark, awkward_dir, str(tmp_path), settings=SMALL_MODEL_SETTINGS)
        )
    )
    assert [row[:-2] for row in result] == [
        (n, *params) for n, params in enumerate(candidates, 1)
    ]
    best_index = int(np.argmin([row[-2] for row in result]))
    assert [row[-1] for row in result] == [
        n == best_index for n in range(len(candidates))
    ]
    saved_model = SalaryModel.load(spark, f"{tmp_path}/best_model")
    assert saved_model.parameters == dict(
        zip(names, candidates[best_index], strict=True)
    )


def test_cross_validated_scorecard_reports_best_mae_per_model(
    spark, awkward_dir, matrix
):
    def compute_ridge_cv_mae(alpha):
        x, y = matrix.x, matrix.y
        fits = [
            (brute_force.ridge(x[train], y[train], alpha), val)
            for train, val in matrix.folds()
        ]
        return float(
            np.mean([np.abs(model(x[val]) - y[val]).mean() for model, val in fits])
        )

    def collect_cv_maes(job):
        return [
            row.cv_mae
            for row in job(spark, awkward_dir, settings=SMALL_MODEL_SETTINGS).collect()
        ]

    cv_maes = {
        "Linear Regression": [compute_ridge_cv_mae(0.0)],
        "Ridge Regression": list(
            map(compute_ridge_cv_mae, SMALL_MODEL_SETTINGS.ridge.search)
        ),
        "Random Forest": collect_cv_maes(training.grid_search_forest),
        "Gradient Boosting": collect_cv_maes(training.grid_search_boosting),
    }
    best_name = min(cv_maes, key=lambda name: min(cv_maes[name]))
    expected = [
        (name, len(maes), min(maes), name == best_name)
        for name, maes in cv_maes.items()
    ]
    result = training.cross_validated_scorecard(
        spark, awkward_dir, settings=SMALL_MODEL_SETTINGS
    )
    assert_same_rows(result, expected)


def test_depth_curve_matches_forest_fitted_at_same_depth(spark, awkward_dir):
    curve = sorted(
        collect_rows(
            training.depth_curve(spark, awkward_dir, settings=SMALL_MODEL_SETTINGS)
        )
    )
    predictions = collect_rows(
        training.fit_random_forest(spark, awkward_dir, settings=SMALL_MODEL_SETTINGS)
    )
    split_arrays = (
        np.array([row[2:] for row in predictions if row[1] == split])
        for split in ("train", "test")
    )
    r2_scores = [
        1 - np.mean((arr[:, 0] - arr[:, 1]) ** 2) / arr[:, 0].var()
        for arr in split_arrays
    ]
    assert curve[2][:3] == pytest.approx((4, *r2_scores))

    r2_gaps = {depth: train_r2 - test_r2 for depth, train_r2, test_r2, _ in curve}
    overfit_depth = min(
        (depth for depth, gap in r2_gaps.items() if gap > 0.05), default=None
    )
    assert {row[3] for row in curve} == {overfit_depth}
    summary = (
        overfit_depth,
        max(r2_gaps.values()),
        max(curve, key=lambda row: row[2])[0],
    )
    assert_same_rows(
        training.overfit_depth(spark, awkward_dir, settings=SMALL_MODEL_SETTINGS),
        [summary],
    )


def test_feature_importances_identify_salary_predictors(spark, tmp_path):
    postings = [
        posting(
            n,
            country=country,
            job_level=level,
            num_skills=n % 5,
            salary_avg=salary * factor,
        )
        for country, salary in {"USA": 1e5, "UK": 4e4}.items()
        for level, factor in {"Mid": 1.0, "Lead": 1.3, None: 1.0}.items()
        for n in range(20)
    ]
    data_dir = write_data_folder(tmp_path, postings=postings)
    ranked = sorted(
        collect_rows(
            training.top_importances(spark, data_dir, settings=SMALL_MODEL_SETTINGS)
        )
    )
    importance_by_tag = {
        tag: sum(row[2] for row in ranked if row[3] == tag)
        for tag in ("Other", "Seniority")
    }
    assert importance_by_tag == pytest.approx(
        {"Other": 0.93, "Seniority": 0.07}, abs=0.02
    )
    assert [row[0] for row in ranked] == list(range(1, 13))
    assert ranked[0][1].startswith("country_")
    unused_features = [row[1] for row in ranked if row[2] == 0]
    assert unused_features == sorted(unused_features) and "skill_aws" in unused_features


def test_forest_fitted_on_single_row_predicts_its_target(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, postings=[posting(1), posting(2, country=None)]
    )
    predictions_df = training.fit_random_forest(
        spark, data_dir, settings=SMALL_MODEL_SETTINGS
    ).select("pred_log")
    assert_same_rows(predictions_df, [(np.log1p(100_000),)] * 2)


def test_forest_predictions_are_unchanged_after_reload(
    spark, awkward, awkward_dir, matrix, tmp_path
):
    result = collect_rows(
        pricing.model_roundtrip(
            spark, awkward_dir, str(tmp_path), settings=SMALL_MODEL_SETTINGS
        )
    )
    assert sorted(row[0] for row in result) == list(range(len(awkward["posting_feed"])))
    y_min = matrix.y[matrix.train].min()
    y_max = matrix.y[matrix.train].max()
    assert all(y_min <= before == after <= y_max for *_, before, after in result)

    original_model = SalaryModel.load(spark, f"{tmp_path}/model")
    constant_model = fit_forest_model(
        training.load_training_set(spark, awkward_dir), Forest(2, max_depth=0)
    )
    for _ in range(2):
        constant_model.save(spark, f"{tmp_path}/model")
    postings_df = make_postings_df(spark, awkward["posting_feed"])
    predictions_df = SalaryModel.load(spark, f"{tmp_path}/model").price(postings_df)
    assert predictions_df.select("pred_log").distinct().count() == 1
    assert_same_rows(
        original_model.price(postings_df).select("pred_log"),
        [row[3:] for row in result],
    )


@pytest.mark.parametrize(
    "job", [training.fit_random_forest, training.fit_gradient_boosting]
)
def test_default_tree_models_are_competitive_with_linear_baseline(
    spark, larger_sample_dir, job
):
    matrix = brute_force.build_matrix(read_rows(larger_sample_dir, "postings"))
    linear_residuals = matrix.fit(alpha=0)(matrix.x) - matrix.y
    result = collect_rows(job(spark, larger_sample_dir))
    train_residuals, test_residuals = (
        [row[3] - row[2] for row in result if row[1] == split]
        for split in ("train", "test")
    )
    assert np.mean(np.square(train_residuals)) <= np.mean(
        linear_residuals[matrix.train] ** 2
    )
    assert np.mean(np.abs(test_residuals)) <= 1.15 * np.mean(
        np.abs(linear_residuals[matrix.test])
    )
