"""Test the linear models and the jobs that use them against a row-level least-squares reference."""

import math
from dataclasses import replace

import numpy as np
import pytest
from payscope.models.linear import LinearModel
from payscope.models.moments import centre_moments, solve_least_squares
from payscope.operators.encoding import FeatureSpace
from payscope.plans import pricing, training
from payscope.settings import DEFAULTS, Diagnostics, Ranges
from tests import brute_force
from tests.building import write_data_folder, make_market_postings, posting
from tests.comparing import assert_same_rows


def test_linear_predictions_match_minimum_norm_solution(spark, awkward_dir, matrix):
    expected = matrix.listing(matrix.fit(alpha=0)(matrix.x))
    assert_same_rows(training.fit_linear(spark, awkward_dir), expected)


def test_linear_bias_is_mean_test_residual_per_country(spark, awkward_dir, matrix):
    residuals = np.expm1(matrix.fit(alpha=0)(matrix.x)) - matrix.salary
    by_market = {
        str(name): residuals[matrix.test & (matrix.markets == name)]
        for name in matrix.markets[matrix.test]
    }
    expected = [
        (name, len(values), float(values.mean())) for name, values in by_market.items()
    ]
    assert_same_rows(training.linear_bias_by_country(spark, awkward_dir), expected)


def test_ridge_coefficients(spark, awkward_dir, matrix):
    model = matrix.fit()
    named_coefs = zip(
        ["intercept", *matrix.names], [model.intercept, *model.coefficients.tolist()]
    )
    expected = [(position, *pair) for position, pair in enumerate(named_coefs)]
    assert_same_rows(training.fit_ridge(spark, awkward_dir), expected)


def test_ridge_search_cross_validates_every_alpha(spark, awkward_dir, matrix):
    x = matrix.x
    y = matrix.y
    alphas = np.logspace(-2, 4, 30).tolist()

    def compute_mae(alpha, train, val):
        return np.abs(
            brute_force.ridge(x[train], y[train], alpha)(x[val]) - y[val]
        ).mean()

    maes = [
        float(np.mean([compute_mae(alpha, *fold) for fold in matrix.folds()]))
        for alpha in alphas
    ]
    expected = [(k, alphas[k], maes[k], maes[k] == min(maes)) for k in range(30)]
    assert_same_rows(training.ridge_alpha_search(spark, awkward_dir), expected)


def test_unlabelled_postings_are_deduplicated_and_scored(
    spark, awkward, awkward_dir, matrix, tmp_path
):
    rows = [
        row
        for row in brute_force.distinct(awkward["postings"])
        if not row["has_salary"]
    ]
    expected = [
        (
            row["job_id"],
            row["country"],
            row["job_level"],
            matrix.is_unknown(row),
            p,
            math.expm1(p),
        )
        for row, p in zip(rows, matrix.fit()(matrix.encode(rows)).tolist())
    ]
    assert_same_rows(
        pricing.score_unlabelled(spark, awkward_dir, str(tmp_path)), expected
    )

    pricing.score_unlabelled(spark, awkward_dir, str(tmp_path), f"{tmp_path}/model")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/estimates"), expected)


def test_prediction_intervals_use_per_country_test_residuals(
    spark, awkward, awkward_dir, matrix
):
    model = matrix.fit()
    countries = [row["country"] for row in matrix.rows]
    residuals = matrix.y - model(matrix.x)
    rows = [
        row
        for row in brute_force.distinct(awkward["postings"])
        if not row["has_salary"]
    ]
    expected = []
    for row, predicted in zip(rows, model(matrix.encode(rows))):
        mask = matrix.test & [country == row["country"] for country in countries]
        pooled = bool(mask.sum() < 10)
        quantiles = np.quantile(
            residuals[matrix.test if pooled else mask], [0.25, 0.75]
        )
        expected.append(
            (row["job_id"], *np.expm1(predicted + quantiles).tolist(), pooled)
        )
    assert {row[-1] for row in expected} == {False, True}
    settings = replace(DEFAULTS, ranges=Ranges(coverage=0.5, least_rows=10))
    ranges = pricing.price_ranges(spark, awkward_dir, settings=settings)
    assert_same_rows(
        ranges.select("job_id", "salary_low", "salary_high", "pooled"), expected
    )


def test_prediction_intervals_reach_target_coverage_on_holdout(spark, tmp_path):
    postings = [row for row in make_market_postings(8_000) if row["has_salary"]]
    holdout = {row["job_id"]: row["salary_avg"] for row in postings[::3]}
    masked = [row | {"has_salary": row["job_id"] not in holdout} for row in postings]
    ranges = pricing.price_ranges(
        spark, write_data_folder(tmp_path, postings=masked)
    ).collect()
    covered = [
        row.salary_low <= holdout[row.job_id] <= row.salary_high for row in ranges
    ]
    assert len(covered) == len(holdout) and np.mean(covered) == pytest.approx(
        0.8, abs=0.05
    )


def test_every_raw_posting_gets_a_prediction(spark, awkward, awkward_dir, matrix):
    rows = awkward["postings"]
    predicted = matrix.fit()(matrix.encode(rows)).tolist()
    expected = [
        (row["job_id"], matrix.is_unknown(row), p) for row, p in zip(rows, predicted)
    ]
    scored_df = pricing.predict(spark, awkward_dir)
    assert_same_rows(
        scored_df.select("job_id", "unknown_category", "pred_log"), expected
    )


def test_holdout_salaries_do_not_leak_into_training(spark, tmp_path):
    postings = [
        posting(n, num_skills=n % 7, salary_avg=50_000.0 + 900 * n) for n in range(40)
    ]
    matrix = brute_force.build_matrix(postings)
    test_ids = {
        row["job_id"] for row, is_test in zip(matrix.rows, matrix.test) if is_test
    }
    altered = [
        row | {"salary_avg": 1.0} if row["job_id"] in test_ids else row
        for row in postings
    ]
    assert_same_rows(
        training.fit_ridge(
            spark, write_data_folder(tmp_path / "before", postings=postings)
        ),
        training.fit_ridge(
            spark, write_data_folder(tmp_path / "after", postings=altered)
        ),
    )


def test_fit_raises_without_training_rows(spark, empty_dir):
    with pytest.raises(ValueError, match="no training rows"):
        training.fit_ridge(spark, empty_dir)


def test_constant_features_have_zero_coefficients(spark):
    df = spark.createDataFrame(
        [(float(n), 0.1, "USA", 2.0 * n + 1) for n in range(9)],
        "years double, constant double, country string, log_salary double",
    )
    model = LinearModel.fit(
        df, FeatureSpace(("years", "constant"), {"country": ("UK", "USA")})
    )
    assert model.intercept == pytest.approx(1.0)
    assert model.coefficients == (pytest.approx(2.0), 0.0, 0.0, 0.0)


def test_solver_preserves_rare_category_effect_among_billions_of_rows():
    inputs = np.array([[1, 1, 0, 0, 11.0], [1, 0, 1, 0, 12.0], [1, 0, 0, 1, 15.0]])
    moments = centre_moments(inputs.T @ np.diag([4e9, 6e9, 1.0]) @ inputs)
    weights = solve_least_squares(moments[:-1, :-1], moments[:-1, -1])
    assert np.diff(weights) == pytest.approx([1.0, 3.0], abs=1e-4)
    assert weights.sum() == pytest.approx(0.0, abs=1e-4)


def test_vif_matches_per_feature_regressions(spark, awkward_dir, matrix):
    x = matrix.x[matrix.train, :8]

    def compute_vifs(index):
        target = x[:, index]
        predictors = np.delete(x, index, axis=1)
        residuals = target - predictors @ np.linalg.lstsq(predictors, target)[0]
        centred_residuals = target - brute_force.ridge(predictors, target, 0)(
            predictors
        )
        return float(target @ target / (residuals @ residuals)), float(
            target.var() / centred_residuals.var()
        )

    ranked = sorted(
        ((compute_vifs(i), name) for i, name in enumerate(matrix.names[:8])),
        reverse=True,
    )
    threshold = (ranked[1][0][0] + ranked[2][0][0]) / 2
    settings = replace(DEFAULTS, diagnostics=Diagnostics(vif_limit=threshold))
    expected = [
        (name, rank, *vifs, rank <= 2) for rank, (vifs, name) in enumerate(ranked, 1)
    ]
    assert_same_rows(training.vif(spark, awkward_dir, settings=settings), expected)
    flagged = [(name, vifs[0]) for vifs, name in ranked[:2]]
    assert_same_rows(training.vif_flags(spark, awkward_dir, settings=settings), flagged)
