"""Test the alternatives to the ridge model against NumPy reference implementations."""

from collections import defaultdict

import numpy as np
import pytest

from payscope.plans import experiments
from tests import brute_force
from tests.building import write_data_folder, make_market_postings, posting
from tests.comparing import assert_same_rows, collect_rows


def _salaries_in_usd(matrix):
    in_rupees = (matrix.markets == "India") & (matrix.salary >= 1_000_000)
    return np.where(in_rupees, matrix.salary * 0.012, matrix.salary)


def test_median_baselines(spark, awkward_dir, matrix):
    group_keys = [(row["country"], row["job_level"]) for row in matrix.rows]
    train_salaries = defaultdict(list)
    for row in np.flatnonzero(matrix.train):
        train_salaries[group_keys[row]].append(matrix.salary[row])
    global_median = np.median(matrix.salary[matrix.train])
    predictions = {
        "Median": np.log1p(np.full(len(group_keys), global_median)),
        "Lookup": np.log1p(
            [np.median(train_salaries.get(key, global_median)) for key in group_keys]
        ),
        "Ridge Regression": matrix.fit()(matrix.x),
    }
    expected = [
        (name, *brute_force.scores(predicted[matrix.test], matrix.salary[matrix.test]))
        for name, predicted in predictions.items()
    ]
    assert_same_rows(experiments.median_baseline(spark, awkward_dir), expected)


def test_refit_after_converting_rupees(spark, awkward_dir, matrix):
    expected = []
    for variant, salary in {
        "raw": matrix.salary,
        "corrected": _salaries_in_usd(matrix),
    }.items():
        model = brute_force.ridge(
            matrix.x[matrix.train], np.log1p(salary[matrix.train]), 0.01
        )
        for market in set(matrix.markets[matrix.test].tolist()):
            residuals = (np.expm1(model(matrix.x)) - salary)[
                matrix.test & (matrix.markets == market)
            ]
            metrics = (
                residuals.mean(),
                np.abs(residuals).mean(),
                np.sqrt(np.mean(residuals**2)),
            )
            expected.append((variant, market, len(residuals), *map(float, metrics)))
    assert_same_rows(experiments.currency_corrected_refit(spark, awkward_dir), expected)


def test_interaction_of_remote_work_and_experience(spark, awkward_dir, matrix):
    x_interaction = np.column_stack([matrix.x, matrix.x[:, 3] * matrix.x[:, 1]])
    expected = []
    for variant, x in {"base": matrix.x, "interaction": x_interaction}.items():
        model = brute_force.ridge(x[matrix.train], matrix.y[matrix.train], 0.01)
        n, *metrics = brute_force.scores(
            model(x[matrix.test]), matrix.salary[matrix.test]
        )
        interaction_coef = float(model.coefficients[-1]) if x is x_interaction else None
        expected.append((variant, n, interaction_coef, *metrics))
    assert_same_rows(
        experiments.remote_experience_interaction(spark, awkward_dir), expected
    )


def test_per_country_models_match_reference(spark, awkward_dir, matrix):
    expected = []
    for market in set(matrix.markets[matrix.test].tolist()) & set(
        matrix.markets[matrix.train]
    ):
        train, test = (
            mask & (matrix.markets == market) for mask in (matrix.train, matrix.test)
        )
        models = brute_force.ridge(matrix.x[train], matrix.y[train], 0.01), matrix.fit()
        predictions = [model(matrix.x[test]) for model in models]
        residuals = [np.expm1(p) - matrix.salary[test] for p in predictions]
        residuals += [p - matrix.y[test] for p in predictions]
        maes = [float(np.abs(residual).mean()) for residual in residuals]
        expected.append((market, int(train.sum()), int(test.sum()), *maes))
    assert_same_rows(experiments.per_country_models(spark, awkward_dir), expected)


def test_predictive_descriptions_reduce_test_error(spark, tmp_path):
    postings = make_market_postings(900)
    matrix = brute_force.build_matrix(postings)
    result = experiments.description_salary_model(
        spark, write_data_folder(tmp_path, postings=postings)
    )
    assert_same_rows(result.drop("pred_log"), matrix.listing(matrix.fit()(matrix.x)))
    test_rows = np.array([row[2:] for row in collect_rows(result) if row[1] == "test"])
    base_mae, text_mae = np.abs(test_rows[:, 1:] - test_rows[:, :1]).mean(axis=0)
    assert text_mae < 0.8 * base_mae


def test_rare_term_in_large_vocabulary_affects_prediction(spark, tmp_path):
    def make_text_posting(n):
        words = " ".join(f"w{(n * 7 + k) % 3_000}" for k in range(30))
        is_rare = n in rare_term_ids
        return posting(
            n, description="zyzzyva" if is_rare else words, salary_avg=1e5 * 3**is_rare
        )

    matrix = brute_force.build_matrix([posting(n) for n in range(1_000)])
    ids = np.array([row["job_id"] for row in matrix.rows])
    rare_term_ids = [*ids[matrix.train][:3], ids[matrix.test][0]]
    data_dir = write_data_folder(
        tmp_path, postings=[make_text_posting(n) for n in range(1_000)]
    )
    result = experiments.description_salary_model(spark, data_dir)
    actual = result.filter(f"job_id = {rare_term_ids[-1]}").first()
    # With three training rows and a ridge penalty of 1, the effect shrinks to 3 / (3 + 1).
    assert actual.pred_log - actual.pred_base == pytest.approx(
        0.75 * np.log(3), abs=0.02
    )


def test_text_model_ignores_case_and_row_order(spark, awkward, awkward_dir, tmp_path):
    uppercased = [
        row | {"description": row["description"] and row["description"].upper()}
        for row in reversed(awkward["postings"])
    ]
    expected = collect_rows(experiments.description_salary_model(spark, awkward_dir))
    assert np.isfinite([row[-1] for row in expected]).all()
    actual = experiments.description_salary_model(
        spark, write_data_folder(tmp_path, postings=uppercased)
    )
    assert_same_rows(actual, expected)


def test_text_model_reduces_to_ridge_with_empty_vocabulary(spark, tmp_path):
    postings = [
        posting(
            n,
            description=None if n % 2 else "!",
            num_skills=n % 5,
            salary_avg=1e5 + 999 * n,
        )
        for n in range(30)
    ]
    matrix = brute_force.build_matrix(postings)
    result = experiments.description_salary_model(
        spark, write_data_folder(tmp_path, postings=postings)
    )
    assert_same_rows(
        result.drop("pred_base"), matrix.listing(matrix.fit(1.0)(matrix.x)), 1e-6
    )


def test_self_training_matches_reference(spark, awkward, awkward_dir, matrix):
    salary = _salaries_in_usd(matrix)
    x = matrix.x[matrix.train]
    y = np.log1p(salary[matrix.train])
    train_rows = [row for row, is_train in zip(matrix.rows, matrix.train) if is_train]
    unlabelled = [
        row
        for row in brute_force.distinct(awkward["postings"])
        if not row["has_salary"]
    ]
    adjacencies = [
        np.array(
            [
                [all(a[c] == b[c] for c in ("country", name)) for b in train_rows]
                for a in unlabelled
            ]
        )
        for name in ("company", "job_title")
    ]
    match_counts = sum(adj.sum(axis=1) for adj in adjacencies)
    x_unlabelled = matrix.encode(unlabelled)
    weights = np.r_[np.ones(len(y)), 0.5 * match_counts / (match_counts + 5)]

    models = [brute_force.ridge(x, y, 0.01)]
    for _ in range(3):
        correction = sum(
            adj @ (y - models[-1](x)) / (adj.sum(axis=1) + 5) for adj in adjacencies
        )
        targets = np.r_[y, models[-1](x_unlabelled) + correction]
        models.append(
            brute_force.ridge(np.vstack([x, x_unlabelled]), targets, 0.01, weights)
        )

    actual = sorted(
        collect_rows(experiments.semi_supervised_training(spark, awkward_dir))
    )
    n_pseudo_labels = int((match_counts > 0).sum())
    assert [row[:3] for row in actual] == [
        (n, len(y), n_pseudo_labels if n else 0) for n in range(4)
    ]
    for row, model in zip(actual, models, strict=True):
        scores = brute_force.scores(model(matrix.x[matrix.test]), salary[matrix.test])
        assert row[3:] == pytest.approx((*scores, scores[1] - actual[0][4]), abs=1e-4)


def test_feature_ablation_matches_refit_without_each_column(spark, awkward_dir, matrix):
    source_columns = np.array(
        brute_force.BASE_FEATURES + [column for column, _ in matrix.categories]
    )
    expected = {}
    for column in ["(nothing)", *source_columns.tolist()]:
        x = matrix.x[:, source_columns != column]
        model = brute_force.ridge(x[matrix.train], matrix.y[matrix.train], 0.01)
        expected[column] = brute_force.scores(
            model(x[matrix.test]), matrix.salary[matrix.test]
        )
    actual = collect_rows(experiments.feature_ablation(spark, awkward_dir))
    assert_same_rows(
        [row[:5] for row in actual], [(k, *v) for k, v in expected.items()]
    )
    deltas = {
        column: scores[1] - expected["(nothing)"][1]
        for column, scores in expected.items()
    }
    assert {row[0]: row[5] for row in actual} == pytest.approx(deltas, abs=1e-3)
