"""Test premiums and price breakdowns against a row-level least-squares reference."""

import numpy as np
import pytest

from payscope.plans.market import adjusted_premiums
from payscope.plans.pricing import price_breakdown
from tests import brute_force
from tests.building import write_data_folder, posting
from tests.comparing import assert_same_rows, collect_rows

FLAGS = brute_force.BASE_FEATURES[3:]


def _reference_premium(x, y, index):
    """Compute a flag's percentage premium and 95% confidence interval using closed-form OLS."""
    design = np.column_stack([x, np.ones(len(y))])
    rank = np.linalg.matrix_rank(design)
    if np.linalg.matrix_rank(np.delete(design, index, axis=1)) == rank:
        return None, None, None
    pinv = np.linalg.pinv(design, rcond=1e-10)
    coef = pinv[index] @ y
    residuals = y - design @ pinv @ y
    if len(y) == rank:
        return float(100 * np.expm1(coef)), None, None
    margin = 1.96 * np.sqrt(
        residuals @ residuals / (len(y) - rank) * (pinv[index] @ pinv[index])
    )
    return (100 * np.expm1([coef, coef - margin, coef + margin])).tolist()


def test_premiums_match_per_country_regressions(spark, awkward_dir, matrix):
    in_rupees = (matrix.markets == "India") & (matrix.salary >= 1_000_000)
    y = np.log1p(np.where(in_rupees, matrix.salary * 0.012, matrix.salary))
    expected = []
    for market in set(matrix.markets.tolist()):
        x = matrix.x[matrix.markets == market]
        target = y[matrix.markets == market]
        for flag in FLAGS:
            index = matrix.names.index(flag)
            expected.append(
                (
                    market,
                    flag,
                    len(x),
                    int(x[:, index].sum()),
                    *_reference_premium(x, target, index),
                )
            )
    assert_same_rows(adjusted_premiums(spark, awkward_dir), expected, 1e-4)


def test_skill_premium_controls_for_job_level(spark, tmp_path):
    roles = [
        ("Lead", "['aws']", 9),
        ("Lead", "[]", 1),
        ("Mid", "['aws']", 1),
        ("Mid", "[]", 9),
    ]
    postings = [
        posting(
            n,
            job_level=level,
            skills=skills,
            salary_avg=2e5 if level == "Lead" else 1e5,
        )
        for level, skills, count in roles
        for n in range(count)
    ]
    result = adjusted_premiums(spark, write_data_folder(tmp_path, postings=postings))
    premiums = dict(collect_rows(result.select("feature", "premium_pct")))
    assert premiums == dict.fromkeys(FLAGS) | {"skill_aws": pytest.approx(0, abs=1e-8)}


def test_empty_table_has_no_premiums(spark, empty_dir):
    assert adjusted_premiums(spark, empty_dir).isEmpty()


def test_baseline_and_feature_contributions_sum_to_prediction(
    spark, awkward, awkward_dir, matrix
):
    unlabelled = [
        row
        for row in brute_force.distinct(awkward["postings"])
        if not row["has_salary"]
    ]
    model, x = matrix.fit(), matrix.encode(unlabelled)
    contributions = (x - matrix.x[matrix.train].mean(axis=0)) * model.coefficients
    source_columns = np.array(
        brute_force.BASE_FEATURES + [column for column, _ in matrix.categories]
    )
    effects = [
        contributions[:, source_columns == column].sum(axis=1)
        for column in dict.fromkeys(source_columns)
    ]
    baseline = np.full(len(x), matrix.y[matrix.train].mean())
    values = np.column_stack([model(x), baseline, *effects]).tolist()
    keys = [(row["job_id"], row["country"], row["job_level"]) for row in unlabelled]

    result = collect_rows(price_breakdown(spark, awkward_dir))
    assert_same_rows(result, [(*key, *row) for key, row in zip(keys, values)], 1e-7)
    assert [sum(row[4:]) for row in result] == pytest.approx([row[3] for row in result])
