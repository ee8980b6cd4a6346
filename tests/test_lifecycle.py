"""Test saved-model evaluation, retraining, target encoding and wide export against references."""

import json
import logging
from dataclasses import replace
from urllib.parse import unquote

import numpy as np
import pytest

from payscope.models.salary_model import SalaryModel
from payscope.models.selection import fit_boosted_model
from payscope.plans import cleaning, experiments, features, lifecycle, pricing, training
from payscope.settings import DEFAULTS, Boosting, FeatureRules, Ridge
from tests import brute_force
from tests.building import (
    write_data_folder,
    make_delivery,
    make_market_postings,
    posting,
    make_postings_df,
)
from tests.comparing import assert_same_rows, collect_rows


def test_saved_model_is_evaluated_on_new_feed_postings(
    spark, awkward, awkward_dir, matrix
):
    existing_ids = {row["job_id"] for row in awkward["postings"]}
    eligible = filter(
        brute_force.can_be_modelled, brute_force.distinct(awkward["posting_feed"])
    )
    rows = [row for row in eligible if row["job_id"] not in existing_ids]
    predicted = matrix.fit()(matrix.encode(rows))
    salary = np.array([r["salary_avg"] for r in rows])
    segments = {True: "Premium (Senior/Lead)", False: "Standard (Junior/Mid)"}
    groups = {
        "all": ["All"] * len(rows),
        "country": [brute_force.category_label(row["country"]) for row in rows],
        "job_level": [brute_force.category_label(row["job_level"]) for row in rows],
        "segment": [segments[row["job_level"] in ("Senior", "Lead")] for row in rows],
    }
    expected = []
    for dimension, names in groups.items():
        for name in set(names):
            mask = np.array(names) == name
            n, *metrics = brute_force.scores(predicted[mask], salary[mask])
            bias = float(np.mean(np.expm1(predicted[mask]) - salary[mask]))
            expected.append((dimension, name, n, bias, *metrics))
    assert_same_rows(lifecycle.score_saved_model(spark, awkward_dir), expected, 1e-6)


def test_saved_tree_model_with_perfect_fit_has_zero_error(spark, tmp_path):
    postings = [
        posting(n, num_skills=n % 2, salary_avg=5e4 * (1 + n % 2)) for n in range(30)
    ]
    feed = [make_delivery(n, row) for n, row in enumerate(postings)]
    data_dir = write_data_folder(tmp_path, postings=postings[:20], posting_feed=feed)
    model = fit_boosted_model(
        training.load_training_set(spark, data_dir), Boosting(1, 1, 1.0)
    )
    model.save(spark, f"{tmp_path}/model")
    scores = lifecycle.score_saved_model(spark, data_dir, f"{tmp_path}/model")
    overall = scores.filter("dimension = 'all'")
    assert_same_rows(overall, [("all", "All", 10, 0.0, 0.0, 0.0, 1.0)], 1e-3)


def test_retrained_model_is_promoted_only_if_strictly_better(spark, tmp_path):
    old, new = make_market_postings(60), make_market_postings(300, seed=1, first_id=1)
    new = [
        row | {"salary_avg": row["salary_avg"] and 2 * row["salary_avg"]} for row in new
    ]
    feed = [make_delivery(n, record) for n, record in enumerate(new)]
    data_dir = write_data_folder(tmp_path, postings=old, posting_feed=feed)
    out_dir = tmp_path / "out"
    settings = replace(DEFAULTS, ridge=Ridge(search=(2.0, 1e6)))

    before = brute_force.build_matrix(old)
    after = brute_force.build_matrix(old + new)
    train_ids = {
        row["job_id"] for row, is_train in zip(before.rows, before.train) if is_train
    }
    holdout = [
        r
        for r, is_test in zip(after.rows, after.test)
        if is_test and r["job_id"] not in train_ids
    ]
    salary = np.array([row["salary_avg"] for row in holdout])
    expected = []
    for role, matrix, alpha in [("current", before, 0.01), ("retrained", after, 2.0)]:
        scores = brute_force.scores(matrix.fit(alpha)(matrix.encode(holdout)), salary)
        expected.append(
            (
                role,
                alpha,
                int(matrix.train.sum()),
                len(matrix.names),
                *scores,
                matrix is after,
            )
        )

    def retrain():
        return lifecycle.retrain_and_promote(
            spark, data_dir, str(out_dir), settings=settings
        )

    assert_same_rows(retrain(), expected, 1e-6)
    assert SalaryModel.load(spark, f"{out_dir}/live").parameters["alpha"] == 2
    second_run = retrain().select("role", "alpha", "is_live")
    assert_same_rows(second_run, [("current", 2.0, True), ("retrained", 2.0, False)])
    logs = [json.loads(path.read_text()) for path in (out_dir / "runs").glob("*.json")]
    versions = {entry["version"] for log in logs for entry in log["models"]}
    assert len(logs) == 2 and len(versions) == 3
    assert all(
        SalaryModel.load(spark, f"{out_dir}/models/{version}") for version in versions
    )


def test_target_encoding_is_computed_out_of_fold(spark, awkward_dir, matrix, tmp_path):
    encodings = np.zeros((len(matrix.rows), 3))
    for fit_idx, encode_idx in [
        *matrix.folds(),
        map(np.flatnonzero, (matrix.train, matrix.test)),
    ]:
        for position, column in enumerate(["company", "job_title", "location"]):
            for row in encode_idx:
                matches = [
                    n
                    for n in fit_idx
                    if matrix.rows[n][column] == matrix.rows[row][column]
                ]
                total = matrix.y[matches].sum() + 10 * matrix.y[fit_idx].mean()
                encodings[row, position] = total / (len(matches) + 10)
    x = np.hstack([matrix.x, encodings])
    predicted = brute_force.ridge(x[matrix.train], matrix.y[matrix.train], 0.01)(x)
    result = experiments.target_encoded_model(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        result, matrix.listing(*encodings.T, matrix.fit()(matrix.x), predicted), 1e-6
    )

    raw_df = make_postings_df(
        spark, [row for row, is_test in zip(matrix.rows, matrix.test) if is_test]
    )
    scored_df = (
        SalaryModel.load(spark, f"{tmp_path}/model").price(raw_df).select("pred_log")
    )
    assert_same_rows(scored_df, predicted[matrix.test, None].tolist(), 1e-6)


def test_target_encoding_is_empty_with_too_few_rows_for_folds(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, postings=[posting(n) for n in range(5)])
    result = experiments.target_encoded_model(spark, data_dir)
    assert result.isEmpty()
    assert result.columns[3:6] == ["company_code", "title_code", "location_code"]


def test_wide_table_indicators_are_case_sensitive(spark, tmp_path):
    countries = ["USA", "USA", "usa", "U.S. ", None]
    postings = [
        posting(n, country=name, salary_avg=np.expm1(n))
        for n, name in enumerate(countries)
    ]
    data_dir = write_data_folder(
        tmp_path, postings=[*postings, *postings, posting(9, has_salary=False)]
    )
    summary = sorted(
        collect_rows(
            features.export_engineered_table(spark, data_dir, f"{tmp_path}/out")
        )
    )
    assert (
        summary[0] == (1, "job_id", 5, None, None) and summary[15][1] == "skills_list"
    )
    indicators = [
        (25, "job_level_Mid", 5, 5, 2.0),
        (26, "country_U.S. ", 5, 1, 3.0),
        (27, "country_USA", 5, 2, 0.5),
        (28, "country_usa", 5, 1, 2.0),
    ]
    assert_same_rows(summary[24:], indicators)
    stored = spark.read.parquet(f"{tmp_path}/out/engineered")
    assert list(map(unquote, stored.columns)) == [row[1] for row in summary]


@pytest.mark.parametrize(
    "job",
    [
        cleaning.clean_postings,
        features.build_features,
        features.export_engineered_table,
        training.fit_linear,
    ],
)
def test_job_warns_on_unexpected_category_and_keeps_rows(spark, tmp_path, caplog, job):
    data_dir = write_data_folder(
        tmp_path, postings=[posting(1), posting(2, country="Atlantis")]
    )
    with caplog.at_level(logging.WARNING):
        assert not job(spark, data_dir).limit(2).offset(1).isEmpty()
    assert "Unexpected country value 'Atlantis' in 1 rows" in caplog.text


@pytest.mark.parametrize(
    "job",
    [
        training.vif,
        training.vif_flags,
        features.description_tfidf,
        pricing.feature_drift_psi,
    ],
)
def test_job_without_one_hot_encoding_accepts_high_cardinality(
    spark, tmp_path, caplog, job
):
    postings = [posting(n, country=f"Land {n}", num_skills=n % 3) for n in range(6_000)]
    data_dir = write_data_folder(
        tmp_path, postings=postings, posting_feed=[make_delivery(0, postings[0])]
    )
    assert len(postings) > FeatureRules().max_categories
    with caplog.at_level(logging.WARNING):
        job(spark, data_dir).collect()
    assert "5950 more unexpected values occur 5950 times" in caplog.text
