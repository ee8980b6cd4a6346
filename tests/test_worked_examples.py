"""Tests that run jobs on small tables and compare against hand-calculated results."""

import math
from datetime import date
from payscope.plans import evaluation, features, market, pricing
from tests import brute_force
from tests.building import write_data_folder, make_delivery, posting, prediction
from tests.comparing import assert_same_rows


def test_weekly_psi_for_partial_and_full_drift(spark, tmp_path):
    feed = [
        make_delivery(1, posting(7, country="UK")),
        make_delivery(2, posting(8), day=6.9),
    ]
    feed.append(make_delivery(3, posting(9, is_remote=True), day=7))
    data_dir = write_data_folder(
        tmp_path, postings=[posting(n) for n in range(5)], posting_feed=feed
    )
    # Expected PSI: 0.5 ln 2 + 0.4999 ln 5,000 in week 1, and 2 * 0.9999 ln 10,000 in week 2.
    expected = [
        (date(2026, 7, 6), "country", 2, 4.6043185),
        (date(2026, 7, 13), "is_remote_int", 1, 18.4188387),
    ]
    assert_same_rows(
        pricing.feature_drift_psi(spark, data_dir).filter("psi > 1e-9"), expected, 1e-7
    )


def test_tfidf_is_fitted_on_training_rows_only(spark, tmp_path):
    job_ids = [
        row["job_id"] for row in brute_force.sort_by_seeded_hash(map(posting, range(4)))
    ]
    texts = ["Spark, SPARK & sql; x unseen", "sql spark", "SQL", None]
    postings = [
        posting(job_id, description=text) for job_id, text in zip(job_ids, texts)
    ]
    result = features.description_tfidf(
        spark, write_data_folder(tmp_path, postings=postings)
    )
    # Before L2 normalisation: 2 * (ln(4/2) + 1) = 3.38629 and ln(4/3) + 1 = 1.28768.
    expected = [("test", "spark", 2, 1, 0.934702), ("test", "sql", 1, 2, 0.355432)]
    assert_same_rows(result.filter("split = 'test'").drop("job_id"), expected, 1e-6)


def test_label_propagation_converges_to_mean_of_company_and_title(spark, tmp_path):
    postings = [
        posting(1, company="A", job_title="x", salary_avg=math.expm1(10)),
        posting(2, company="B", job_title="y", salary_avg=math.expm1(12)),
        posting(3, company="C", job_title="z", salary_avg=math.expm1(5)),
        posting(4, company="A", job_title="y", has_salary=False),
    ]
    result = pricing.propagate_salary_labels(
        spark, write_data_folder(tmp_path, postings=postings)
    )
    # The estimate starts at the global mean (9); each of 20 iterations halves its distance to 11.
    assert_same_rows(result.select("job_id", "est_log"), [(4, 11 - 2 / 2**20)], 1e-10)


def test_skill_demand_counts_each_skill_once_per_distinct_posting(spark, tmp_path):
    skill_lists = ["['SQL', ' sql ', 'Go']", "['sql', '', 'c']", "not a list", None]
    postings = [posting(n, skills=skills) for n, skills in enumerate(skill_lists)]
    result = market.skill_demand(
        spark, write_data_folder(tmp_path, postings=postings + postings[:1])
    )
    expected = [(1, "sql", 2, 0.5), (2, "c", 1, 0.25), (3, "go", 1, 0.25)]
    assert_same_rows(result.drop("country_name", "family"), expected)


def test_underprediction_has_negative_residual_and_margin_uses_paired_errors(
    spark, tmp_path
):
    predictions = {"near": [99_000, 102_000, 97_000], "far": [105_000, 90_000, 100_000]}
    data_dir = write_data_folder(
        tmp_path,
        postings=[posting(n) for n in range(3)],
        model_predictions=[
            prediction(n, name, salary)
            for name in predictions
            for n, salary in enumerate(predictions[name])
        ],
        candidate_models=[
            {"model_name": name, "registry_order": 1} for name in predictions
        ],
    )
    residuals_df = evaluation.residuals(spark, data_dir).filter("model_name = 'near'")
    assert_same_rows(
        residuals_df.select("job_id", "residual"), [(0, -1e3), (1, 2e3), (2, -3e3)]
    )
    # Absolute error differences (far - near) are 4,000, 8,000, -3,000: mean 3,000, variance 31e6.
    expected = [("far", "near", 3, 3_000.0, math.sqrt(31e6 / 3), 100 / 3, False)]
    assert_same_rows(evaluation.winner_margins(spark, data_dir), expected)


def test_salary_trend_uses_latest_scrape_per_job_and_week(spark, tmp_path):
    scrapes = [(1, 0, 70.0), (1, 2, 10.0), (2, 1, 30.0), (3, 1, 99.0), (3, 3, None)]
    scrapes += [(1, 8, 50.0), (4, 28, 80.0)]
    feed = [
        make_delivery(n, posting(job_id, salary_avg=salary), day)
        for n, (job_id, day, salary) in enumerate(scrapes)
    ]
    result = market.salary_trend(spark, write_data_folder(tmp_path, posting_feed=feed))
    expected = [
        (date(2026, 7, 6), 2, 20.0, 2, 20.0, None),
        (date(2026, 7, 13), 1, 50.0, 3, 30.0, 2.5),
        (date(2026, 8, 3), 1, 80.0, 2, 65.0, None),
    ]
    assert_same_rows(result.drop("country_name", "level_name"), expected)
