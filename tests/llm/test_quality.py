from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from payscope.llm import cumulative_link, queries
from payscope.llm.cumulative_link import (
    nll_and_gradients,
    ordered_thresholds,
    backprop_thresholds,
    tail_probabilities,
)
from payscope.llm.quality import BUCKETS, QualityModel, filter_by_quality
from payscope.llm.text_features import extract_text_features
from payscope.runtime import create_local_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    make_text,
    make_texts_df,
    with_clashing_columns,
)

# Synthetic marker tokens that signal each quality grade.
GRADE_MARKERS = {1: "zzbad zzbad!!", 2: "zzmeh", 4: "", 5: "zzfine"}
RATED_SCHEMA = "grade int, text string"


def make_graded_text(seed: int, grade: int) -> str:
    return f"{make_text(seed, 40, 'ab')} {GRADE_MARKERS[grade]}"


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    rows = [
        (grade, make_graded_text(n, grade))
        for n, grade in enumerate(list(GRADE_MARKERS) * 300)
    ]
    return QualityModel.fit(
        create_local_df(spark, [*rows, *rows[:4], (None, "a"), (1, None)], RATED_SCHEMA)
    )


def collect_ratings(spark, model, texts, min_grade: int = 4) -> list[tuple]:
    rated_df = make_texts_df(spark, enumerate(texts)).select(
        "doc_id", model.rate(min_grade).alias("r")
    )
    return [row[1:] for row in sorted(collect_rows(rated_df.select("doc_id", "r.*")))]


def test_loss_is_nll_and_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    params = rng.normal(size=3 + 20)
    grades = rng.integers(0, 4, 20)

    def reference_nll(x: np.ndarray) -> float:
        probabilities = -np.diff(
            tail_probabilities(x[3:], ordered_thresholds(x[:3])), append=0
        )
        return -np.log(probabilities[np.arange(20), grades]).sum()

    loss, score_grad, threshold_grad = nll_and_gradients(
        params[3:], grades, ordered_thresholds(params[:3])
    )
    numerical_grad = [
        (reference_nll(params + step) - reference_nll(params - step)) / 2e-6
        for step in np.eye(23) * 1e-6
    ]
    assert loss == pytest.approx(reference_nll(params))
    analytic_grad = [*backprop_thresholds(params[:3], threshold_grad), *score_grad]
    assert analytic_grad == pytest.approx(numerical_grad, abs=1e-5)


def test_optimizer_recovers_known_parameters():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    weights = [2.0, -1.0]
    thresholds = [-1.0, 0.5, 2.0]
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))

    def objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        loss, score_grad, threshold_grad = nll_and_gradients(
            features @ x[3:], grades, ordered_thresholds(x[:3])
        )
        return loss, np.append(
            backprop_thresholds(x[:3], threshold_grad), score_grad @ features
        )

    fitted_params = cumulative_link.minimize(objective, np.zeros(5), 50, 1e-8)
    actual = [*ordered_thresholds(fitted_params[:3]), *fitted_params[3:]]
    assert actual == pytest.approx(thresholds + weights, abs=0.07)


def test_predicts_grades_of_unseen_texts_from_markers(spark, model):
    assert (
        model.grades.tolist() == list(GRADE_MARKERS)
        and (np.diff(model.thresholds) > 0).all()
    )
    texts = [
        make_graded_text(seed, grade)
        for seed in range(9_000, 9_050)
        for grade in GRADE_MARKERS
    ]
    grades, tail_probs = (
        np.reshape(collect_ratings(spark, model, texts), (50, len(GRADE_MARKERS), 2))
        .mean(axis=0)
        .T
    )
    assert grades == pytest.approx(list(GRADE_MARKERS), abs=0.3)
    assert tail_probs == pytest.approx([0, 0, 1, 1], abs=0.1)


def test_rates_edge_case_and_very_long_texts(spark, model):
    long_text = make_text(1, 300_000, "ab")
    ratings = collect_ratings(
        spark, model, [*EDGE_CASE_TEXTS, long_text, long_text + " zzbad" * 30_000]
    )
    assert all(1 <= grade <= 5 and 0 <= tail_prob <= 1 for grade, tail_prob in ratings)
    assert ratings[0] == ratings[1] and ratings[-1][0] < ratings[-2][0] - 1


def test_features_are_independent_of_other_texts_in_batch():
    texts = pa.array(EDGE_CASE_TEXTS)
    weights = np.random.default_rng(0).normal(size=BUCKETS)
    unbatched_scores = [
        extract_text_features(texts[n : n + 1], BUCKETS).dot(weights)[0]
        for n in range(len(texts))
    ]
    assert extract_text_features(texts, BUCKETS).dot(weights) == pytest.approx(
        unbatched_scores
    )


def test_reloaded_model_filters_documents_and_preserves_columns(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    loaded = QualityModel.load(spark, str(tmp_path / "model.json"))
    rows = [(grade, make_graded_text(9_001, grade)) for grade in GRADE_MARKERS]
    df = with_clashing_columns(make_texts_df(spark, rows * 2))
    assert_same_rows(filter_by_quality(df, loaded, 5), [rows[-1] + CLASHING_NAMES] * 2)
    assert filter_by_quality(df.limit(0), loaded, 5).isEmpty()


@pytest.mark.parametrize(
    ("rated", "rating"),
    [([], (None, None)), ([(4, "a")], (4, 1)), ([(2, "a"), (4, "a")], (3, 0.5))],
)
def test_predicts_mean_grade_with_insufficient_training_data(spark, rated, rating):
    assert collect_ratings(
        spark, QualityModel.fit(create_local_df(spark, rated, RATED_SCHEMA)), ["b"]
    ) == [rating]


def test_worst_non_null_label_determines_grade(spark):
    rows = [(1, 1, 0), (2, 0, None), (3, None, 1), (4, 1, None), (5, 1, 0), (5, 0, 1)]
    labels_df = create_local_df(spark, rows, "doc_id long, quality int, toxic int")
    assert_same_rows(queries.label_grades(labels_df), [(1, 2), (2, 1), (3, 0), (5, 0)])


def test_separates_clean_from_poor_and_toxic_on_holdout_set(spark, sample_dir):
    data_dir = Path(sample_dir).with_name("sf0.1")
    grades_df = queries.label_grades(spark.read.parquet(f"{data_dir}/labels.parquet"))
    labeled_df = spark.read.parquet(f"{data_dir}/documents.parquet").join(
        grades_df, "doc_id"
    )
    is_holdout = F.xxhash64("text") % 4 == 0
    is_kept = (
        QualityModel.fit(labeled_df.where(~is_holdout)).rate(queries.CLEAN).tail_chance
        >= 0.5
    )
    keep_rates = dict(
        collect_rows(
            labeled_df.where(is_holdout)
            .groupBy("grade")
            .agg(F.avg(is_kept.cast("int")))
        )
    )
    assert (
        keep_rates[queries.CLEAN] > 0.97
        and max(keep_rates[queries.POOR], keep_rates[queries.TOXIC]) < 0.15
    )


def test_report_rates_every_document(spark, sample_dir):
    ratings = queries.quality_grades(spark, sample_dir).toPandas()
    assert len(ratings) == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    assert (
        ratings.expected_grade.between(0, 2).all() and 0.6 < ratings.kept.mean() < 0.95
    )
