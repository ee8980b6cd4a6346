"""Force the plans for large and skewed tables on small inputs and check results are unchanged."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from payscope.cli import discover_jobs
from payscope.definitions import get_job_sql
from payscope.operators import evaluation, joins, propagation, ranking, text
from payscope.runtime import create_local_df
from tests.building import write_data_folder, posting, make_postings_df, prediction
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture
def as_if_large(monkeypatch):
    """Disable broadcast joins and single-task sorts, and lower the hot-key threshold to 20 rows."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(ranking, "SINGLE_SORT_BYTES", 0)
    monkeypatch.setattr(propagation, "LINKS_PER_SHARD", 4)
    monkeypatch.setattr(text, "COMMON_TERMS", 30)


@pytest.mark.parametrize(
    "job",
    [
        "company_pay_index",
        "description_tfidf",
        "market_position",
        "market_scale_check",
        "merge_feed_into_postings",
        "propagate_salary_labels",
        "residuals",
        "split_stratified",
    ],
)
def test_large_table_plan_matches_reference_sql(spark, awkward_dir, as_if_large, job):
    assert_matches_sql(
        discover_jobs()[job](spark, awkward_dir), get_job_sql(job), awkward_dir
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_is_null_safe(spark, as_if_large, how):
    keys = [None] * 40 + ["hot"] * 40 + ["absent"] * 40 + ["cold", "alone"]
    values = {None: 1, "hot": 2, "cold": 3, "unused": 4}
    df = create_local_df(spark, [(key,) for key in keys], "key string")
    lookup_df = create_local_df(spark, values.items(), "key string, value int")
    expected = {
        "inner": [(key, values[key]) for key in keys if key in values],
        "left": [(key, values.get(key)) for key in keys],
        "semi": [(key,) for key in keys if key in values],
        "anti": [(key,) for key in keys if key not in values],
    }
    assert_same_rows(joins.join_lookup(df, lookup_df, ["key"], how), expected[how])


def test_large_lookup_is_salted_instead_of_broadcast(spark, as_if_large):
    df = spark.range(0, 3_000, numPartitions=8).select(F.lit(1).alias("key"))
    lookup_df = create_local_df(spark, [(1, "hot")], "key int, name string")
    plan = (
        joins.join_lookup(df, lookup_df, ["key"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "SortMergeJoin" in plan and "_salt" in plan


def test_duplicate_predictions_do_not_trigger_salting(spark, as_if_large, monkeypatch):
    salt_args = []
    monkeypatch.setattr(
        evaluation, "join_salted", lambda *args: salt_args.extend(args[4:])
    )
    versions = make_postings_df(
        spark, [posting(1, salary_avg=1_000.0 + n) for n in range(50)]
    )
    duplicates = spark.createDataFrame([prediction(1, "model", 1_000.0)] * 50)
    evaluation.join_predictions(versions, duplicates)
    assert list(map(len, salt_args)) == [1, 0]


def test_join_returns_all_pairs_for_key_skewed_on_both_sides(spark, as_if_large):
    salaries = [1_000.0 + n for n in range(25)]
    postings = make_postings_df(
        spark, [posting(1, salary_avg=salary) for salary in salaries]
    )
    predictions = spark.createDataFrame(
        [prediction(1, "model", salary) for salary in salaries]
    )
    pairs = evaluation.join_predictions(postings, predictions).select(
        "salary_avg", "pred_log"
    )
    assert_same_rows(
        pairs, [(a, float(np.log1p(b))) for a in salaries for b in salaries]
    )


def test_counts_all_terms_in_long_description(spark):
    words = [f"w{number % 1_000}" for number in range(200_000)] + ["last"]
    documents = create_local_df(
        spark, [(" ".join(words),), (None,), ("a ?",)], "description string"
    )
    assert dict(collect_rows(text.term_counts(documents))) == Counter(words)


def test_few_rows_with_long_text_avoid_single_task_sort(spark):
    long_text = F.rpad(
        F.format_string("%03d", "id"), ranking.SINGLE_SORT_BYTES // 50, "x"
    )
    counts = spark.range(100).withColumns(
        {"job": F.lit(1), "text": long_text, "n": F.lit(1)}
    )
    ranked = ranking.running_counts(counts, ["job"], ["text"]).select(
        "id", "before", "total"
    )
    assert "_slice" in ranked._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(ranked, [(number, number, 100) for number in range(100)])


@pytest.mark.parametrize("job_id", [7, None])
def test_versions_of_same_job_id_are_split_across_folds(spark, tmp_path, job_id):
    versions = [
        posting(job_id, description=f"v{n % 7}", salary_avg=1e5 + n) for n in range(40)
    ]
    data_dir = write_data_folder(tmp_path, postings=versions * 2)
    train_rows = sorted(
        versions, key=lambda row: (row["description"], row["salary_avg"])
    )[8:]
    folds = np.repeat(range(5), [7, 7, 6, 6, 6]).tolist()
    expected = [
        (job_id, "Mid", row["salary_avg"], fold) for row, fold in zip(train_rows, folds)
    ]
    assert_same_rows(discover_jobs()["kfold_assign"](spark, data_dir), expected)
