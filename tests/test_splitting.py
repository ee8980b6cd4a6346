"""Tests that splits and folds are exact and deterministic, even when a job spans a boundary."""

from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from payscope.operators.splitting import allocate_test_counts
from payscope.plans import splits
from payscope.settings import DEFAULTS, Split
from tests import brute_force
from tests.building import write_data_folder, posting
from tests.comparing import assert_same_rows, collect_rows


@given(
    st.dictionaries(st.text(max_size=2), st.integers(1, 10**12), min_size=1),
    st.fractions(Fraction(1, 100), Fraction(99, 100), max_denominator=100),
)
def test_allocations_sum_to_test_size_and_are_proportional_within_one_row(
    sizes, test_fraction
):
    test_counts = allocate_test_counts(sizes, test_fraction)
    total = sum(sizes.values())
    n_test = sum(test_counts.values())
    assert n_test - 1 < test_fraction * total <= n_test
    assert all(
        abs(test_counts[name] - Fraction(n * n_test, total)) < 1
        for name, n in sizes.items()
    )


def test_allocation_breaks_ties_by_stratum_name():
    assert allocate_test_counts({"c": 2, "a": 2, "b": 2}, Fraction(1, 5)) == {
        "a": 1,
        "b": 1,
        "c": 0,
    }


def test_kfold_orders_versions_of_the_same_job_by_content(spark, tmp_path):
    titles = [None, "", "Z", "a", "é", "😀", "ｚ"]
    postings = [
        posting(
            7,
            job_title=titles[n % 7],
            job_level=[None, "Mid"][n % 2],
            salary_avg=1_000.0 - n,
        )
        for n in range(103)
    ]
    matrix = brute_force.build_matrix(postings)
    expected = [
        (7, matrix.rows[index]["job_level"], matrix.rows[index]["salary_avg"], fold)
        for fold, (_, val_indices) in enumerate(matrix.folds())
        for index in val_indices
    ]
    data_dir = write_data_folder(tmp_path, files=5, postings=postings * 2)
    assert_same_rows(splits.kfold_assign(spark, data_dir), expected)


def test_kfold_fills_first_folds_when_there_are_fewer_rows_than_folds(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, postings=[posting(n) for n in range(4)])
    assert sorted(
        row.fold for row in splits.kfold_assign(spark, data_dir).collect()
    ) == [0, 1, 2]


def _held_out_salaries(spark, data_dir, **overrides):
    """Return the salaries in the test set of a random split."""
    settings = replace(DEFAULTS, split=Split(**overrides))
    rows = collect_rows(splits.split_random(spark, data_dir, settings=settings))
    return {int(salary) for *_, salary, split in rows if split == "test"}


def test_random_split_is_uniform_with_skewed_job_ids(spark, tmp_path):
    postings = [posting(max(n, 3_000), salary_avg=float(n)) for n in range(9_000)]
    data_dir = write_data_folder(tmp_path, files=3, postings=postings)
    baseline = _held_out_salaries(spark, data_dir)
    reseeded = _held_out_salaries(spark, data_dir, seed=1, test_size=0.35)
    assert (len(baseline), len(reseeded)) == (1_800, 3_150)
    bucket_counts = Counter(salary // 1_500 for salary in baseline)
    assert list(bucket_counts.values()) == pytest.approx([300] * 6, rel=0.15)
    assert len(baseline & reseeded) == pytest.approx(0.35 * 1_800, rel=0.15)


def test_random_split_is_independent_of_row_order(
    spark, awkward, awkward_dir, matrix, tmp_path
):
    result = collect_rows(splits.split_random(spark, awkward_dir))
    expected = [
        (row["job_id"], row["job_level"], row["salary_avg"]) for row in matrix.rows
    ]
    assert_same_rows([row[:3] for row in result], expected)
    assert sum(row[3] == "test" for row in result) == matrix.test.sum()
    reordered_dir = write_data_folder(tmp_path, postings=awkward["postings"][::-1] * 2)
    assert_same_rows(splits.split_random(spark, reordered_dir), result)
