"""Test physical plan properties that affect performance on large tables."""

import re

import pyarrow as pa
import pytest

from payscope.cli import discover_jobs
from payscope.operators import text


def _get_job_plan(spark, data_dir, job):
    """Return the untruncated physical plan of a job's final step."""
    execution = discover_jobs()[job](spark, data_dir)._jdf.queryExecution()
    return spark._jvm.PythonSQLUtils.explainString(execution, "formatted")


@pytest.mark.parametrize(
    "job", ["parse_skills", "skill_flags", "experience_tier", "one_hot"]
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, sample_dir, job):
    assert not re.search("Exchange|Python|Arrow", _get_job_plan(spark, sample_dir, job))


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("unexpected_categories", {"country", "job_level"}),
        ("skill_flags", {"job_id", "skills"}),
    ],
)
def test_scan_prunes_unused_columns(spark, sample_dir, job, columns):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", _get_job_plan(spark, sample_dir, job)
    )
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


@pytest.mark.parametrize("job", ["design_matrix", "residuals"])
def test_deduplication_pushes_down_filter_and_avoids_shuffling_text(
    spark, sample_dir, job
):
    plan = _get_job_plan(spark, sample_dir, job)
    assert "EqualNullSafe(has_salary,true)" in plan
    exchanges = re.findall(r"\) Exchange\nInput .*", plan)
    assert exchanges and not any(
        re.search(r"description#|\bskills#", line) for line in exchanges
    )


@pytest.mark.parametrize("job", ["design_matrix", "skill_flags"])
def test_skills_are_parsed_once_for_all_keywords(spark, sample_dir, job):
    (projection,) = re.findall(
        r"Output .*RLIKE.*", _get_job_plan(spark, sample_dir, job)
    )
    assert projection.count("RLIKE") == 1 and "lambda" not in projection


@pytest.mark.parametrize("job", ["largest_misses_by_company", "skill_demand"])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, job):
    assert re.search(
        r"row_number\(\), \d+, Partial", _get_job_plan(spark, sample_dir, job)
    )


def test_term_rows_are_not_sorted(spark, awkward_dir):
    plan = _get_job_plan(spark, awkward_dir, "description_tfidf")
    assert not re.search(r"\) (Sort|Window|Exchange)", plan)


def test_weights_have_unit_l2_norm_across_batches():
    table = pa.table(
        {"high": [1] * 6, "low": [1, 1, 1, 1, 2, 2], "weight": [2.0] * 4 + [3.0, 4.0]}
    )
    for batch_size in range(1, 7):
        normalized = pa.Table.from_batches(
            text._l2_normalize_batches(iter(table.to_batches(batch_size)))
        )
        assert normalized.to_pydict() == {"weight": [0.5] * 4 + [0.6, 0.8]}
