"""Tests that streaming output is independent of batching, arrival order and restarts."""

import math
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from payscope.definitions import get_job_sql
from payscope.settings import DEFAULTS, Feed
from payscope.sources.keyed_table import KeyedTable
from payscope.streaming import monitors, pricing, tables
from payscope.streaming.feed import (
    PARTITIONS_SETTING,
    STATE_STORE_SETTING,
    state_settings,
)
from tests import brute_force
from tests.building import append_rows, write_data_folder, make_delivery, posting
from tests.comparing import assert_matches_sql, assert_same_rows

ONE_FILE_PER_BATCH = replace(DEFAULTS, feed=Feed(files_per_batch=1))


@pytest.fixture
def run_in_parts(spark, awkward, tmp_path):
    """Run a job on two feed files, one per micro-batch, then append the rest and restart it."""

    def run(job):
        feed = awkward["posting_feed"]
        data_dir = tmp_path / "data"
        write_data_folder(data_dir, postings=awkward["postings"])
        for rows, n_files in [(feed[100:], 2), (feed[:100], 1)]:
            append_rows(data_dir, "posting_feed", rows, n_files)
            result = job(
                spark, str(data_dir), f"{tmp_path}/out", settings=ONE_FILE_PER_BATCH
            )
        return result

    return run


def _fail_once(monkeypatch, owner, attr_name):
    """Patch a callable to run and then raise once, failing the stream before the batch commits."""
    original = getattr(owner, attr_name)

    def call_then_fail(*args):
        monkeypatch.setattr(owner, attr_name, original)
        original(*args)
        raise InterruptedError("stopped for the test")

    monkeypatch.setattr(owner, attr_name, call_then_fail)


@pytest.mark.parametrize(
    "job", [tables.stream_latest_postings, monitors.stream_validation_monitor]
)
def test_upserted_tables_are_independent_of_batching(run_in_parts, awkward_dir, job):
    assert_matches_sql(run_in_parts(job), get_job_sql(job.__name__), awkward_dir)


def test_deduplicates_across_batches(
    spark, run_in_parts, awkward, awkward_dir, tmp_path
):
    features_df = run_in_parts(tables.stream_labelled_features)
    assert_matches_sql(
        features_df, get_job_sql("stream_labelled_features"), awkward_dir
    )
    expected_rejected = [
        (row["delivery_id"], "unusable_salary" if row["has_salary"] else "unlabelled")
        for row in awkward["posting_feed"]
        if not brute_force.can_be_modelled(row)
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/out/set_aside")
    assert_same_rows(rejected_df.select("delivery_id", "reason"), expected_rejected)


def test_each_delivery_is_scored_exactly_once(run_in_parts, awkward, matrix):
    feed = awkward["posting_feed"]
    expected = [
        (
            row["delivery_id"],
            row["job_id"],
            matrix.is_unknown(row),
            pred_log,
            math.expm1(pred_log),
        )
        for row, pred_log in zip(feed, matrix.fit()(matrix.encode(feed)).tolist())
    ]
    assert_same_rows(run_in_parts(pricing.stream_price_postings), expected)


def test_late_deliveries_update_bias_for_past_weeks(run_in_parts, awkward, matrix):
    scrapes = brute_force.distinct(awkward["posting_feed"], "scraped_at")
    scrapes = list(filter(brute_force.can_be_modelled, scrapes))
    weekly_residuals = defaultdict(list)
    for row, predicted in zip(scrapes, np.expm1(matrix.fit()(matrix.encode(scrapes)))):
        week_start = row["scraped_at"].date() - timedelta(row["scraped_at"].weekday())
        weekly_residuals[week_start, brute_force.category_label(row["country"])].append(
            predicted - row["salary_avg"]
        )
    expected = [
        (*key, len(residuals), float(np.mean(residuals)), mae, mae > 18_500)
        for key, residuals in weekly_residuals.items()
        for mae in [float(np.abs(residuals).mean())]
    ]
    assert_same_rows(run_in_parts(monitors.stream_bias_monitor), expected)


def test_incremental_refresh_matches_full_refit(run_in_parts, awkward, matrix):
    existing_job_ids = {row["job_id"] for row in awkward["postings"]}
    new_rows = brute_force.distinct(
        filter(brute_force.can_be_modelled, awkward["posting_feed"])
    )
    new_rows = [row for row in new_rows if row["job_id"] not in existing_job_ids]
    x = np.vstack([matrix.x[matrix.train], matrix.encode(new_rows)])
    y = np.r_[matrix.y[matrix.train], np.log1p([row["salary_avg"] for row in new_rows])]
    model = brute_force.ridge(x, y, 0.01)
    named_coefs = zip(
        ["intercept", *matrix.names], [model.intercept, *model.coefficients.tolist()]
    )
    expected = [(position, *pair, len(y)) for position, pair in enumerate(named_coefs)]
    assert_same_rows(run_in_parts(pricing.stream_ridge_refresh), expected)


def test_refresh_reads_postings_only_on_first_run(spark, tmp_path):
    postings = [posting(n) for n in range(5)]
    data_dir = write_data_folder(
        tmp_path, postings=postings, posting_feed=[make_delivery(0, posting(10))]
    )
    assert (
        pricing.stream_ridge_refresh(spark, data_dir, f"{tmp_path}/out").first().n_train
        == 5
    )
    # Deliberately corrupt the postings files so that any further read fails.
    for file in tmp_path.glob("postings.parquet/*.parquet"):
        file.write_bytes(b"unreadable")
    for delivery_id, job_id in enumerate([11, 3, 12], 1):
        append_rows(
            data_dir, "posting_feed", [make_delivery(delivery_id, posting(job_id))]
        )
    settings = replace(DEFAULTS, feed=Feed(files_per_batch=1))
    result = pricing.stream_ridge_refresh(
        spark, data_dir, f"{tmp_path}/out", settings=settings
    )
    assert result.first().n_train == 7


@pytest.mark.parametrize(
    ("job", "owner", "step", "column", "expected"),
    [
        (tables.stream_latest_postings, KeyedTable, "upsert", "n_deliveries", [3]),
        (monitors.stream_bias_monitor, KeyedTable, "upsert", "n", [2]),
        (
            pricing.stream_price_postings,
            pricing,
            "commit_table",
            "delivery_id",
            [0, 1, 2],
        ),
    ],
)
def test_batch_replay_is_idempotent(
    spark, tmp_path, monkeypatch, job, owner, step, column, expected
):
    feed = [
        make_delivery(delivery_id, posting(9), day)
        for delivery_id, day in enumerate([0, 0, 1])
    ]
    data_dir = write_data_folder(
        tmp_path, postings=[posting(1), posting(2)], posting_feed=feed
    )
    _fail_once(monkeypatch, owner, step)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job(spark, data_dir, f"{tmp_path}/out")
    result = job(spark, data_dir, f"{tmp_path}/out")
    assert sorted(row[column] for row in result.collect()) == expected


def test_deduplicates_within_batches_before_shuffle():
    keys = [{"high": n % 3, "low": n % 2} for n in range(600)]
    (deduplicated,) = tables._thin_out(
        [pa.record_batch({"row_key": keys, "arrival": range(600)})]
    )
    assert sorted(deduplicated["arrival"].to_pylist()) == list(range(6))


def test_state_settings_apply_only_to_unset_session_configs(spark):
    session = spark.newSession()
    session.conf.set(PARTITIONS_SETTING, 3)
    with state_settings(session):
        assert session.conf.get(PARTITIONS_SETTING) == "3"
        assert "RocksDB" in session.conf.get(STATE_STORE_SETTING)
    session.conf.unset(PARTITIONS_SETTING)
    with state_settings(session, on_disk=False):
        assert (
            int(session.conf.get(PARTITIONS_SETTING))
            == spark.sparkContext.defaultParallelism
        )
        assert "RocksDB" not in session.conf.get(STATE_STORE_SETTING)
    assert session.conf.get(PARTITIONS_SETTING, None) is None


def test_feed_missing_required_columns_fails_at_startup(spark, tmp_path):
    delivery = make_delivery(1, posting(1))
    del delivery["country"], delivery["scraped_at"]
    pq.write_table(pa.Table.from_pylist([delivery]), tmp_path / "posting_feed.parquet")
    with pytest.raises(ValueError, match="scraped_at, country"):
        monitors.stream_validation_monitor(spark, str(tmp_path))
