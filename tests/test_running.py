"""Test settings, the CLI and the jobs' cluster requirements."""

import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from payscope import cli, runtime
from payscope.settings import DEFAULTS, load_settings
from payscope.sources.workbook import sheet_records
from tests.building import write_data_folder, posting
from tests.comparing import assert_same_rows
from tests.exporting import make_workbook_export


def _write_settings_file(directory, text):
    path = directory / "settings.toml"
    path.write_text(text)
    return str(path)


def test_settings_file_overrides_only_specified_keys(tmp_path):
    text = "[split]\nstratify = false\n[forest_grid]\nmax_depth = [4, false]"
    settings = load_settings(_write_settings_file(tmp_path, text))
    assert (settings.split.stratify, settings.split.seed) == (None, 42)
    assert [forest.depth for forest in settings.forest_grid.candidates(1)] == [
        4,
        4,
        30,
        30,
    ]
    assert settings.ridge == DEFAULTS.ridge


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("[splits]", "Unknown Settings keys: splits"),
        ("[split]\nsize = 0.5", "Unknown Split keys: size"),
        ("[split]\ntest_size = 20", "test_size"),
        ("[split]\nfolds = 1", "two folds"),
        ("[ranges]\ncoverage = 80", "coverage"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(tmp_path, text, complaint):
    with pytest.raises(ValueError, match=complaint):
        load_settings(_write_settings_file(tmp_path, text))


def test_cli_runs_job_with_settings_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    data_dir = write_data_folder(
        tmp_path, postings=[posting(1), posting(2, country="Ireland")]
    )
    settings_path = _write_settings_file(
        tmp_path, '[categories]\ncountries = ["Ireland"]'
    )
    result_path = f"{tmp_path}/result"
    cli.main(
        [
            "unexpected_categories",
            data_dir,
            "--settings",
            settings_path,
            "--result",
            result_path,
        ]
    )
    assert_same_rows(spark.read.parquet(result_path), [("country", "USA", 1)])


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.shared_folder(session)


def test_intermediate_results_are_staged_in_shared_dir(spark):
    shared_dir = runtime.shared_folder(spark).removeprefix("file:")
    assert all(
        shared_dir in path for path in runtime.stage(spark.range(3)).inputFiles()
    )
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_pickled_task_runs_without_package_installed(tmp_path):
    task = cloudpickle.dumps((sheet_records, make_workbook_export([posting(1)])))
    script = (
        "import pickle, sys; sys.modules['payscope'] = None;"
        "read, content = pickle.load(sys.stdin.buffer); print(len(list(read(content))))"
    )
    command = [sys.executable, "-c", script]
    result = subprocess.run(
        command, input=task, cwd=tmp_path, capture_output=True, check=True
    )
    assert result.stdout.strip() == b"2"
