"""Run any job from a shell or a scheduler: `python -m payscope JOB DATA [options]`."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from payscope import plans, streaming
from payscope.runtime import build_session
from payscope.settings import load_settings

_MAX_DISPLAY_ROWS = 50

# Maps each optional job parameter to its CLI flag, type converter and help text.
_JOB_CLI_OPTIONS = {
    "out_dir": ("--out", str, "folder for the tables and reports that the job writes"),
    "model_dir": ("--model", str, "folder of the saved model"),
    "settings": (
        "--settings",
        load_settings,
        "TOML file that overrides the default settings",
    ),
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions that take `spark` and `data_dir` and return a DataFrame."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and _is_job(name, function):
                    jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("payscope").setLevel(logging.INFO)

    options = {
        name: value for name in _JOB_CLI_OPTIONS if (value := getattr(args, name, None))
    }
    result = jobs[args.job](build_session(args.master), args.data, **options)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(_MAX_DISPLAY_ROWS)


def _is_job(name: str, function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_job_params
        and signature.return_annotation is DataFrame
        and not name.startswith("_")
    )


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="payscope", description="Salary benchmarking on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data", help="folder that holds the input tables")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit gives one"
        )
        subparser.add_argument(
            "--result", help="write the returned rows to this new Parquet table"
        )
        for option, (flag, converter, help_text) in _JOB_CLI_OPTIONS.items():
            if option in inspect.signature(job).parameters:
                subparser.add_argument(
                    flag, dest=option, type=converter, help=help_text
                )
    return parser
