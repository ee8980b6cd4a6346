"""Read and write tables and small JSON documents on any Hadoop-compatible file system."""

import json
import math
import uuid
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from payscope.runtime import resolve_hadoop_path, run_concurrently

_COMMIT_MARKER = "_SUCCESS"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back.

    Overwrites an existing table at `path`, but never the DataFrame's own input or unrelated files.
    """
    spark = df.sparkSession
    if exists(spark, path):
        _check_replaceable(df, path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession, folder: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, each to `<folder>/<name>`."""

    def build_and_write(name: str) -> DataFrame:
        return write_table(builders[name](), f"{folder}/{name}")

    written = run_concurrently(
        spark, *(partial(build_and_write, name) for name in builders)
    )
    return dict(zip(builders, written, strict=True))


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def is_table(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains Spark part files or partition directories."""
    return _count_glob_matches(spark, folder + "/{part-*,*=*}") > 0


def commit_table(df: DataFrame, folder: str) -> DataFrame:
    """Call `write_table`, then add a `_SUCCESS` marker if the output committer has not."""
    written_df = write_table(df, folder)
    mark_complete(df.sparkSession, folder)
    return written_df


def mark_complete(spark: SparkSession, folder: str) -> None:
    file_system, marker = resolve_hadoop_path(spark, f"{folder}/{_COMMIT_MARKER}")
    if not file_system.exists(marker):
        file_system.create(marker).close()


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_committed(
    spark: SparkSession, parent: str, schema: StructType | str
) -> DataFrame:
    """Read all committed folders in `parent`, returning an empty DataFrame if there are none."""
    folders = [f"{parent}/{name}" for name in committed_folders(spark, parent)]
    return spark.read.schema(schema).parquet(*folders)


def committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """List the names of the committed folders in `parent`, excluding incomplete writes."""
    file_system, pattern = resolve_hadoop_path(spark, f"{parent}/*/{_COMMIT_MARKER}")
    markers = file_system.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Write a JSON file atomically, creating parent folders as needed."""
    text = json.dumps(
        _to_json_safe(document), indent=2, ensure_ascii=False, allow_nan=False
    )
    file_system, target_path = resolve_hadoop_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode() + b"\n")
    finally:
        stream.close()
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(temp_path, target_path, rename_options)


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a document written by `write_json`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _check_replaceable(df: DataFrame, path: str) -> None:
    """Raise if `path` is unsafe to overwrite. Spark irreversibly clears it before reading input."""
    spark = df.sparkSession
    n_unrelated = _count_glob_matches(spark, f"{path}/*") - _count_glob_matches(
        spark, path + "/{part-*,_*}"
    )
    if n_unrelated or not is_folder(spark, path):
        raise FileExistsError(
            f"{path} holds something other than a table, so it is kept"
        )
    existing_df = spark.read.schema(df.schema).parquet(path)
    if not set(existing_df.inputFiles()).isdisjoint(df.inputFiles()):
        raise FileExistsError(
            f"{path} is an input of this job: choose another output folder"
        )


def _count_glob_matches(spark: SparkSession, pattern: str) -> int:
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or [])


def _to_json_safe(value: Any) -> Any:
    """Recursively convert non-finite floats to the strings that Spark's JSON reader expects."""
    if isinstance(value, dict):
        return {key: _to_json_safe(item) for key, item in value.items()}
    if isinstance(value, list | tuple):
        return [_to_json_safe(item) for item in value]
    if isinstance(value, float) and not math.isfinite(value):
        return json.dumps(value)
    return value
