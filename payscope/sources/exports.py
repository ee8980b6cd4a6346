"""Decode CSV and Excel exports, in parallel across files.

The input has one file per row: `file_id`, `file_name` and `file_bytes`. Python only parses each
file into string fields, because Spark's readers take paths rather than bytes and cannot reject
individual files. Null handling, casting and aggregation stay in Spark SQL.
"""

import csv
import io
import re
import zipfile
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from xml.etree.ElementTree import ParseError

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.columns import is_unexpected_value, string_array
from payscope.schema import POSTING_COLUMNS
from payscope.settings import DEFAULTS, Categories
from payscope.sources.text_values import cast_posting_columns
from payscope.sources.workbook import sheet_records

CSV, WORKBOOK = ".csv", ".xlsx"

# A carriage return without a line feed is field data. During parsing, it is masked with a
# surrogate code point, which cannot occur in valid UTF-8.
_LONE_RETURN, _MASK = r"\r(?!\n)", "\ud800"

LOADED = "loaded"
UNSUPPORTED = "unsupported"
UNREADABLE = "unreadable"
MISSING_COLUMNS = "missing_columns"

FILE_STATUS_SCHEMA = (
    "file_id bigint, file_name string, status string, missing_columns string, n_rows bigint, "
    "n_missing_salary bigint, n_unexpected bigint"
)

_DECODED_ARROW_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("file_name", pa.string()),
        ("status", pa.string()),
        ("header", pa.list_(pa.string())),
        ("fields", pa.list_(pa.string())),
    ]
)
_DECODED_DDL = "file_id bigint, file_name string, status string, header array<string>, fields array<string>"
_ROWS_PER_BATCH = 4096
_MAX_FIELD_SIZE = 2**31 - 1

# Files above this size are parsed twice instead of having their records buffered in memory.
HELD_FILE_BYTES = 8 * 2**20

# Exceptions raised when parsing corrupt text, archives or XML.
_CORRUPT_FILE_ERRORS = (
    ValueError,
    LookupError,
    EOFError,
    OSError,
    RuntimeError,
    csv.Error,
    zipfile.BadZipFile,
    zlib.error,
    ParseError,
)


def read_drop_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under `path`, one per row. An overwritten file counts as a new upload."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select(
        F.xxhash64("path", "modificationTime", "length").alias("file_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("content").alias("file_bytes"),
    )


def has_suffix(suffix: str) -> Column:
    """Return whether the lowercased file name ends with `suffix`."""
    return F.lower("file_name").endswith(suffix)


def decode_exports(files: DataFrame, with_records: bool = True) -> DataFrame:
    """Read each file once, returning its load status and its postings in one DataFrame.

    Every file produces one row with its `status`, `file_name` and `header`. Every record of a
    loaded file produces a row with a null status and the typed posting columns.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for file in zip(*batch.columns, strict=True)
            for row in _decode_file(*(value.as_py() for value in file), with_records)
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=_DECODED_ARROW_SCHEMA
            )

    decoded = files.select("file_id", "file_name", "file_bytes").mapInArrow(
        decode_batches, _DECODED_DDL
    )
    file_columns = ["file_id", "file_name", "status", "header"]
    field_exprs = [
        f"fields[{index}] AS {name}" for index, name in enumerate(POSTING_COLUMNS)
    ]
    return decoded.selectExpr(*file_columns, *field_exprs).select(
        *file_columns, *cast_posting_columns()
    )


def loaded_postings(decoded: DataFrame) -> DataFrame:
    """Return the postings from all loaded files, each with its `file_id`."""
    return decoded.filter(F.col("status").isNull()).select("file_id", *POSTING_COLUMNS)


def summarize_file_statuses(
    decoded: DataFrame, expected: Categories = DEFAULTS.categories
) -> DataFrame:
    """Return one row per file with its status, missing columns and data quality counts."""
    is_posting = F.col("status").isNull()
    has_unexpected_category = is_unexpected_value(
        "country", expected.countries
    ) | is_unexpected_value("job_level", expected.levels)
    missing_columns = F.array_join(
        F.array_except(string_array(POSTING_COLUMNS), "header"), ","
    )
    return decoded.groupBy("file_id").agg(
        F.max("file_name").alias("file_name"),
        F.max("status").alias("status"),
        F.max(F.when(F.col("status") == MISSING_COLUMNS, missing_columns)).alias(
            "missing_columns"
        ),
        F.count_if(is_posting).alias("n_rows"),
        F.count_if(is_posting & F.col("salary_avg").isNull()).alias("n_missing_salary"),
        F.count_if(has_unexpected_category).alias("n_unexpected"),
    )


def check_headers(files: DataFrame) -> DataFrame:
    """Report the presence and position of each required column in each readable file's header."""
    headers = decode_exports(files, with_records=False).filter(
        F.col("header").isNotNull()
    )
    required = headers.select(
        "file_id",
        "header",
        F.posexplode(string_array(POSTING_COLUMNS)).alias("index", "column_name"),
    )
    position = F.array_position("header", F.col("column_name")).cast("int")
    return required.select(
        "file_id",
        "column_name",
        (F.col("index") + 1).alias("declared_position"),
        (position > 0).alias("present"),
        F.nullifzero(position).alias("header_position"),
    )


def _decode_file(
    file_id: int, name: str, content: bytes | None, with_records: bool
) -> Iterator[tuple]:
    """Parse the whole file before yielding any rows, so a corrupt file is never partly loaded."""
    if not name.lower().endswith((CSV, WORKBOOK)):
        yield file_id, name, UNSUPPORTED, None, None
        return
    split = _csv_records if name.lower().endswith(CSV) else sheet_records
    try:
        records = _checked_records(split, content or b"")
        header = next(records)
    except (*_CORRUPT_FILE_ERRORS, StopIteration):
        yield file_id, name, UNREADABLE, None, None
        return
    has_required_columns = set(POSTING_COLUMNS).issubset(header)
    yield file_id, name, (
        LOADED if has_required_columns else MISSING_COLUMNS
    ), header, None
    if has_required_columns and with_records:
        column_indices = [header.index(column) for column in POSTING_COLUMNS]
        for record in records:
            record.extend([None] * (len(header) - len(record)))
            yield file_id, None, None, None, [record[index] for index in column_indices]


def _checked_records(
    split: Callable[[bytes], Iterator[list]], content: bytes
) -> Iterator[list]:
    if len(content) <= HELD_FILE_BYTES:
        return iter(list(split(content)))
    deque(split(content), maxlen=0)
    return split(content)


def _csv_records(content: bytes) -> Iterator[list[str]]:
    """Parse CSV, ending records only at LF or CRLF. The caller ignores fields beyond the header."""
    csv.field_size_limit(_MAX_FIELD_SIZE)
    lines = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline="\n")
    if not re.search(_LONE_RETURN.encode(), content):
        return filter(None, csv.reader(lines, strict=True))
    masked = csv.reader(
        (re.sub(_LONE_RETURN, _MASK, line) for line in lines), strict=True
    )
    return (
        [field.replace(_MASK, "\r") for field in record] for record in masked if record
    )
