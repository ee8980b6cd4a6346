"""Test ingestion of CSV and workbook exports. The corrupt files are synthetic."""

import codecs
import json
import logging
from dataclasses import replace

import pytest

from payscope.plans import ingest
from payscope.schema import POSTING_COLUMNS, POSTING_SCHEMA
from payscope.settings import DEFAULTS, Csv
from payscope.sources import exports
from payscope.sources.tables import read_postings
from payscope.sources.text_values import NULL_TOKENS, cast_text_column
from payscope.sources.workbook import sheet_records
from tests import brute_force
from tests.building import append_rows, write_data_folder, posting
from tests.comparing import assert_same_rows, collect_rows
from tests.exporting import make_csv_export, uploads, workbook, make_workbook_export

ADVERTS = [
    posting(
        2**53 + 1,
        description='Line one,\nline "two" \\ <b>&</b> 数据',
        company=" Acme ",
    ),
    posting(2, country="Ireland", salary_avg=None, has_salary=False, location=None),
    posting(3, job_level="senior", is_remote=None, experience_required=2.5),
]
SHUFFLED_COLUMNS = ["notes", *reversed(POSTING_COLUMNS)]
INCOMPLETE_COLUMNS = ["Company", *POSTING_COLUMNS[3:], "job_title"]

FILES = uploads(
    ("plain.csv", make_csv_export(ADVERTS)),
    (
        "Été 2026.v2.CSV",
        codecs.BOM_UTF8
        + make_csv_export(ADVERTS, SHUFFLED_COLUMNS, "\r\n")
        + b"\r\n\r\n",
    ),
    ("jobs.XLSX", make_workbook_export([*ADVERTS, {}], SHUFFLED_COLUMNS)),
    ("header.csv", make_csv_export([])),
    ("drifted.csv", make_csv_export(ADVERTS, INCOMPLETE_COLUMNS)),
    ("drifted.xlsx", make_workbook_export(ADVERTS, INCOMPLETE_COLUMNS)),
    ("jobs.json", b"{}"),
    ("nothing.csv", b""),
    ("null.xlsx", None),
    ("cut.xlsx", make_workbook_export(ADVERTS)[:-40]),
    ("unclosed.csv", make_csv_export(ADVERTS) + b'4,"never closed'),
    ("latin.csv", make_csv_export(ADVERTS) + "5,Été".encode("latin-1")),
    ("stray.csv", make_csv_export(ADVERTS) + b'4,"closed" too soon'),
)
EXPECTED_FILE_STATUSES = [
    *((number, "loaded", None, 3, 1, 2) for number in (1, 2, 3)),
    (4, "loaded", None, 0, 0, 0),
    *((number, "missing_columns", "job_id,company", 0, 0, 0) for number in (5, 6)),
    (7, "unsupported", None, 0, 0, 0),
    *((number, "unreadable", None, 0, 0, 0) for number in range(8, 14)),
]


def _expected_rows(*file_ids):
    return [(file_id, *row.values()) for file_id in file_ids for row in ADVERTS]


@pytest.fixture(scope="module")
def uploads_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("uploads"), posting_files=FILES)


def test_csv_exports_round_trip(spark, uploads_dir, tmp_path):
    assert_same_rows(
        ingest.scan_csv(spark, uploads_dir, str(tmp_path)), _expected_rows(1, 2)
    )
    skipped = spark.read.parquet(f"{tmp_path}/files").filter("status != 'loaded'")
    assert sorted(row.file_id for row in skipped.collect()) == [5, 8, 11, 12, 13]


def test_workbook_exports_round_trip(spark, uploads_dir):
    assert_same_rows(ingest.scan_workbooks(spark, uploads_dir), _expected_rows(3))


def test_headers_are_validated_by_exact_name(spark, uploads_dir):
    headers = [
        POSTING_COLUMNS,
        SHUFFLED_COLUMNS,
        SHUFFLED_COLUMNS,
        POSTING_COLUMNS,
        INCOMPLETE_COLUMNS,
        INCOMPLETE_COLUMNS,
    ]
    expected = [
        (
            file_id,
            name,
            position,
            name in header,
            header.index(name) + 1 if name in header else None,
        )
        for file_id, header in enumerate(headers, 1)
        for position, name in enumerate(POSTING_COLUMNS, 1)
    ]
    assert_same_rows(ingest.required_columns(spark, uploads_dir), expected)


def test_streaming_large_files_gives_same_statuses(spark, uploads_dir, monkeypatch):
    monkeypatch.setattr(exports, "HELD_FILE_BYTES", 0)
    decoded = exports.decode_exports(
        spark.read.parquet(f"{uploads_dir}/posting_files.parquet")
    )
    assert_same_rows(
        exports.summarize_file_statuses(decoded).drop("file_name"),
        EXPECTED_FILE_STATUSES,
    )


def test_ingestion_is_idempotent_across_reruns_and_interruptions(
    spark, tmp_path, monkeypatch, caplog
):
    data_dir = write_data_folder(tmp_path / "data", posting_files=FILES[2:])
    out_dir = f"{tmp_path}/out"
    with caplog.at_level(logging.WARNING):
        ingest.ingest_posting_files(spark, data_dir, out_dir)
    assert "'Ireland'" in caplog.text and "Skipped 9 files" in caplog.text

    def interrupt_commit(*_):
        raise InterruptedError

    append_rows(data_dir, "posting_files", FILES[:2])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest, "commit_table", interrupt_commit)
        ingest.ingest_posting_files(spark, data_dir, out_dir)
    for _ in range(2):
        statuses = ingest.ingest_posting_files(spark, data_dir, out_dir)
        assert_same_rows(statuses.drop("file_name"), EXPECTED_FILE_STATUSES)
        assert_same_rows(
            spark.read.parquet(f"{out_dir}/postings").drop("load"),
            _expected_rows(1, 2, 3),
        )


def test_ingests_directory_of_raw_exports(spark, tmp_path):
    for upload in FILES[:7]:
        (tmp_path / upload["file_name"]).write_bytes(upload["file_bytes"])
    statuses = ingest.ingest_posting_files(spark, str(tmp_path)).select(
        "file_name", "status"
    )
    expected = [
        (file["file_name"], status[1])
        for file, status in zip(FILES[:7], EXPECTED_FILE_STATUSES)
    ]
    assert_same_rows(statuses, expected)


def test_feature_matrix_is_independent_of_row_distribution_across_files(
    spark, awkward, tmp_path
):
    postings = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in awkward["postings"]
    ]
    files = uploads(
        ("a.csv", make_csv_export([*postings[:700], posting(None)])),
        ("b.xlsx", make_workbook_export(postings[500:], SHUFFLED_COLUMNS)),
        ("again.csv", make_csv_export(postings[:700])),
        (
            "drifted.csv",
            make_csv_export([posting(1, country="Atlantis")], INCOMPLETE_COLUMNS),
        ),
    )
    data_dir = write_data_folder(tmp_path, posting_files=files)
    matrix = brute_force.build_matrix(postings)
    result = ingest.files_to_feature_matrix(spark, data_dir, f"{tmp_path}/out")
    assert_same_rows(
        result,
        [(job_id, split, x, y) for job_id, split, y, x in matrix.listing(matrix.x)],
    )
    assert (
        json.loads((tmp_path / "out/features.json").read_text())["names"]
        == matrix.names
    )
    assert spark.read.parquet(f"{tmp_path}/out/test").count() == matrix.test.sum()


def test_pads_short_records_and_uses_first_duplicate_column(spark, tmp_path):
    content = make_csv_export([], [*POSTING_COLUMNS, "job_title"]) + b"7,Analyst\n"
    data_dir = write_data_folder(
        tmp_path, posting_files=uploads(("short.csv", content))
    )
    assert collect_rows(ingest.scan_csv(spark, data_dir)) == [
        (1, 7, "Analyst", *[None] * 15)
    ]


@pytest.mark.parametrize(
    ("column", "readings"),
    [
        (
            "company",
            dict.fromkeys(NULL_TOKENS) | {" NA": " NA", "none": "none", "\\N": "\\N"},
        ),
        ("is_remote", {"TRUE": True, "False": False, "1": None, "yes": None, "": None}),
        (
            "num_skills",
            {"4": 4, "4.0": 4, "-2": -2, "1e2": 100, "4.5": None, "3000000000": None},
        ),
        (
            "job_id",
            {"9007199254740993": 2**53 + 1, "12.0": 12, "twelve": None, "inf": None},
        ),
        (
            "salary_avg",
            {"1.5e3": 1500.0, ".5": 0.5, "85,000": None, "5d": None, "NaN": None},
        ),
    ],
)
def test_invalid_text_is_cast_to_null(spark, column, readings):
    text_df = spark.createDataFrame([(text,) for text in readings], "text string")
    cast_df = text_df.select(
        "text", cast_text_column("text", POSTING_SCHEMA[column].dataType)
    )
    assert dict(collect_rows(cast_df)) == readings


def test_parses_all_workbook_cell_types():
    shared_strings = [
        "<r><t>bold </t></r><r><t>plain</t></r><rPh><t>hint</t></rPh>",
        "<t>a_x000D_b</t>",
    ]
    cells = (
        '<c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c><c t="e"><v>#REF!</v></c>'
        '<c t="str"><f>A1</f><v>formula</v></c><c t="b"><v>0</v></c><c r="AA1"><v>1.5</v></c>'
    )
    (record,) = sheet_records(workbook([cells, '<c r="A2" s="1"/>'], shared_strings))
    assert record == [
        "bold plain",
        None,
        "a\rb",
        "",
        "formula",
        "False",
        *[None] * 20,
        "1.5",
    ]


@pytest.mark.parametrize("upload", FILES[:3], ids=lambda upload: upload["file_name"])
def test_read_postings_accepts_single_export(spark, tmp_path, upload):
    path = tmp_path / upload["file_name"]
    path.write_bytes(upload["file_bytes"])
    assert_same_rows(read_postings(spark, str(path)), [row.values() for row in ADVERTS])


@pytest.mark.parametrize(
    ("index", "complaint"),
    [
        (4, "job_id, company"),
        (5, "job_id, company"),
        (6, "Unsupported"),
        (9, "Not a readable"),
    ],
)
def test_read_postings_rejects_invalid_export(spark, tmp_path, index, complaint):
    path = tmp_path / FILES[index]["file_name"]
    path.write_bytes(FILES[index]["file_bytes"])
    with pytest.raises(ValueError, match=complaint):
        read_postings(spark, str(path))


@pytest.mark.parametrize(("multi_line", "gap"), [(True, "\r"), (False, "\t")])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_both_csv_readers_agree_on_irregular_records(
    spark, tmp_path, multi_line, gap, line_end
):
    postings = [posting(1), posting(2, company="Acme|Labs"), posting(3)]
    header, too_long, with_placeholder, regular = (
        make_csv_export(postings).decode().splitlines()
    )
    lines = [
        header,
        f"{too_long},more,",
        with_placeholder.replace("|", gap),
        "",
        "4,Short",
        regular,
        "",
    ]
    (tmp_path / "jobs.csv").write_bytes(line_end.join(lines).encode())

    postings[1]["company"] = f"Acme{gap}Labs"
    expected = [*(tuple(row.values()) for row in postings), (4, "Short", *[None] * 15)]
    settings = replace(DEFAULTS, csv=Csv(multi_line))
    assert_same_rows(ingest.scan_csv(spark, str(tmp_path)).drop("file_id"), expected)
    assert_same_rows(read_postings(spark, f"{tmp_path}/jobs.csv", settings), expected)
