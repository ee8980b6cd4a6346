"""Builders for small test input tables. All postings, employers and salaries are synthetic."""

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from payscope.schema import FEED_SCHEMA, POSTING_SCHEMA, conform_to_schema

Record = dict[str, Any]

MONDAY = datetime(2026, 7, 6, tzinfo=UTC)

SCHEMAS = {
    "postings": to_arrow_schema(POSTING_SCHEMA),
    "posting_feed": to_arrow_schema(FEED_SCHEMA),
    "posting_files": pa.schema(
        [
            ("file_id", pa.int64()),
            ("file_name", pa.string()),
            ("file_bytes", pa.binary()),
        ]
    ),
    "model_predictions": pa.schema(
        [
            ("job_id", pa.int64()),
            ("model_name", pa.string()),
            ("pred_log", pa.float64()),
        ]
    ),
    "candidate_models": pa.schema(
        [("model_name", pa.string()), ("registry_order", pa.int32())]
    ),
    "skill_keywords": pa.schema([("keyword", pa.string())]),
}

_MARKET_PAY = {"USA": 110_000, "UK": 70_000, "Canada": 80_000, "India": 1_900_000}
_LEVEL_FACTORS = {"Junior": 0.7, "Mid": 1.0, "Senior": 1.4, "Lead": 1.7}
_SKILLS = (
    "Python",
    "PostgreSQL",
    "PySpark",
    "AWS",
    "C++",
    ".NET",
    "R",
    "Excel",
    " Análisis ",
)

# Edge-case values seen in scraper output, by column.
_EDGE_CASE_VALUES = {
    "job_title": [None, "", "DATA ANALYST"],
    "company": [None, "", "acme 1", "Acme  1", "Unknown", "Zoë & Søn"],
    "location": [None, "", "São Paulo"],
    "salary_min": [None, math.nan, math.inf, 9e9],
    "salary_max": [None, math.nan, 0.0],
    "description": [
        None,
        "",
        "a ! ?",
        "<b>ÉTÉ</b> été\n数据 x2 x2 ٣٣",
        "long " * 3_000,
    ],
    "country": [
        None,
        "",
        "usa",
        "UK ",
        "U.S.",
        "México",
        "Unknown",
        "a`b'c",
        "😀",
        "ｚ",
    ],
    "search_keyword": [None, "", "Unknown"],
    "experience_required": [math.nan, -1.0, 2.0, 2.5, 5.0, 9.0, 9.5, 100.0, math.inf],
    "degree_required": [None, "master"],
    "skills": [
        None,
        "",
        "[]",
        "python",
        "['sql'",
        "['sql',]",
        "[\"it's\", 'a\\'b', '']",
        "[1]",
    ],
    "num_skills": [None, 0, 47],
    "job_level": [None, "", "senior", "Sr. Staff", "Unknown"],
    "is_remote": [None],
    "salary_avg": [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -1.0,
        -0.5,
        -7.0,
        0.0,
        450.0,
        1_000_000.0,
    ],
    "has_salary": [None, True, False],
}


def posting(job_id: int, **changes: Any) -> Record:
    """Build a valid posting with a disclosed salary, overriding fields with `changes`."""
    return {
        "job_id": job_id,
        "job_title": "Data Engineer",
        "company": "Acme",
        "location": "Springfield",
        "salary_min": 90_000.0,
        "salary_max": 110_000.0,
        "description": "Build data pipelines.",
        "country": "USA",
        "search_keyword": "data engineer",
        "experience_required": 3.0,
        "degree_required": "Bachelor",
        "skills": "['python', 'sql']",
        "num_skills": 2,
        "job_level": "Mid",
        "is_remote": False,
        "salary_avg": 100_000.0,
        "has_salary": True,
    } | changes


def make_delivery(
    delivery_id: int, record: Record, day: float = 0, delay_hours: float = 1
) -> Record:
    """Build a feed delivery for a posting scraped `day` days after `MONDAY` (midnight UTC)."""
    scraped_at = MONDAY + timedelta(days=day)
    received_at = scraped_at + timedelta(hours=delay_hours)
    return {
        "delivery_id": delivery_id,
        "scraped_at": scraped_at,
        "received_at": received_at,
    } | record


def prediction(job_id: int, model_name: str, salary: float) -> Record:
    return {"job_id": job_id, "model_name": model_name, "pred_log": math.log1p(salary)}


def make_market_postings(
    size: int, seed: int = 0, first_id: int = 2**40
) -> list[Record]:
    """Generate clean postings with pay based on country, level, skills, company and description."""
    rng = random.Random(seed)
    postings = []
    for job_id in range(first_id, first_id + size):
        country = rng.choice(list(_MARKET_PAY))
        level = rng.choice(list(_LEVEL_FACTORS))
        skills = rng.choices(_SKILLS, k=rng.randrange(5))
        employer = rng.randrange(12)
        perk = rng.choice(["equity", "parking", "snacks"])
        premium = (
            0.1 * ("PySpark" in skills) + 0.3 * (perk == "equity") + 0.02 * employer
        )
        pay = (
            _MARKET_PAY[country]
            * _LEVEL_FACTORS[level]
            * math.exp(rng.gauss(premium, 0.1))
        )
        salary = round(pay, -3) if rng.random() < 0.7 else None
        changes = {
            "job_title": rng.choice(["Data Engineer", "Analyst", "Scientist"]),
            "company": f"Acme {employer}",
            "salary_min": salary and salary - 5_000,
            "salary_max": salary and salary + 5_000,
            "description": f"Join the team, and the team offers {perk}. Desk {rng.randrange(40)}.",
            "country": country,
            "search_keyword": rng.choice(["data engineer", "analyst"]),
            "experience_required": rng.choice([None, None, 1.0, 4.0, 7.0, 12.0]),
            "skills": repr(skills),
            "num_skills": len(skills),
            "job_level": level,
            "is_remote": rng.random() < 0.3,
            "salary_avg": salary,
            "has_salary": salary is not None,
        }
        postings.append(posting(job_id, **changes))
    return postings


def make_dirty_postings(
    size: int, seed: int = 0, first_id: int = 2**40
) -> list[Record]:
    """Generate postings with edge cases, many versions of one job and many copies of one row."""
    rng = random.Random(seed)
    postings = make_market_postings(size, seed, first_id)
    for column, values in _EDGE_CASE_VALUES.items():
        for value in values * 3:
            rng.choice(postings)[column] = value
    versions = [row | {"job_id": first_id} for row in rng.sample(postings, size // 3)]
    nan_variants = [
        row | {"experience_required": math.nan} for row in rng.sample(postings, 20)
    ]
    reposts = [row | {"job_id": -i} for i, row in enumerate(rng.sample(postings, 20))]
    postings += [*versions, *nan_variants, *reposts, *rng.choices(postings, k=30)]
    postings += [posting(first_id + size)] * (size // 2)
    rng.shuffle(postings)
    return postings


def make_dirty_feed(
    postings: Sequence[Record], size: int, seed: int = 1
) -> list[Record]:
    """Generate new, rescraped, tied, redelivered and late feed records, in arrival order."""
    rng = random.Random(seed)
    records = make_dirty_postings(size, seed, 2**41) + rng.sample(postings, size // 4)
    records += [posting(2**42, country="Portugal"), posting(2**42, salary_avg=None)]
    delays = [0, 1, 24, 24.001, 300]
    feed = [
        make_delivery(0, record, rng.randrange(42) / 2, rng.choice(delays))
        for record in records
    ]
    feed += [
        row | {"received_at": MONDAY + timedelta(days=40)}
        for row in rng.sample(feed, 40)
    ]
    numbered = zip(rng.sample(range(len(feed)), len(feed)), feed, strict=True)
    feed = [row | {"delivery_id": delivery_id} for delivery_id, row in numbered]
    return sorted(feed, key=lambda row: row["received_at"])


def make_dirty_predictions(postings: Sequence[Record], seed: int = 2) -> list[Record]:
    """Generate predictions with gaps, duplicates, conflicts, missing values and unknown job IDs."""
    rng = random.Random(seed)
    job_ids = sorted({row["job_id"] for row in postings}) + [7]
    rows = [
        {
            "job_id": job_id,
            "model_name": name,
            "pred_log": round(rng.gauss(11.5, stddev), digits),
        }
        for name, stddev, digits in [
            ("fine", 0.3, 9),
            ("coarse", 0.9, 0),
            ("stranger", 0.5, 3),
        ]
        for job_id in rng.sample(job_ids, len(job_ids) * 9 // 10)
    ]
    edge_cases = [None, math.nan, math.inf, -math.inf, 0.0, 12.0]
    return (
        rows
        + rng.choices(rows, k=30)
        + [rng.choice(rows) | {"pred_log": x} for x in edge_cases * 4]
    )


def make_dirty_tables() -> dict[str, list[Record]]:
    """Generate dirty test data for every input table except `posting_files`."""
    postings = make_dirty_postings(600)
    registry = {"coarse": 1, "fine": 2, "silent": 3}
    keywords = [
        "SQL",
        "sql",
        "c++",
        ".net",
        "r",
        "análisis",
        "'",
        "it's",
        " ",
        "', '",
        "cobol",
    ]
    return {
        "postings": postings,
        "posting_feed": make_dirty_feed(postings, 150),
        "model_predictions": make_dirty_predictions(postings),
        "candidate_models": [
            {"model_name": k, "registry_order": v} for k, v in registry.items()
        ],
        "skill_keywords": [{"keyword": keyword} for keyword in keywords],
    }


def append_rows(
    folder: Path | str, name: str, rows: Sequence[Mapping], files: int = 1
) -> None:
    """Append rows to a table in `folder`, split in order across `files` new Parquet files."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    first_index = len(list(table_dir.iterdir()))
    rows_per_file = math.ceil(len(rows) / files)
    for i in range(files):
        part = pa.Table.from_pylist(
            rows[i * rows_per_file : (i + 1) * rows_per_file], SCHEMAS[name]
        )
        pq.write_table(part, table_dir / f"part-{first_index + i:04}.parquet")


def write_data_folder(folder: Path, files: int = 1, **tables: Sequence[Mapping]) -> str:
    """Write the given tables into a folder, and return its path."""
    for name, rows in tables.items():
        append_rows(folder, name, rows, files)
    return str(folder)


def read_rows(folder: str, name: str) -> list[Record]:
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def make_postings_df(spark: SparkSession, postings: Iterable[Mapping]) -> DataFrame:
    """Create a postings DataFrame with the schema that the operators expect."""
    return conform_to_schema(
        spark.createDataFrame(pa.Table.from_pylist(list(postings), SCHEMAS["postings"]))
    )
