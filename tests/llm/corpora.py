"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.runtime import create_local_df

# Edge cases for word splitting, letter detection and line splitting.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "123 456 !?",
    "  Two  WORDS\n\n",
    "no\u00a0break \u2003 wide\x1cspace\x00nul\u0085\n",
    "e\u0301te\u0301 İstanbul ΟΔΟΣ. 漢字かな 🙂🙃 it's <|endoftext|>a.b,c",
)

# Names that collide with intermediate and output columns, plus one that needs quoting.
CLASHING_NAMES = (
    *(
        "document",
        "size",
        "range",
        "before",
        "copies",
        "score",
        "verdict",
        "row",
        "count",
        "col",
    ),
    *(
        "component_id",
        "passages",
        "text_hash",
        "length",
        "_salt",
        "_other_doc_id",
        "a.b c",
    ),
)


def make_text(seed: int, n_words: int, alphabet: str = "aeiklmnorstu") -> str:
    """Generate random text that shares no word shingles with text from other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the word at each given position with `mark` followed by that position."""
    return " ".join(
        f"{mark}{n}" if n in positions else word for n, word in enumerate(text.split())
    )


def reference_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def reference_shingles(words: Sequence[str], width: int = 5) -> set[tuple[str, ...]]:
    starts = range(min(len(words), max(len(words) - width + 1, 1)))
    return {tuple(words[start : start + width]) for start in starts}


def make_texts_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
