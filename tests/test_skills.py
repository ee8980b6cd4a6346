"""Tests for parsing stringified skill lists. The malformed lists are synthetic test data."""

import ast
import random

import pytest
from pyspark.sql import functions as F

from payscope.functions import skills
from payscope.operators.features import with_matched_keywords
from payscope.runtime import create_local_df
from tests.brute_force import parse_list
from tests.comparing import collect_rows

VALID_LISTS = [
    "[]",
    " [\t'Python' ,\n\"SQL\" , ] ",
    "['a, b', '[c]', \"it's\", 'say \"hi\"']",
    r"['it\'s', 'back\\slash', 'end\\']",
    "['', ' r ', 'r', 'r', 'Análisis', '数据']",
]
INVALID_LISTS = [
    None,
    "",
    "python, sql",
    "[python]",
    "[1, 2]",
    "[,]",
    "['a',,]",
    "['a' 'b']",
    "['a\"]",
    "['a'",
    "['a'] and more",
    "[['a']]",
    "('a',)",
    "{'a'}",
    "['a', None]",
    " ['a']",
]


@pytest.fixture(scope="module")
def scrambled():
    """Return fuzzed lists of edge-case items, half of them mutated at one position."""
    rng = random.Random(0)
    tokens = [*"[],'\"\\ \n", "sql", "SQL", "c++", "É", "Σ", "r"]
    texts = set()
    for _ in range(3_000):
        text = repr(
            ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(3)]
        )
        index = rng.randrange(len(text))
        texts |= {text, text[:index] + rng.choice(["", *tokens]) + text[index + 1 :]}
    return [*texts, *VALID_LISTS, *INVALID_LISTS]


def _make_skills_df(spark, texts):
    return create_local_df(spark, [(text,) for text in texts], "skills string")


def test_valid_lists_match_literal_eval_and_invalid_lists_parse_as_empty(spark):
    parsed_df = _make_skills_df(spark, VALID_LISTS + INVALID_LISTS).select(
        "skills", skills.skill_items()
    )
    expected = {text: ast.literal_eval(text.strip()) for text in VALID_LISTS}
    assert dict(collect_rows(parsed_df)) == expected | dict.fromkeys(INVALID_LISTS, [])


def test_parsing_matches_reference_parser_on_fuzzed_input(spark, scrambled):
    columns = skills.is_well_formed(), skills.skill_items(), skills.skill_count()
    for text, *actual in collect_rows(
        _make_skills_df(spark, scrambled).select("skills", *columns)
    ):
        items = parse_list(text)
        assert actual == (
            [False, [], None] if items is None else [True, items, len(items)]
        ), text


@pytest.mark.parametrize(
    "keywords",
    [
        ["SQL", "c++", "é", "r,", "] r", "rr"],
        ["'", "\\", "r'r", "', '", "σ", "ς"],
        [",", " ", ""],
    ],
)
def test_keywords_match_only_within_a_single_item(spark, scrambled, keywords):
    for text, matched in collect_rows(
        with_matched_keywords(_make_skills_df(spark, scrambled), keywords)
    ):
        items = [item.lower() for item in parse_list(text) or []]
        search_terms = [keyword.lower() for keyword in keywords]
        assert matched == [
            term for term in search_terms if any(term in i for i in items)
        ], text


def test_long_lists_and_items_parse_without_truncation(spark):
    texts = [
        repr(["sql"] * 100_000),
        repr(['it\'s \\ "x"' * 50_000]),
        "[" + "'a'," * 99_999,
    ]
    sizes_df = _make_skills_df(spark, texts).select(
        F.length("skills"), F.size(skills.skill_items())
    )
    assert dict(collect_rows(sizes_df)) == dict(zip(map(len, texts), [100_000, 1, 0]))
