"""Parsing of the `skills` column, which holds a stringified list such as ['python', "sql"]."""

import string
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F

# All quantifiers are possessive, so matching takes linear time and cannot overflow the stack.
_IN_SINGLE_QUOTES = r"(?:[^'\\]++|\\.)*+"
_IN_DOUBLE_QUOTES = r'(?:[^"\\]++|\\.)*+'
_QUOTED = f"""(?:'{_IN_SINGLE_QUOTES}'|"{_IN_DOUBLE_QUOTES}")"""
_LIST_PATTERN = rf"(?s)\A\s*+\[\s*+(?:{_QUOTED}\s*+(?:,\s*+|(?=\])))*+\]\s*+\z"
_ITEM_PATTERN = (
    rf"""(?s)['"]((?<='){_IN_SINGLE_QUOTES}|(?<="){_IN_DOUBLE_QUOTES})['"]"""
)
_ESCAPE_PATTERN = r"""\\(['"\\])"""

# List delimiters, and characters that can differ between the raw text and a parsed item: quotes,
# backslashes, and sigma, the only letter whose lowercase form depends on adjacent characters.
_PUNCTUATION = set("[]," + string.whitespace)
_CONTEXT_SENSITIVE_CHARS = set("'\"\\σς")


def is_well_formed(skills: str = "skills") -> Column:
    """Return true if the entire text is a single flat list of quoted items."""
    return F.coalesce(F.col(skills).rlike(_LIST_PATTERN), F.lit(False))


def skill_items(skills: str = "skills") -> Column:
    """Parse the items, preserving order, case and duplicates. Malformed text gives an empty array."""
    text = F.when(is_well_formed(skills), F.col(skills)).otherwise("")
    items = F.regexp_extract_all(text, F.lit(_ITEM_PATTERN))
    return F.when(
        F.col(skills).contains("\\"), F.transform(items, _unescape)
    ).otherwise(items)


def skill_count(skills: str = "skills") -> Column:
    """Return the number of items, or null if the text is not a well-formed list."""
    return F.when(is_well_formed(skills), F.regexp_count(skills, F.lit(_ITEM_PATTERN)))


def searchable_skills(keywords: Sequence[str], skills: str = "skills") -> Column:
    """Build a lowercase string that contains a keyword if and only if an individual item does.

    Plain keywords can be matched against the raw list text. Otherwise the items are extracted and
    joined with a control character that appears in no keyword. Malformed lists give null.
    """
    char_sets = [set(keyword.lower()) for keyword in keywords]
    used_chars = set().union(*char_sets)
    if used_chars.isdisjoint(_CONTEXT_SENSITIVE_CHARS) and not any(
        chars <= _PUNCTUATION for chars in char_sets
    ):
        return F.when(is_well_formed(skills), F.lower(skills))
    separator = next(chr(code) for code in count() if chr(code) not in used_chars)
    joined = F.array_join(F.regexp_extract_all(skills, F.lit(_ITEM_PATTERN)), separator)
    return F.when(
        is_well_formed(skills) & F.col(skills).rlike(_ITEM_PATTERN),
        F.lower(_unescape(joined)),
    )


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPE_PATTERN, "$1")
