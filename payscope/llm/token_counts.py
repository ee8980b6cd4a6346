"""Count tokens per field or section from a single encoding of the whole document.

Encoding sections separately gives counts that do not add up to what a model will read, because
tokens can cross section boundaries. Instead, each token's character span is joined to the sections
by binary search within the task that holds the text, so no tokens are shuffled.
"""

from collections.abc import Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.functions.columns import quoted
from payscope.llm.batches import map_text_batches, lengths_to_offsets, parent_indices
from payscope.llm.documents import document_id
from payscope.llm.tokenizing import Tokens, shared_encoder

# Which character of a token determines its section when the token crosses a boundary.
AttributionRule = Literal["first", "middle", "last"]

_ATTRIBUTION_RULES = {"first": 0, "middle": 1, "last": 2}
_SECTIONS_SCHEMA = "array<struct<name string, gap long, length long>>"
_COUNTS_SCHEMA = (
    "doc_id long, section int, name string, start long, end long, "
    "n_tokens long, n_crossing long, document_tokens long"
)


def section(name: Column | str, length: Column, gap: Column | int = 0) -> Column:
    """Define a named section of `length` characters, starting `gap` after the previous one ends.

    A negative gap makes sections overlap or nest, and a null gap or length counts as 0.
    """
    return F.struct(
        F.lit(name).alias("name"), F.lit(gap).alias("gap"), length.alias("length")
    )


def split_sections(text_col: str = "text") -> Column:
    """Split a whole text into sections: its `opening` sentence, then each remaining `paragraph`."""
    text = F.coalesce(text_col, F.lit(""))
    opening_length = F.length(F.regexp_extract(text, r"^[^.!?\n]*+[.!?]*+\s*+", 0))
    paragraph_texts = F.regexp_extract_all(
        F.substr(text, opening_length + 1), F.lit(r"[^\n]++\n*+"), 0
    )
    paragraphs = F.transform(
        paragraph_texts, lambda paragraph: section("paragraph", F.length(paragraph))
    )
    return F.concat(F.array(section("opening", opening_length)), paragraphs)


def concat_fields(
    records: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate `fields`, returning `doc_id`, `text` and one entry in `sections` per field.

    Null fields are treated as empty. Each separator belongs to the field after it.
    """
    values = [
        F.coalesce(F.col(quoted(name)).cast("string"), F.lit("")) for name in fields
    ]
    parts = [values[0], *(F.concat(F.lit(separator), value) for value in values[1:])]
    sections = F.array(*map(section, fields, map(F.length, parts)))
    return records.select(
        "doc_id", F.concat(*parts).alias("text"), sections.alias("sections")
    )


def count_section_tokens(
    documents: DataFrame,
    sections: Column,
    tokenizer_path: str,
    rule: AttributionRule = "middle",
) -> DataFrame:
    """Return one row per section: `doc_id`, zero-based `section`, `name`, character offsets `start`
    and `end`, `n_tokens`, `n_crossing` (tokens only partly inside it) and `document_tokens`.

    `rule` selects the character that determines a token's section; "middle" uses the later one on a
    tie. Counts for sections that partition a text therefore sum to its total. Sections are clipped
    to the end of the text. Null texts are treated as empty, rows without sections yield no output,
    duplicate rows yield duplicate results, null ids are preserved, and other columns are ignored.
    """
    if rule not in _ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(_ATTRIBUTION_RULES)}")
    encode = shared_encoder(documents.sparkSession, tokenizer_path, with_spans=True)
    section_list = F.coalesce(sections.cast(_SECTIONS_SCHEMA), F.array()).alias(
        "sections"
    )
    rows = documents.select(document_id(), "text", section_list)
    return map_text_batches(
        rows,
        lambda batch: _assign_tokens_to_sections(batch, encode(batch["text"]), rule),
        _COUNTS_SCHEMA,
    )


def _assign_tokens_to_sections(
    rows: pa.RecordBatch, tokens: Tokens, rule: AttributionRule
) -> list:
    name, *extent = rows["sections"].flatten().flatten()
    gap, length = (column.fill_null(0).to_numpy() for column in extent)
    section_offsets = lengths_to_offsets(rows["sections"].value_lengths().to_numpy())
    text_idx = parent_indices(section_offsets)
    n_chars = pc.utf8_length(rows["text"]).fill_null(0).to_numpy()
    char_offsets = lengths_to_offsets(gap + length)
    end = char_offsets[1:] - char_offsets[section_offsets[text_idx]]
    start = np.clip(end - length, 0, n_chars[text_idx])
    end = np.clip(end, start, n_chars[text_idx])

    # Batch-wide offsets keep the spans sorted across texts, so one binary search covers them all.
    text_starts = lengths_to_offsets(n_chars + 1)[:-1]
    shifts = np.repeat(text_starts, np.diff(tokens.offsets))
    token_starts = tokens.spans[:, 0] + shifts
    token_ends = tokens.spans[:, 1] + shifts
    anchors = (
        token_starts
        + (np.maximum(token_ends - token_starts - 1, 0) * _ATTRIBUTION_RULES[rule] + 1)
        // 2
    )
    low = start + text_starts[text_idx]
    high = end + text_starts[text_idx]
    n_tokens = np.searchsorted(anchors, high) - np.searchsorted(anchors, low)
    n_overlapping = np.searchsorted(token_starts, high) - np.searchsorted(
        token_ends, low, "right"
    )
    n_contained = np.maximum(
        np.searchsorted(token_ends, high, "right") - np.searchsorted(token_starts, low),
        0,
    )
    n_crossing = (n_overlapping - n_contained) * (end > start)
    section_idx = np.arange(len(text_idx)) - section_offsets[text_idx]
    document_tokens = np.diff(tokens.offsets)[text_idx]
    return [
        rows["doc_id"].take(text_idx),
        section_idx,
        name,
        start,
        end,
        n_tokens,
        n_crossing,
        document_tokens,
    ]
