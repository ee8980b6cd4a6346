"""TF-IDF weights of the terms in job descriptions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.operators.joins import fits_in_broadcast, join_lookup
from payscope.runtime import checkpoint, stage

_TERM = r"[\p{L}\p{Nd}]{2,}+"

# Maximum number of short terms to broadcast when the full vocabulary is too large.
COMMON_TERMS = 500_000
_SHORT_TERM_BYTES = 64

# The two fields of a document's `row_key`.
_DOCUMENT_KEY = ["high", "low"]


def terms(text: str = "description") -> Column:
    """Tokenize the text into lowercase terms of two or more letters or digits, preserving order."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_TERM), 0)


def term_counts(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per document and `term`, with its term frequency `tf`.

    Terms are counted by run-length encoding the document's sorted token array. Grouping exploded
    tokens instead would build a hash table with an entry for nearly every token in the corpus.
    """
    tokens = F.col("words")
    indices = F.sequence(F.lit(0), F.size(tokens))
    run_boundaries = F.filter(
        indices, lambda i: ~F.get(tokens, i - 1).eqNullSafe(F.get(tokens, i))
    )
    # An inner explode would add a check for empty arrays, which evaluates them a second time.
    runs = (
        documents.withColumn("words", F.sort_array(terms()))
        .withColumn("edges", run_boundaries)
        .select(
            *passthrough_cols,
            "words",
            "edges",
            F.posexplode_outer("edges").alias("run", "start"),
        )
    )
    run_length = F.get("edges", F.col("run") + 1) - F.col("start")
    counts = runs.select(
        *passthrough_cols, F.get(tokens, "start").alias("term"), run_length.alias("tf")
    )
    return counts.filter(F.col("tf").isNotNull())


def document_frequencies(documents: DataFrame) -> DataFrame:
    """Count the descriptions that contain each `term`, as its document frequency `df`."""
    return (
        _explode_distinct_terms(documents).groupBy("term").agg(F.count("*").alias("df"))
    )


def inverse_document_frequency(n_documents: int) -> Column:
    """Compute the smoothed IDF from the `df` column. A term in every document has an IDF of 1."""
    return F.log((1 + n_documents) / (1 + F.col("df"))) + 1


def tfidf(
    documents: DataFrame, training: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Compute an L2-normalized TF-IDF `weight` per document and term in the `training` vocabulary.

    Term rows far outnumber documents, so they are neither shuffled nor sorted. Each document must
    have a unique `row_key`, and is exploded and matched to the vocabulary within its partition.
    If the vocabulary is too large to broadcast in full, only its common terms are broadcast, and
    rare terms are attached to each document as a map column.
    """
    documents = documents.select("*", "row_key.*")
    vocabulary = checkpoint(document_frequencies(training))
    if fits_in_broadcast(vocabulary):
        common_terms = vocabulary
        documents = documents.withColumn(
            "rare", F.lit(None).cast("map<string, bigint>")
        )
    else:
        common_terms = _common_terms(vocabulary)
        documents = documents.join(
            _rare_terms(documents, vocabulary, common_terms), _DOCUMENT_KEY, "left"
        )

    matched_terms = (
        term_counts(documents, *_DOCUMENT_KEY, *passthrough_cols, "rare")
        .join(F.broadcast(common_terms), "term", "left")
        .withColumn("df", F.coalesce("df", F.try_element_at("rare", "term")))
        .filter(F.col("df").isNotNull())
    )
    raw_weight = F.col("tf") * inverse_document_frequency(training.count())
    weighted = matched_terms.select(
        *_DOCUMENT_KEY,
        *passthrough_cols,
        "term",
        "tf",
        "df",
        raw_weight.alias("weight"),
    )
    return weighted.mapInArrow(
        _l2_normalize_batches, weighted.drop(*_DOCUMENT_KEY).schema
    )


def _l2_normalize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """L2-normalize each document's weights. Its rows must be contiguous but may span batches."""
    buffered = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffered, batch])
        doc_indices = _document_indices(rows)
        last_doc_start = np.searchsorted(doc_indices, doc_indices[-1])
        yield from _normalize_weights(
            rows[:last_doc_start], doc_indices[:last_doc_start]
        )
        buffered = rows[last_doc_start:].to_batches()
    if buffered:
        rows = pa.Table.from_batches(buffered)
        yield from _normalize_weights(rows, _document_indices(rows))


def _document_indices(rows: pa.Table) -> np.ndarray:
    high, low = (rows[key_col].to_numpy() for key_col in _DOCUMENT_KEY)
    return np.cumsum(np.append(False, (high[1:] != high[:-1]) | (low[1:] != low[:-1])))


def _normalize_weights(rows: pa.Table, doc_indices: np.ndarray) -> list[pa.RecordBatch]:
    raw_weights = rows["weight"].to_numpy()
    weights = pa.array(
        raw_weights
        / np.sqrt(np.bincount(doc_indices, raw_weights * raw_weights))[doc_indices]
    )
    return (
        rows.drop_columns([*_DOCUMENT_KEY, "weight"])
        .append_column("weight", weights)
        .to_batches()
    )


def _explode_distinct_terms(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    return documents.select(
        *passthrough_cols, F.explode(F.array_distinct(terms())).alias("term")
    )


def _common_terms(vocabulary: DataFrame) -> DataFrame:
    """Select short, frequent terms using a `df` threshold that at most `COMMON_TERMS` can meet."""
    min_doc_freq = vocabulary.agg(F.sum("df")).first()[0] / COMMON_TERMS
    return vocabulary.filter(
        (F.col("df") >= min_doc_freq) & (F.octet_length("term") <= _SHORT_TERM_BYTES)
    )


def _rare_terms(
    documents: DataFrame, vocabulary: DataFrame, common_terms: DataFrame
) -> DataFrame:
    """Build a term-to-`df` map, `rare`, for documents with vocabulary terms not in `common_terms`."""
    uncommon_terms = _explode_distinct_terms(documents, *_DOCUMENT_KEY).join(
        F.broadcast(common_terms), "term", "anti"
    )
    matched_terms = join_lookup(stage(uncommon_terms), vocabulary, ["term"])
    frequencies = F.map_from_entries(F.collect_list(F.struct("term", "df")))
    return matched_terms.groupBy(*_DOCUMENT_KEY).agg(frequencies.alias("rare"))
