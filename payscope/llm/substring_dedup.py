"""Find and remove passages that exactly or nearly duplicate one in a document with a smaller id.

1. Build the compact windows of each text's word shingles under several hash functions.
2. Match each window to the one with the same min-hash in the nearest earlier document. Documents
   that share a passage form a chain, so matches grow linearly and no document becomes a hot key.
3. Merge matches that overlap in both documents with an interval join. A pair of spans becomes a
   candidate when enough hash functions agree.
4. Verify the candidates by joining and comparing the word hashes of only those spans.
5. A document below the similarity threshold can sit in the chain between two true duplicates. If
   no verified passage covers a match, search all windows with that min-hash, comparing each span
   with earlier ones until its words are covered or no remaining span could cover any of them.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema, to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from payscope.llm.batches import (
    to_binary_array,
    flatten_bytes,
    flatten_struct_lists,
    map_text_batches,
    lengths_to_offsets,
    parent_indices,
    positions,
    run_offsets,
    slice_by_bytes,
)
from payscope.llm.compact_windows import find_similar_spans, build_compact_windows
from payscope.llm.documents import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    nest_input_rows,
    document_id,
    unnest_input_rows,
)
from payscope.llm.intervals import merge_overlaps, filter_uncovered_spans, union_spans
from payscope.llm.ordering import Ranges
from payscope.llm.partners import InvertedIndex, ShingleSpan, find_dense_ranges
from payscope.llm.records import map_buckets, recurring
from payscope.llm.shingles import (
    permutation_multipliers,
    previous_occurrences,
    ngram_hashes,
    shingle_hashes,
    word_hashes,
)
from payscope.operators.joins import (
    find_hot_keys_in_sample,
    find_hot_keys,
    is_hot,
    join_materialized_lookup,
    hot_key_sample_fraction,
)
from payscope.runtime import (
    Materializer,
    collect_bounded,
    parallelism,
    scratch_tables,
    short_lived_shuffles,
    stage,
)

# A hot window key is matched within doc_id ranges that each hold about this many of its windows.
WINDOWS_PER_RANGE = 2_048

# Spans that share a frequent shingle are compared in blocks of about this size.
STRETCHES_PER_BLOCK = 512

# Target number of span pairs per task, since blocks take far longer than their size suggests.
PAIRS_PER_TASK = 2**16

# Bytes of word hashes per batch when segmenting spans, as each word needs many intermediate values.
_SPAN_BATCH_BYTES = 2**18

# The low bits of a window key hold the index of its hash function.
_MAX_HASHES = 16

_PASSAGE_COLUMNS = (
    "start",
    "end",
    "source_id",
    "source_start",
    "source_end",
    "similarity",
)


@dataclass(frozen=True)
class PassageRule:
    """Duplicate criteria: at least `min_words` words with shingle set similarity >= `threshold`.

    A pair of spans is verified in the first pass if `min_hashes` hash functions match, and in the
    fallback search if any one does. `hashes` is chosen so that the probability of no match, for a
    minimum-length passage exactly at the threshold, is at most `miss_chance`.
    """

    min_words: int = 50
    threshold: float = 0.8
    shingle_words: int = 5
    miss_chance: float = 1e-4
    min_hashes: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_chance < 1
            and self.min_hashes >= 1
        ):
            raise ValueError(
                "Choose 0 < threshold <= 1, 0 < miss_chance < 1 and min_hashes >= 1"
            )
        if self.hashes > _MAX_HASHES:
            raise ValueError(f"This rule needs more than {_MAX_HASHES} hash functions")
        if self.min_words <= self.shingle_words:
            raise ValueError("A passage must be longer than a shingle")

    @property
    def hashes(self) -> int:
        """The number of hash functions, each of which agrees with a chance of `threshold`."""
        required = (
            math.log(self.miss_chance, 1 - self.threshold) if self.threshold < 1 else 1
        )
        return max(math.ceil(required), self.min_hashes)

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def repeated_passages(
    documents: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return one row per duplicate passage: `doc_id`, `text_hash`, word offsets `start` and `end`
    (zero-based, end-exclusive), the earlier passage's `source_id` and offsets, and `similarity`.

    Passages may overlap. First occurrences and duplicates within one document are not reported.
    Null, empty and short texts yield no passages, and rows with a null id are ignored.
    """
    texts = documents.select(document_id(), "text").dropna(subset="doc_id")
    spark = documents.sparkSession
    with short_lived_shuffles(spark), scratch_tables(spark) as materialize:
        with scratch_tables(spark) as materialize_for_matching:
            with scratch_tables(spark) as materialize_for_linking:
                windows = materialize_for_linking(_build_windows(texts, rule))
                linked = materialize_for_matching(
                    _with_source(windows, with_firsts=True)
                )
            matches = linked.where(F.col("source").isNotNull())
            candidates = materialize(_find_candidates(matches, rule))
            verified = materialize(
                _verify_candidates(
                    _with_candidate_word_hashes(candidates, texts, materialize), rule
                )
            )
            uncovered = _find_uncovered_spans(
                linked, matches, verified, rule, materialize
            )
            spans = materialize(
                _with_span_word_hashes(union_spans(uncovered), texts, materialize)
            )
        segments = materialize(_find_dense_segments(spans, verified, rule, materialize))
        additional = materialize(
            _find_additional_passages(
                _build_block_pairs(segments, rule, materialize), rule
            )
        )
        return stage(
            _drop_contained_passages(verified, additional).unionByName(additional)
        )


def trim_passages(documents: DataFrame, rule: PassageRule = PassageRule()) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `removed_words` and `passages` for each row.

    Words are removed with their trailing whitespace. All other text, including null, is unchanged
    regardless of length. Duplicate rows get the same result, and other columns are ignored.
    """
    trimmed = _trim_documents(documents.select("doc_id", "text"), rule)
    return trimmed.select("doc_id", "document.text", "removed_words", "passages")


def drop_repeated_passages(
    documents: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove duplicate passages and drop documents that lose every word, keeping all columns."""
    has_words = F.col("document.text").rlike(WORD_PATTERN)
    return unnest_input_rows(
        _trim_documents(documents, rule).where(
            (F.col("removed_words") == 0) | has_words
        )
    )


def _build_windows(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Build the compact windows of all texts, keyed by min-hash and hash function index."""
    multipliers = permutation_multipliers(rule.hashes, rule.seed)

    def find_windows(rows: pa.RecordBatch) -> list:
        shingles, offsets = shingle_hashes(rows["text"], rule.shingle_words)
        shingles_32 = shingles.astype(np.uint32)
        results = []
        for hash_idx, multiplier in enumerate(multipliers):
            windows = build_compact_windows(
                (shingles_32 * multiplier) | 1, offsets, rule.width
            )
            minhashes = shingles[offsets[windows.sequence] + windows.centre].view(
                np.int64
            )
            results.append((minhashes & -_MAX_HASHES | hash_idx, *windows))
        keys, text_idx, *extent = map(np.concatenate, zip(*results, strict=True))
        return [keys, rows["doc_id"].take(text_idx), *extent]

    return map_text_batches(
        texts, find_windows, "key long, doc_id long, centre int, left int, right int"
    )


def _with_source(windows: DataFrame, with_firsts: bool = False) -> DataFrame:
    """Return windows whose `key` occurs in an earlier document, with the latest match as `source`.

    `with_firsts` also includes windows shared only with later documents, with a null `source`.

    Hot keys are range-partitioned by id, and the last window of each range is copied to the next.
    Boundaries are based on the hot windows, which may cluster in a few ids or repeat within a text.
    """
    window = F.struct(windows.drop("key").columns)
    partitioned = windows.withColumn("range", F.lit(0))
    if hot_keys := find_hot_keys(windows, ["key"]):
        is_hot_key = is_hot(["key"], hot_keys)
        rows_per_range = (
            WINDOWS_PER_RANGE * sum(hot_keys.values()) // max(hot_keys.values())
        )
        ranges = Ranges.of(windows.where(is_hot_key), F.col("doc_id"), rows_per_range)
        partitioned = windows.withColumn(
            "range", F.when(is_hot_key, ranges.number()).otherwise(0)
        )
        last_windows = (
            partitioned.where(is_hot_key)
            .groupBy("key", "range")
            .agg(F.max(window).alias("last"))
        )
        next_range = F.lead("range").over(Window.partitionBy("key").orderBy("range"))
        carried_over = last_windows.select(
            "key", "last.*", next_range.alias("range")
        ).dropna()
        partitioned = partitioned.unionByName(carried_over)
    columns = partitioned.columns
    fields = windows.drop("key").columns
    schema = partitioned.withColumn("source", window).schema.toNullable()
    flagged = partitioned.withColumn("is_hot", is_hot(["key"], hot_keys))
    dtypes = [
        to_arrow_type(field.dataType).to_pandas_dtype() for field in flagged.schema
    ]
    record_dtype = np.dtype({"names": flagged.columns, "formats": dtypes})

    def to_numpy_columns(rows: pa.RecordBatch) -> list[np.ndarray]:
        return [column.to_numpy(zero_copy_only=False) for column in rows.columns]

    def link_to_sources(rows: np.ndarray) -> list:
        may_link = rows["is_hot"].copy()
        may_link[recurring(rows["key"].copy())] = True
        rows = rows.compress(may_link)
        rows = rows.take(
            np.lexsort([rows[name] for name in reversed(["key", "range", *fields])])
        )
        group_offsets = run_offsets(rows["key"], rows["range"])
        doc_offsets = run_offsets(rows["key"], rows["range"], rows["doc_id"])
        group_idx = parent_indices(group_offsets)
        doc_idx = parent_indices(doc_offsets)
        is_first = doc_offsets[doc_idx] == group_offsets[group_idx]
        is_last = doc_offsets[doc_idx + 1] == group_offsets[group_idx + 1]
        selected = (~is_first | with_firsts & (~is_last | rows["is_hot"])).nonzero()[0]
        source_columns = [
            rows[name][doc_offsets[doc_idx[selected]] - 1] for name in fields
        ]
        sources = pa.StructArray.from_arrays(
            source_columns, fields, mask=pa.array(is_first[selected])
        )
        return [*(rows[name][selected] for name in columns), sources]

    return map_buckets(
        flagged,
        to_numpy_columns,
        record_dtype,
        ["key", "range"],
        windows.count(),
        link_to_sources,
        schema,
    )


def _window_extent(
    rule: PassageRule, input_prefix: str = "", output_prefix: str = ""
) -> list[str]:
    """Return SQL expressions for a window's `start` and `end` word offsets."""
    return [
        f"{input_prefix}centre - {input_prefix}`left` AS {output_prefix}start",
        f"{input_prefix}centre + {input_prefix}`right` + {rule.shingle_words} AS `{output_prefix}end`",
    ]


def _find_candidates(matches: DataFrame, rule: PassageRule) -> DataFrame:
    """The stretches of two documents over which enough hash functions agree."""
    overlap = F.least("left", "source.left") + F.least("right", "source.right") + 1
    spans = matches.where(overlap >= rule.threshold * rule.width).selectExpr(
        "doc_id",
        "source.doc_id AS source_id",
        f"shiftleft(1, int(key & {_MAX_HASHES - 1})) AS hash_bit",
        *_window_extent(rule),
        *_window_extent(rule, "source.", "source_"),
    )
    merged = merge_overlaps(spans, ["doc_id", "source_id"], hashes=F.bit_or("hash_bit"))
    candidates = merged.where(F.bit_count("hashes") >= rule.min_hashes).drop("hashes")
    return candidates.withColumn("candidate", F.monotonically_increasing_id())


def _join_spans_to_texts(
    spans: DataFrame, texts: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return one row per text that has spans, with its `text_hash` and the spans as `wanted`."""
    span_list = F.collect_list(F.struct(spans.drop("doc_id").columns)).alias("wanted")
    joined = join_materialized_lookup(
        texts, materialize(spans.groupBy("doc_id").agg(span_list)), ["doc_id"]
    )
    return joined.withColumn("text_hash", F.xxhash64("text"))


def _extract_span_words(
    rows: pa.RecordBatch,
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return the `wanted` spans with `doc_id` and `text_hash`, plus word hashes and offsets."""
    words, offsets = word_hashes(rows["text"])
    text_idx = parent_indices(
        lengths_to_offsets(rows["wanted"].value_lengths().to_numpy())
    )
    spans = pa.RecordBatch.from_struct_array(rows["wanted"].flatten())
    for name in ("doc_id", "text_hash"):
        spans = spans.append_column(name, rows[name].take(text_idx))
    starts, ends = (
        offsets[text_idx] + spans[name].to_numpy() for name in ("start", "end")
    )
    lengths = np.maximum(np.minimum(ends, offsets[text_idx + 1]) - starts, 0)
    return spans, words[positions(starts, lengths)], lengths_to_offsets(lengths)


def _with_candidate_word_hashes(
    candidates: DataFrame, texts: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return each candidate's `own` and `source` spans, with a 32-bit hash of every word."""

    def extract_spans(rows: pa.RecordBatch) -> list:
        spans, words, offsets = _extract_span_words(rows)
        metadata = spans.select(["candidate", "is_own", "doc_id", "text_hash", "start"])
        return [*metadata.columns, to_binary_array(words.astype(np.uint32), offsets)]

    sides = candidates.select(
        "doc_id", "candidate", F.lit(True).alias("is_own"), "start", "end"
    )
    sides = sides.union(
        candidates.select(
            "source_id", "candidate", F.lit(False), "source_start", "source_end"
        )
    )
    hashed_spans = map_text_batches(
        _join_spans_to_texts(sides, texts, materialize),
        extract_spans,
        "candidate long, is_own boolean, doc_id long, text_hash long, start int, words binary",
    )
    span = F.struct("doc_id", "text_hash", "start", "words")
    return hashed_spans.groupBy("candidate").agg(
        F.max(F.when(F.col("is_own"), span)).alias("own"),
        F.max(F.when(~F.col("is_own"), span)).alias("source"),
    )


def _verify_candidates(candidates: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the passages within the candidates that meet the similarity threshold."""
    offset_fields = [
        (name, pa.int32()) for name in ("start", "end", "source_start", "source_end")
    ]
    arrow_type = pa.list_(pa.struct([*offset_fields, ("similarity", pa.float64())]))

    @F.arrow_udf(from_arrow_type(arrow_type))
    def compare(target_words: pa.Array, source_words: pa.Array) -> pa.Array:
        criteria = rule.width, rule.threshold
        pairs = zip(
            _shingle_lists(target_words, rule),
            _shingle_lists(source_words, rule),
            strict=True,
        )
        return pa.array(
            [list(find_similar_spans(*pair, *criteria)) for pair in pairs], arrow_type
        )

    passages = candidates.select(
        "own", "source", F.inline(compare("own.words", "source.words"))
    )
    trailing_words = rule.shingle_words - 1
    return passages.selectExpr(
        "own.doc_id",
        "own.text_hash",
        "own.start + start AS start",
        f"own.start + `end` + {trailing_words} AS `end`",
        "source.doc_id AS source_id",
        "source.start + source_start AS source_start",
        f"source.start + source_end + {trailing_words} AS source_end",
        "similarity",
    )


def _find_uncovered_spans(
    windows: DataFrame,
    matches: DataFrame,
    passages: DataFrame,
    rule: PassageRule,
    materialize: Materializer,
) -> DataFrame:
    """Return the spans of all windows whose key has a match that no passage covers."""
    matched_spans = matches.selectExpr("key", "doc_id", *_window_extent(rule))
    keys = materialize(
        filter_uncovered_spans(matched_spans, passages).select("key").distinct()
    )
    return join_materialized_lookup(windows, keys, ["key"], "semi").selectExpr(
        "doc_id", *_window_extent(rule)
    )


def _with_span_word_hashes(
    spans: DataFrame, texts: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return each span with a unique `span` id and its 32-bit word hashes as `words`."""

    def extract_spans(rows: pa.RecordBatch) -> list:
        spans, words, offsets = _extract_span_words(rows)
        metadata = spans.select(["doc_id", "text_hash", "start"])
        return [*metadata.columns, to_binary_array(words.astype(np.uint32), offsets)]

    schema = "doc_id long, text_hash long, start int, words binary"
    hashed_spans = map_text_batches(
        _join_spans_to_texts(spans, texts, materialize), extract_spans, schema
    )
    return hashed_spans.withColumn("span", F.monotonically_increasing_id())


def _words_to_shingles(
    words: pa.Array, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a column of word hashes to flattened shingle hashes and row offsets."""
    data, offsets = flatten_bytes(words)
    counts = np.maximum(np.diff(offsets // 4) - rule.shingle_words + 1, 0)
    ngrams = ngram_hashes(data.view(np.uint32), rule.shingle_words)
    return ngrams[positions(offsets[:-1] // 4, counts)].view(
        np.int64
    ), lengths_to_offsets(counts)


def _shingle_lists(words: pa.Array, rule: PassageRule) -> list[np.ndarray]:
    data, offsets = flatten_bytes(words)
    ngrams = ngram_hashes(data.view(np.uint32), rule.shingle_words)
    trailing_words = rule.shingle_words - 1
    return [
        ngrams[start : max(end - trailing_words, 0)]
        for start, end in pairwise((offsets // 4).tolist())
    ]


def _shared_shingles(
    spans: DataFrame, rule: PassageRule
) -> tuple[DataFrame, np.ndarray]:
    """Return the `span`, position (`place`) and `is_repeat` flag of each cross-document shingle.

    Shingles that occur in the same documents, such as those of a boilerplate line, share a group id
    (`circle`). Its upper 32 bits hash the first document's id, and groups with the same upper bits
    are searched together.

    Hot shingles are excluded from the DataFrame and returned as a lookup array for each task. It
    holds their sorted keys, group ids, occurrence counts (`holders`) and first document ids.
    """
    spans = spans.select("doc_id", "span", "words")
    sample_fraction = hot_key_sample_fraction()
    record_dtype = np.dtype(
        [
            ("key", "i8"),
            ("doc_id", "i8"),
            ("id_hash", "i4"),
            ("span", "i8"),
            ("place", "i4"),
        ]
    )

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            keys, _ = _words_to_shingles(rows["words"], rule)
            rng = np.random.default_rng(rows["span"][:1].to_pylist())
            yield pa.record_batch(
                {"key": keys[rng.random(len(keys)) < sample_fraction]}
            )

    hot_keys = np.array(
        sorted(find_hot_keys_in_sample(spans.mapInArrow(sample_keys, "key long"))),
        np.int64,
    )

    def extract_occurrences(
        rows: pa.RecordBatch, select_hot: bool = False
    ) -> list[np.ndarray]:
        keys, offsets = _words_to_shingles(rows["words"], rule)
        is_hot_key = pc.is_in(keys, pa.array(hot_keys)).to_numpy(zero_copy_only=False)
        selected = np.flatnonzero(is_hot_key == select_hot)
        span_idx = parent_indices(offsets)[selected]
        metadata = (
            rows[name].to_numpy()[span_idx] for name in ("doc_id", "id_hash", "span")
        )
        return [keys[selected], *metadata, selected - offsets[span_idx]]

    def aggregate_hot_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate a partition to one row per hot shingle, however often it occurs."""
        counts, id_sum = np.zeros((2, len(hot_keys)), np.int64)
        min_ids = np.full(len(hot_keys), 2**63 - 1)
        max_ids = np.full(len(hot_keys), -(2**63))
        for rows in batches:
            keys, doc_ids, id_hashes, *_ = extract_occurrences(rows, select_hot=True)
            key_idx = hot_keys.searchsorted(keys)
            np.minimum.at(min_ids, key_idx, doc_ids)
            np.maximum.at(max_ids, key_idx, doc_ids)
            np.add.at(counts, key_idx, 1)
            np.add.at(id_sum, key_idx, id_hashes.astype(np.int64))
        stats = {
            "key": hot_keys,
            "first": min_ids,
            "last": max_ids,
            "holders": counts,
            "id_sum": id_sum,
        }
        yield pa.record_batch({name: stat[counts > 0] for name, stat in stats.items()})

    def count_occurrences(rows: np.ndarray) -> list:
        rows = rows.take(recurring(rows["key"].copy()))
        offsets = run_offsets(rows["key"])
        doc_ids = rows["doc_id"]
        min_ids, max_ids = (
            ufunc.reduceat(doc_ids, offsets[:-1]) for ufunc in (np.minimum, np.maximum)
        )
        id_sum = np.diff(lengths_to_offsets(rows["id_hash"])[offsets])
        key_idx = parent_indices(offsets)
        shared_idx = np.flatnonzero((min_ids < max_ids)[key_idx])
        stats = (
            stat[key_idx[shared_idx]] for stat in (min_ids, np.diff(offsets), id_sum)
        )
        return [
            *(rows[name][shared_idx] for name in ("doc_id", "span", "place")),
            *stats,
        ]

    hashed = spans.withColumn("id_hash", F.hash("doc_id"))
    n_words = (spans.agg(F.sum(F.length("words"))).first()[0] or 0) // 4
    schema = StructType.fromDDL(
        "doc_id long, span long, place int, first long, holders long, id_sum long"
    )
    occurrences = map_buckets(
        hashed,
        extract_occurrences,
        record_dtype,
        ["key"],
        n_words,
        count_occurrences,
        schema,
    )
    group_id_expr = (
        "shiftleft(bigint(hash(first)), 32) | (xxhash64(id_sum, holders) & 4294967295)"
    )
    shared = occurrences.selectExpr(
        "span",
        "place",
        f"{group_id_expr} AS circle",
        "holders",
        "doc_id > first AS is_repeat",
    )
    stats_schema = "key long, first long, last long, holders long, id_sum long"
    by_key = hashed.mapInArrow(aggregate_hot_keys, stats_schema).groupBy("key")
    hot_stats = by_key.agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("holders").alias("holders"),
        F.sum("id_sum").alias("id_sum"),
    )
    hot_stats = hot_stats.where("first < last").selectExpr(
        "key", group_id_expr, "holders", "first"
    )
    hot_shingles = (
        sorted(collect_bounded(hot_stats, len(hot_keys), "very common shingles"))
        if len(hot_keys)
        else []
    )
    return shared, np.array(hot_shingles, np.int64).reshape(-1, 4).T.copy()


def _find_dense_segments(
    spans: DataFrame, passages: DataFrame, rule: PassageRule, materialize: Materializer
) -> DataFrame:
    """Find segments with enough shared shingles to contain an additional passage or its source.

    For target segments (`is_own`), `circles` lists the shingle groups to search. For source
    segments, it lists all their groups, each with its first and last position.
    """
    schema = StructType.fromDDL(
        "doc_id long, text_hash long, is_own boolean, start int, words binary, is_open binary, "
        "recurring int, circles array<struct<circle long, first int, last int>>"
    )
    arrow_schema = to_arrow_schema(schema)
    shared, hot_shingles = _shared_shingles(spans, rule)

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["words"], _SPAN_BATCH_BYTES):
                annotated = _AnnotatedSpans(batch[row_slice], hot_shingles, rule)
                yield pa.record_batch(annotated.source_parts(), schema=arrow_schema)
                yield pa.record_batch(annotated.own_parts(), schema=arrow_schema)

    join_keys = ["doc_id", "text_hash"]
    interval = F.struct("start", "end")
    coverage = materialize(
        passages.groupBy(join_keys).agg(F.collect_set(interval).alias("covers"))
    )
    shingle = F.struct(
        "place", "circle", "holders", F.col("is_repeat").cast("int").alias("repeat")
    )
    shared_by_span = (
        shared.repartition("span")
        .groupBy("span")
        .agg(F.collect_list(shingle).alias("known"))
    )
    rows = join_materialized_lookup(spans, coverage, join_keys, "left").join(
        shared_by_span.hint("merge"), "span", "left"
    )
    return rows.select(*join_keys, "start", "words", "covers", "known").mapInArrow(
        extract_segments, schema
    )


class _AnnotatedSpans:
    """A batch of concatenated spans, with the group id and occurrence count of every shingle."""

    def __init__(
        self, rows: pa.RecordBatch, hot_shingles: np.ndarray, rule: PassageRule
    ):
        self.rows, self.rule = rows, rule
        data, offsets = flatten_bytes(rows["words"])
        self.words = data.view(np.uint32)
        self.word_offsets = offsets // 4
        self.shingles, self.offsets = _words_to_shingles(rows["words"], rule)
        self.span, self.previous = parent_indices(self.offsets), previous_occurrences(
            self.shingles
        )
        self.is_first = self.previous < self.offsets[self.span]
        self.circles, self.holders, self.is_repeat = annotations = np.zeros(
            (3, len(self.span)), np.int64
        )
        span_idx, position, *values = flatten_struct_lists(rows["known"])
        annotations[:, self.offsets[span_idx] + position] = values
        lookup_idx = (
            pc.index_in(self.shingles, pa.array(hot_shingles[0]))
            .fill_null(-1)
            .to_numpy()
        )
        hot_idx = np.flatnonzero(lookup_idx >= 0)
        _, group_ids, counts, min_ids = hot_shingles[:, lookup_idx[hot_idx]]
        annotations[:, hot_idx] = (
            group_ids,
            counts,
            min_ids < rows["doc_id"].to_numpy()[self.span[hot_idx]],
        )

    def source_parts(self) -> list:
        min_width = math.ceil(self.rule.threshold * self.rule.width)
        starts, ends = self._dense(self.holders > 0, min_width)
        shingle_idx = positions(starts, ends - starts)
        segment_idx = parent_indices(lengths_to_offsets(ends - starts))
        n_duplicates = np.bincount(
            segment_idx[self.previous[shingle_idx] >= starts[segment_idx]],
            minlength=len(starts),
        )
        shared_idx = np.flatnonzero(self.holders[shingle_idx])
        shingle_idx, segment_idx, group_keys = (
            shingle_idx[shared_idx],
            segment_idx[shared_idx],
            self.circles[shingle_idx[shared_idx]] >> 32,
        )
        order = ((segment_idx << 32) + group_keys).argsort(kind="stable")
        bounds = run_offsets(segment_idx[order], group_keys[order])
        relative_pos = shingle_idx - starts[segment_idx]
        first_idx = order[bounds[:-1]]
        last_idx = order[bounds[1:] - 1]
        group_columns = (
            group_keys[first_idx],
            relative_pos[first_idx],
            relative_pos[last_idx],
        )
        groups = pa.ListArray.from_arrays(
            lengths_to_offsets(
                np.bincount(segment_idx[first_idx], minlength=len(starts))
            ),
            pa.StructArray.from_arrays(group_columns, ["circle", "first", "last"]),
        )
        return [
            *self._cut(starts, ends, is_own=False),
            pa.nulls(len(starts)),
            n_duplicates,
            groups,
        ]

    def own_parts(self) -> list:
        rule = self.rule
        repeat_counts = self.holders * self.is_repeat
        is_uncovered = self._open_words()
        starts, ends = self._dense(repeat_counts > 0, rule.width)
        word_starts, word_ends = self._word_ranges(starts, ends)
        uncovered_cumsum = lengths_to_offsets(is_uncovered)
        masks = []
        groups = []
        segments = np.column_stack([starts, ends, word_starts, word_ends])[
            uncovered_cumsum[word_ends] > uncovered_cumsum[word_starts]
        ]
        for start, end, word_start, word_end in segments.tolist():
            target = ShingleSpan(
                self.shingles[start:end],
                is_uncovered[word_start:word_end],
                rule.width,
                rule.threshold,
            )
            required_groups = target.needed_circles(
                self.circles[start:end], repeat_counts[start:end]
            )
            masks.append(target.is_open.tobytes())
            groups.append(
                [
                    (key, None, None)
                    for key in {group_id >> 32 for group_id in required_groups}
                ]
            )
        return [
            *self._cut(*segments.T[:2], is_own=True),
            masks,
            pa.nulls(len(segments)),
            groups,
        ]

    def _dense(
        self, is_shared: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        return find_dense_ranges(
            is_shared, self.is_first, self.offsets, width, self.rule.threshold
        )

    def _open_words(self) -> np.ndarray:
        span_idx, *intervals = flatten_struct_lists(self.rows["covers"])
        span_starts = self.word_offsets[span_idx]
        span_ends = self.word_offsets[span_idx + 1]
        intervals = np.clip(
            intervals + (span_starts - self.rows["start"].to_numpy()[span_idx]),
            span_starts,
            span_ends,
        )
        start_counts, end_counts = (
            np.bincount(bounds, minlength=len(self.words) + 1) for bounds in intervals
        )
        return np.cumsum(start_counts - end_counts)[:-1] == 0

    def _word_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        shift = (self.word_offsets - self.offsets)[self.span[starts]]
        return starts + shift, ends + shift + self.rule.shingle_words - 1

    def _cut(self, starts: np.ndarray, ends: np.ndarray, is_own: bool) -> list:
        """Return `doc_id`, `text_hash`, `is_own`, `start` and `words` for each shingle range."""
        span_idx, (word_starts, word_ends) = self.span[starts], self._word_ranges(
            starts, ends
        )
        key_columns = (
            self.rows[name].take(span_idx) for name in ("doc_id", "text_hash")
        )
        start = (
            self.rows["start"].to_numpy()[span_idx] + starts - self.offsets[span_idx]
        )
        words = self.words[positions(word_starts, word_ends - word_starts)]
        offsets = lengths_to_offsets(word_ends - word_starts)
        return [
            *key_columns,
            np.full(len(span_idx), is_own),
            start,
            to_binary_array(words, offsets),
        ]


def _build_block_pairs(
    segments: DataFrame, rule: PassageRule, materialize: Materializer
) -> DataFrame:
    """Pair every block of targets (`owns`) with every block of `sources` in each shingle group.

    Sources are trimmed to the range that a match for the group's longest target could cover.
    Identical sources are deduplicated, keeping the earliest document.
    """

    def assign_block(hash_col: str, count_col: str) -> Column:
        return F.pmod(
            F.xxhash64(hash_col), F.ceil(F.col(count_col) / STRETCHES_PER_BLOCK)
        )

    def explode_blocks(count_col: str) -> Column:
        return F.explode(
            F.sequence(F.lit(0), F.ceil(F.col(count_col) / STRETCHES_PER_BLOCK) - 1)
        )

    target = F.struct("doc_id", "text_hash", "start", "words", "is_open").alias("own")
    probes = segments.where("is_own").select(
        target, F.explode("circles.circle").alias("circle")
    )
    max_match_words = (
        F.ceil(F.max(F.length("own.words")) / 4 / rule.threshold)
        .cast("int")
        .alias("reach")
    )
    groups = materialize(
        probes.groupBy("circle").agg(F.count("*").alias("n_owns"), max_match_words)
    )
    members = segments.where("NOT is_own").selectExpr(
        "doc_id", "start", "words", "recurring", "inline(circles)"
    )
    members = join_materialized_lookup(members, groups, ["circle"]).selectExpr(
        "circle",
        "n_owns",
        "greatest(`first` - reach - recurring, 0) AS cut",
        "doc_id",
        "start + cut AS start",
        "substring(words, 4 * cut + 1, 4 * (`last` + reach + recurring - cut)) AS words",
    )
    members = members.withColumn("digest", F.unhex(F.md5("words")))
    distinct_sources = materialize(
        members.groupBy("circle", "n_owns", "digest").agg(F.min("doc_id").alias("id"))
    )
    earliest = distinct_sources.selectExpr("circle", "digest", "id AS doc_id")
    sources = join_materialized_lookup(members, earliest, earliest.columns, "semi")
    group_sizes = materialize(
        distinct_sources.groupBy("circle", "n_owns").agg(
            F.count("*").alias("n_sources")
        )
    )
    targets = join_materialized_lookup(probes, group_sizes, ["circle"]).select(
        "circle",
        "own",
        assign_block("own", "n_owns").alias("row"),
        explode_blocks("n_sources").alias("column"),
    )
    sources = join_materialized_lookup(
        sources.drop("n_owns"), group_sizes, ["circle"]
    ).select(
        "circle",
        F.struct("doc_id", "start", "words").alias("source"),
        explode_blocks("n_owns").alias("row"),
        assign_block("words", "n_sources").alias("column"),
    )
    n_pairs = (
        group_sizes.agg(F.sum(F.col("n_owns") * F.col("n_sources"))).first()[0] or 0
    )
    n_partitions = parallelism(segments) + n_pairs // PAIRS_PER_TASK
    block_keys = ["circle", "row", "column"]
    blocks = targets.unionByName(sources, allowMissingColumns=True).repartition(
        n_partitions, *block_keys
    )
    return blocks.groupBy(block_keys).agg(
        F.collect_list("own").alias("owns"),
        F.sort_array(F.collect_list("source")).alias("sources"),
    )


def _find_additional_passages(blocks: DataFrame, rule: PassageRule) -> DataFrame:
    """Search each block's earlier `sources` for passages matching uncovered words in `owns`."""
    schema = StructType.fromDDL(
        "doc_id long, text_hash long, start int, `end` int, "
        "source_id long, source_start int, source_end int, similarity double"
    )
    arrow_type = to_arrow_type(ArrayType(schema))
    trailing_words = rule.shingle_words - 1
    criteria = rule.width, rule.threshold

    def search_block(targets: pa.Array, sources: pa.Array) -> Iterator[tuple]:
        target_ids = targets.field("doc_id").to_pylist()
        source_ids = sources.field("doc_id").to_pylist()
        if not target_ids or not (
            n_earlier := bisect_left(source_ids, max(target_ids))
        ):
            return
        source_shingles = _shingle_lists(sources.field("words")[:n_earlier], rule)
        inverted_index = InvertedIndex(source_shingles)
        source_starts = sources.field("start").to_pylist()
        metadata = (
            targets.field(name).to_pylist()
            for name in ("text_hash", "start", "is_open")
        )
        target_rows = zip(
            target_ids,
            *metadata,
            _shingle_lists(targets.field("words"), rule),
            strict=True,
        )
        for doc_id, text_hash, target_offset, is_uncovered, shingles in target_rows:
            target = ShingleSpan(shingles, np.frombuffer(is_uncovered, bool), *criteria)
            for source_idx in inverted_index.worth_comparing(
                target, bisect_left(source_ids, doc_id)
            ):
                matches = find_similar_spans(
                    target.shingles,
                    source_shingles[source_idx],
                    *criteria,
                    target.is_open,
                )
                source_offset = source_starts[source_idx]
                for start, end, source_start, source_end, similarity in matches:
                    if target.is_open[start : end + trailing_words].any():
                        target.is_open[start : end + trailing_words] = False
                        source = (
                            source_ids[source_idx],
                            source_offset + source_start,
                            source_offset + source_end + trailing_words,
                        )
                        yield doc_id, text_hash, target_offset + start, target_offset + end + trailing_words, *source, similarity

    @F.arrow_udf(ArrayType(schema))
    def search(targets: pa.Array, sources: pa.Array) -> pa.Array:
        pairs = (
            (target_block.values, source_block.values)
            for target_block, source_block in zip(targets, sources, strict=True)
        )
        return pa.array([list(search_block(*pair)) for pair in pairs], arrow_type)

    # Deduplicate, since several blocks can find the same passage with different sources.
    passages = blocks.select(F.inline(search("owns", "sources")))
    passage_keys = schema.fieldNames()[:4]
    source = F.struct(schema.fieldNames()[4:])
    return (
        passages.groupBy(passage_keys)
        .agg(F.min(source).alias("source"))
        .select(*passage_keys, "source.*")
    )


def _drop_contained_passages(
    passages: DataFrame, longer_passages: DataFrame
) -> DataFrame:
    """Drop passages contained in a longer one in the same text and from the same source."""
    same_text = [
        F.col(f"a.{name}") == F.col(f"b.{name}") for name in ("doc_id", "text_hash")
    ]
    is_contained = F.expr(
        "a.source_id = b.source_id AND a.start >= b.start AND a.`end` <= b.`end`"
    )
    return passages.alias("a").join(
        longer_passages.alias("b"), [*same_text, is_contained], "anti"
    )


def _trim_documents(documents: DataFrame, rule: PassageRule) -> DataFrame:
    """Remove duplicate passages row by row, returning each input row as a `document` struct.

    Uses a native expression because Spark buffers in memory every row waiting on a Python UDF.
    """
    join_keys = ["doc_id", "text_hash"]
    passage_list = F.sort_array(F.collect_set(F.struct(*_PASSAGE_COLUMNS))).alias(
        "passages"
    )
    duplicates = stage(
        repeated_passages(documents, rule).groupBy(join_keys).agg(passage_list)
    )
    rows = nest_input_rows(
        documents, document_id(), F.xxhash64("text").alias("text_hash")
    )
    text = F.col("document.text")
    passages = F.col("passages")
    unchanged = F.struct(
        text.alias("text"), F.lit(0).cast("long").alias("removed_words")
    )
    trimmed = F.when(passages.isNull(), unchanged).otherwise(
        _remove_passage_words(text, passages)
    )
    # Unpack with a generator so that a downstream filter does not trim each text again.
    rows = join_materialized_lookup(rows, duplicates, join_keys, "left").select(
        "*", F.inline(F.array(trimmed))
    )
    return rows.select(
        "doc_id",
        F.col("document").withField("text", F.col("text")).alias("document"),
        "removed_words",
        F.coalesce("passages", F.array()).alias("passages"),
    )


def _remove_passage_words(text: Column, passages: Column) -> Column:
    """Return the trimmed `text` and `removed_words` count. `passages` must be sorted by `start`."""

    def remove_passages(words: Column) -> Column:
        def append_words_until(acc: Column, position: Column) -> Column:
            retained_words = F.slice(
                words, acc.reached + 1, F.greatest(position - acc.reached, F.lit(0))
            )
            return F.concat(acc.text, F.array_join(retained_words, "")).alias("text")

        def skip_passage(acc: Column, passage: Column) -> Column:
            cursor = F.greatest(acc.reached, passage.end)
            n_removed = acc.removed + cursor - F.greatest(acc.reached, passage.start)
            return build_state(
                append_words_until(acc, passage.start), n_removed, cursor
            )

        def finish(acc: Column) -> Column:
            return F.struct(
                append_words_until(acc, F.size(words)),
                acc.removed.alias("removed_words"),
            )

        leading_whitespace = F.regexp_extract(text, f"^{WHITESPACE_PATTERN}*", 0)
        initial_state = build_state(leading_whitespace, F.lit(0).cast("long"), F.lit(0))
        return F.aggregate(passages, initial_state, skip_passage, finish)

    def build_state(retained_text: Column, n_removed: Column, cursor: Column) -> Column:
        return F.struct(
            retained_text.alias("text"),
            n_removed.alias("removed"),
            cursor.alias("reached"),
        )

    # Bind the words to a lambda argument so they are extracted once rather than once per passage.
    return F.transform(
        F.array(
            F.regexp_extract_all(text, F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0)
        ),
        remove_passages,
    )[0]
