from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payscope import runtime
from payscope.llm import queries, records, substring_dedup
from payscope.llm.batches import lengths_to_offsets
from payscope.llm.compact_windows import find_similar_spans, build_compact_windows
from payscope.llm.partners import InvertedIndex, ShingleSpan, find_dense_ranges
from payscope.llm.shingles import ngram_hashes
from payscope.llm.substring_dedup import (
    drop_repeated_passages,
    repeated_passages,
    trim_passages,
)
from payscope.operators import joins
from payscope.runtime import create_local_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import corpora
from tests.llm.corpora import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    replace_words,
    make_text,
    make_texts_df,
    reference_words,
)

PASSAGE = make_text(1_000, 50)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(1, 12), max_size=40), min_size=1), st.integers(2, 9)
)
def test_compact_windows_match_sliding_window_minimums(sequences, width):
    values = np.array(
        [value for sequence in sequences for value in sequence], np.uint32
    )
    windows = build_compact_windows(
        values, lengths_to_offsets(list(map(len, sequences))), width
    )
    actual = {
        (index, start, sequences[index][centre])
        for index, centre, left, right in zip(*windows, strict=True)
        for start in range(centre - left, centre + right - width + 2)
    }
    assert actual == {
        (index, start, min(sequence[start : start + width]))
        for index, sequence in enumerate(sequences)
        for start in range(len(sequence) - width + 1)
    }


def test_keeps_duplicate_passage_only_in_first_document(spark):
    truncated_passage = PASSAGE.rpartition(" ")[0]
    long_text = make_text(3, 200_000)
    cases = {
        10: (f"{make_text(1, 30)} {PASSAGE} {make_text(2, 30)}", None, 0),
        20: (
            f"Intro:\n{PASSAGE.upper().replace(' ', '\t ')}\n\nafter é",
            "Intro:\nafter é",
            50,
        ),
        30: (f"{PASSAGE} {long_text} {PASSAGE}", f"{long_text} ", 100),
        40: (f"{make_text(4, 70)} {truncated_passage} {make_text(5, 70)}", None, 0),
        50: (f"{make_text(6, 80)} {make_text(6, 80)}", None, 0),
    } | {100 + n: (text, None, 0) for n, text in enumerate(EDGE_CASE_TEXTS * 2)}
    result = trim_passages(
        make_texts_df(spark, [(doc_id, text) for doc_id, (text, *_) in cases.items()])
    )
    expected = [
        (doc_id, trimmed or text, removed)
        for doc_id, (text, trimmed, removed) in cases.items()
    ]
    assert_same_rows(result.drop("passages"), expected)


def test_detects_lightly_edited_passage_but_not_heavily_edited_one(spark):
    first = make_text(1, 200)
    second = make_text(2, 200)
    edited = replace_words(first, 40, 120).replace("x120", "two words")
    texts = [
        first,
        second,
        f"{make_text(3, 25)} {edited}",
        replace_words(second, *range(0, 200, 12)),
    ]
    (match,) = (
        repeated_passages(make_texts_df(spark, enumerate(texts)))
        .drop("text_hash")
        .collect()
    )
    assert tuple(match) == pytest.approx((2, 25, 226, 0, 0, 200, 186 / 207))


def test_detects_exact_passage_in_heavily_edited_text(spark):
    original = make_text(1, 400)
    edited = replace_words(original, *range(0, 171, 10), *range(230, 400, 10))
    (match,) = repeated_passages(
        make_texts_df(spark, enumerate([original, edited]))
    ).collect()
    assert (
        150 < match.start <= 171 and 230 <= match.end < 250 and match.similarity >= 0.8
    )


def test_document_with_only_fragments_does_not_mask_duplicate(spark):
    words = PASSAGE.split()
    fragments = (
        f"{make_text(n, 60)} {' '.join(words[n : n + 9])}" for n in range(0, 46, 5)
    )
    texts = [f"intro {PASSAGE}", " ".join(fragments), f"{PASSAGE} outro"]
    result = repeated_passages(make_texts_df(spark, enumerate(texts))).drop("text_hash")
    assert_same_rows(result, [(2, 0, 50, 0, 1, 51, 1.0)])


def test_differently_edited_copies_both_match_original(spark):
    # Synthetic passages, each followed by two copies that are near-duplicates of it but not of each other.
    originals = [make_text(seed, 60) for seed in range(20)]
    texts = [
        text
        for source in originals
        for text in (source, replace_words(source, 20), replace_words(source, 40))
    ]
    result = repeated_passages(make_texts_df(spark, enumerate(texts))).drop("text_hash")
    assert_same_rows(
        result, [(n, 0, 60, n - n % 3, 0, 60, 51 / 61) for n in range(60) if n % 3]
    )


def test_finds_original_across_many_candidate_blocks(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(substring_dedup, "STRETCHES_PER_BLOCK", 4)
    # Synthetic edits, placed so that consecutive documents never share an edit position.
    texts = [PASSAGE, *(replace_words(PASSAGE, 5 + n * 7 % 40) for n in range(40))]
    result = trim_passages(make_texts_df(spark, enumerate(texts))).select(
        "doc_id", "removed_words"
    )
    assert_same_rows(result, [(n, 50 if n else 0) for n in range(41)])


def test_detects_exact_match_in_text_spliced_from_one_source(spark):
    words = make_text(1, 90).split()
    source = " ".join([*words[:55], make_text(2, 30), *words[51:]])
    result = repeated_passages(
        make_texts_df(spark, enumerate([source, " ".join(words)]))
    )
    assert_same_rows(result.drop("text_hash"), [(1, 0, 55, 0, 0, 55, 1.0)])


def test_matches_full_passage_across_insertions_and_deletions(spark):
    # Synthetic 90-word passages, with and without seven words inserted in the middle.
    base = [f"{make_text(n, 45)} {make_text(n + 1, 45)}" for n in (1, 3)]
    extended = [
        f"{make_text(n, 45)} {make_text(n + 10, 7)} {make_text(n + 1, 45)}"
        for n in (1, 3)
    ]
    texts = [base[0], extended[0], extended[1], base[1]]
    result = repeated_passages(make_texts_df(spark, enumerate(texts))).drop("text_hash")
    assert_same_rows(
        result, [(1, 0, 97, 0, 0, 90, 82 / 97), (3, 0, 90, 2, 0, 97, 82 / 97)]
    )


def test_passage_containing_widest_gap_is_not_split():
    source = np.arange(90, dtype=np.uint64)
    edited = source.copy()
    edited[np.r_[30:36, 66:71, 74:79, 82:87]] += 1_000
    assert list(find_similar_spans(edited, source, 46, 0.8)) == [
        (0, 66, 0, 66, 60 / 72)
    ]


def _mutate_words(words, positions, seed):
    mutated = words.copy()
    mutated[positions] = np.random.default_rng(seed).integers(
        10**6, 10**9, len(positions)
    )
    return mutated


def test_prunes_candidates_whose_gaps_rule_out_a_match():
    # Synthetic word hashes: over 80% of the shingles are shared, but the similarity is below 0.7.
    words = np.arange(1, 61, dtype=np.uint32)
    query_span = ShingleSpan(
        ngram_hashes(_mutate_words(words, [20, 40], 0), 5), np.ones(60, bool), 46, 0.8
    )
    candidates = [
        ngram_hashes(_mutate_words(words, [59], seed), 5) for seed in range(1, 200)
    ]
    assert not list(
        InvertedIndex(candidates).worth_comparing(query_span, len(candidates))
    )


@pytest.mark.parametrize("vocabulary", [3, 10, 10_000])
def test_candidate_pruning_preserves_word_coverage(vocabulary):
    rng = np.random.default_rng(vocabulary)

    def make_edited_shingles(words):
        for pos in rng.integers(0, len(words), rng.integers(0, 9)):
            inserted = np.roll(words, rng.integers(200))[: rng.choice([0, 1, 1, 2, 8])]
            words = np.r_[words[:pos], inserted, words[pos + rng.integers(0, 3) :]]
        return ngram_hashes(words, 5)

    for _ in range(60):
        words = rng.integers(0, vocabulary, rng.integers(70, 200)).astype(np.uint32)
        query, *candidates = (make_edited_shingles(words) for _ in range(12))
        expected = np.ones(len(query) + 4, bool)
        query_span = ShingleSpan(query, expected, 46, 0.8)
        for candidate in candidates[:9]:
            for start, end, *_ in find_similar_spans(query, candidate, 46, 0.8):
                expected[start : end + 4] = False
        for index in InvertedIndex(candidates).worth_comparing(query_span, 9):
            for start, end, *_ in find_similar_spans(
                query, candidates[index], 46, 0.8, query_span.is_open
            ):
                query_span.is_open[start : end + 4] = False
        assert query_span.is_open.tolist() == expected.tolist()


def test_hot_shingles_get_one_entry_instead_of_one_row_per_span(
    spark, without_broadcasts
):
    rows = [(n, n, np.arange(50, dtype=np.uint32).tobytes()) for n in range(5, 65)]
    spans_df = create_local_df(spark, rows, "doc_id long, span long, words binary")
    shared_df, hot_shingles = substring_dedup._shared_shingles(
        spans_df, substring_dedup.PassageRule()
    )
    assert shared_df.isEmpty() and hot_shingles[2:].T.tolist() == [[60, 5]] * 46


def test_hot_shingle_counts_are_preaggregated_per_task(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1_000)
    words_expr = f"X'{np.arange(50, dtype=np.uint32).tobytes().hex()}' AS words"
    spans_df = spark.range(-7, 2_993, 1, 3).selectExpr(
        "id AS doc_id", "id + 7 AS span", words_expr
    )
    map_in_arrow = type(spans_df).mapInArrow
    mapped_dfs = []

    def spy_map_in_arrow(*args):
        mapped_dfs.append(map_in_arrow(*args))
        return mapped_dfs[-1]

    monkeypatch.setattr(type(spans_df), "mapInArrow", spy_map_in_arrow)
    _, hot_shingles = substring_dedup._shared_shingles(
        spans_df, substring_dedup.PassageRule()
    )
    assert (
        hot_shingles[2:].T.tolist() == [[3_000, -7]] * 46
        and len(set(hot_shingles[1])) == 1
    )
    assert mapped_dfs[-1].count() == 3 * 46


def _find_dense_run_starts(is_shared, is_first, width):
    prefix_scores = lengths_to_offsets(np.where(is_shared, 1, -4 * is_first))
    return {
        start
        for first in np.flatnonzero(is_shared)
        for last in np.flatnonzero(is_shared)
        if prefix_scores[last + 1] >= prefix_scores[first]
        for start in range(first, last - width + 2)
    }


def test_batched_dense_ranges_match_per_span_reference():
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets(rng.integers(0, 40, 200))
    is_shared, is_first = rng.random((2, offsets[-1])) < 0.75
    starts, ends = find_dense_ranges(is_shared, is_first, offsets, 8, 0.8)
    assert [
        pos for start, end in zip(starts, ends) for pos in range(start, end - 7)
    ] == [
        start + pos
        for start, end in pairwise(offsets)
        for pos in sorted(
            _find_dense_run_starts(is_shared[start:end], is_first[start:end], 8)
        )
    ]


def test_skips_most_frequent_shingle_groups_while_they_cannot_form_a_match():
    rng = np.random.default_rng(0)
    for _ in range(40):
        group_ids = rng.integers(0, 50, 40).repeat(rng.integers(1, 4, 40))
        query_span = ShingleSpan(
            rng.integers(0, 99, len(group_ids)),
            rng.random(len(group_ids) + 4) < 0.1,
            8,
            0.8,
        )
        frequencies = group_ids // 5
        required = []
        skipped = []
        for group_id in sorted(set(group_ids[frequencies > 0]), reverse=True):
            skip_mask = np.isin(group_ids, [*skipped, group_id])
            starts = _find_dense_run_starts(skip_mask, query_span.is_first, 8)
            covers_unmatched_word = any(
                query_span.is_open[start : start + 12].any() for start in starts
            )
            (required if covers_unmatched_word else skipped).append(group_id)
        assert query_span.needed_circles(group_ids, frequencies) == required


def test_map_buckets_colocates_keys_and_scales_with_record_count(spark, monkeypatch):
    monkeypatch.setattr(records, "RECORDS_PER_BUCKET", 100)
    df = spark.range(20_000).selectExpr("xxhash64(id % 5000) AS key")
    schema = df.selectExpr("key AS records", "key AS keys").schema
    buckets_df = records.map_buckets(
        df,
        lambda batch: [batch["key"].to_numpy()],
        np.dtype([("key", "i8")]),
        ["key"],
        20_000,
        lambda bucket: [[len(bucket)], [len(set(bucket["key"]))]],
        schema,
    )
    sizes, key_counts = np.array(collect_rows(buckets_df)).T
    assert (sizes.sum(), key_counts.sum()) == (20_000, 5_000) and sizes.max() < 200


def test_hash_count_is_derived_from_false_negative_rate():
    rule_cls = substring_dedup.PassageRule
    rules = (
        rule_cls(),
        rule_cls(miss_chance=1e-7),
        rule_cls(threshold=0.5),
        rule_cls(threshold=1),
    )
    assert [rule.hashes for rule in rules] == [6, 11, 14, 2]
    with pytest.raises(ValueError, match="hash functions"):
        rule_cls(threshold=0.5, miss_chance=1e-7)


def test_low_false_negative_rate_finds_all_min_length_passages_at_threshold(spark):
    # Synthetic passages, each followed by a copy with one word changed.
    texts = [
        text
        for n in range(2_000)
        for text in (make_text(n, 50), replace_words(make_text(n, 50), 25))
    ]
    rule = substring_dedup.PassageRule(miss_chance=1e-7)
    result = repeated_passages(make_texts_df(spark, enumerate(texts)), rule)
    expected = [(n, 0, 50) for n in range(1, 4_000, 2)]
    assert_same_rows(result.select("doc_id", "start", "end"), expected)


def test_periodic_text_is_trimmed_as_one_passage(spark):
    result = trim_passages(
        make_texts_df(spark, enumerate(["la di " * 40, "so " + "la di " * 5_000]))
    )
    assert_same_rows(
        result.drop("passages"), [(0, "la di " * 40, 0), (1, "so ", 10_000)]
    )


def test_frequent_passage_matches_are_chained_across_ranges(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(substring_dedup, "WINDOWS_PER_RANGE", 3)
    passage_doc_ids = [n for n in range(90) if not 40 <= n < 60]
    texts = [
        f"{make_text(n, 20)} {PASSAGE * (n in passage_doc_ids)} {make_text(n + 100, 9)}"
        for n in range(90)
    ]
    result = repeated_passages(make_texts_df(spark, enumerate(texts)))
    duplicates_df = result.select("doc_id", "start", "end").distinct()
    assert_same_rows(duplicates_df, [(n, 20, 70) for n in passage_doc_ids[1:]])
    pairs = collect_rows(result.select("source_id", "doc_id"))
    assert set(pairwise(passage_doc_ids)) <= set(pairs) and len(pairs) < 1.5 * len(
        passage_doc_ids
    )


def test_hot_window_key_in_few_documents_is_split_into_ranges(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(substring_dedup, "WINDOWS_PER_RANGE", 200)
    windows_df = spark.range(4_000).selectExpr(
        "7L AS key", "id DIV 20 AS doc_id", "id % 20 AS start"
    )
    matches_df = substring_dedup._with_source(windows_df)
    result = matches_df.select("doc_id", "start", "source.doc_id")
    assert_same_rows(result, [(n // 20, n % 20, n // 20 - 1) for n in range(20, 4_000)])
    assert (
        max(count for _, count in collect_rows(matches_df.groupBy("range").count()))
        < 1_000
    )


def test_staged_windows_are_deleted_before_shared_shingle_search(
    spark, monkeypatch, tmp_path
):
    shared_shingles = substring_dedup._shared_shingles
    staged_columns = set()

    def spy_shared_shingles(*args):
        for file in tmp_path.rglob("*.parquet"):
            staged_columns.update(pq.read_schema(file).names)
        return shared_shingles(*args)

    monkeypatch.setattr(substring_dedup, "_shared_shingles", spy_shared_shingles)
    monkeypatch.setattr(runtime, "shared_folder", lambda _: str(tmp_path))
    assert (
        repeated_passages(make_texts_df(spark, enumerate([PASSAGE] * 2))).count() == 1
    )
    assert "words" in staged_columns and "centre" not in staged_columns


def test_drops_fully_trimmed_documents_and_preserves_columns(spark):
    unchanged = [(1, PASSAGE), (1, PASSAGE), (None, PASSAGE), (4, None), (5, "")]
    rows = [*unchanged, (2, f" {PASSAGE}\n"), *[(3, f"{PASSAGE} tail")] * 2]
    result = drop_repeated_passages(
        corpora.with_clashing_columns(make_texts_df(spark, rows))
    )
    assert result.columns == ["doc_id", "text", *CLASHING_NAMES]
    assert_same_rows(
        result, [(*row, *CLASHING_NAMES) for row in [*unchanged, *[(3, "tail")] * 2]]
    )


def test_trimming_splits_text_once_without_python_udfs(spark, monkeypatch):
    # Synthetic overlapping, nested and adjacent passages in a text with every kind of whitespace.
    text = "\n a\tb\u00a0c\r\n🙂\x0b\x0cd  e\x85 f\u2028 g "
    cases = [
        ([], text, 0),
        ([(0, 1), (6, 7)], "\n b\u00a0c\r\n🙂\x0b\x0cd  e\x85 f\u2028 ", 2),
        ([(1, 5), (2, 3), (4, 6)], "\n a\tg ", 5),
        ([(3, 4), (2, 3), (5, 6)], "\n a\tb\u00a0c\r\ne\x85 g ", 3),
    ]
    texts_df = make_texts_df(spark, enumerate([text] * len(cases)))
    rows = [
        (n, *span, -1, *span, 1.0)
        for n, (spans, *_) in enumerate(cases)
        for span in spans
    ]
    source_schema = (
        "source_id long, source_start int, source_end int, similarity double"
    )
    passages_df = create_local_df(
        spark, rows, f"doc_id long, start int, `end` int, {source_schema}"
    )
    passages_df = passages_df.join(
        texts_df.selectExpr("doc_id", "xxhash64(text) AS text_hash"), "doc_id"
    )
    monkeypatch.setattr(substring_dedup, "repeated_passages", lambda *_: passages_df)
    expected = [(n, trimmed, removed) for n, (_, trimmed, removed) in enumerate(cases)]
    assert_same_rows(trim_passages(texts_df).drop("passages"), expected)
    plan = (
        drop_repeated_passages(texts_df)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert "EvalPython" not in plan and plan.count("regexp_extract_all(") == 1


def test_empty_input_produces_no_passages(spark):
    assert trim_passages(make_texts_df(spark, [])).isEmpty()


def test_report_removes_all_duplicates_found_by_brute_force(spark, larger_sample_dir):
    documents_df = spark.read.parquet(f"{larger_sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    words_by_doc = {
        doc_id: reference_words(text)
        for doc_id, text in sorted(collect_rows(documents_df))
    }
    first_doc_by_hash = {}
    duplicated = set()
    removed = set()
    for doc_id, tokens in words_by_doc.items():
        for start in range(len(tokens) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(tokens[start : start + 50])), doc_id
                )
                < doc_id
            ):
                duplicated.update((doc_id, pos) for pos in range(start, start + 50))
    for row in queries.trimmed_passages(spark, larger_sample_dir).collect():
        assert (
            len(reference_words(row.text))
            == len(words_by_doc[row.doc_id]) - row.removed_words
        )
        for start, end, source_id, source_start, source_end, similarity in row.passages:
            tokens = corpora.reference_shingles(words_by_doc[row.doc_id][start:end])
            source_tokens = corpora.reference_shingles(
                words_by_doc[source_id][source_start:source_end]
            )
            assert source_id < row.doc_id
            assert (
                similarity
                == len(tokens & source_tokens) / len(tokens | source_tokens)
                >= 0.8
            )
            removed.update((row.doc_id, pos) for pos in range(start, end))
    assert duplicated and duplicated <= removed
