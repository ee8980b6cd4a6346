import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from payscope.llm import near_dedup, queries
from payscope.llm.components import connected_components
from payscope.llm.min_max_hash import compute_signature
from payscope.llm.near_dedup import (
    SimilarityRule,
    drop_near_duplicates,
    find_duplicate_groups,
)
from payscope.llm.shingles import permutation_multipliers
from payscope.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from payscope.runtime import create_local_df
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm import corpora
from tests.llm.corpora import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    replace_words,
    make_text,
    make_texts_df,
)


def reference_groups(texts: list[str | None], percent: int) -> list[tuple]:
    shingle_sets = [
        corpora.reference_shingles(corpora.reference_words(text)) for text in texts
    ]
    labels = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= percent * (
            len(left) + len(right) - len(left & right)
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingle_sets[n]), label, label == n) for n, label in enumerate(labels)
    ]


def make_variants(count: int, max_edits: int) -> list[str]:
    rng = random.Random(count)
    original = make_text(0, 150)
    edits = (rng.sample(range(150), rng.randint(1, max_edits)) for _ in range(count))
    return [
        replace_words(original, *positions, mark=f"v{n}")
        for n, positions in enumerate(edits)
    ]


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_all_pairs_reference(spark, percent):
    words = make_text(1, 400).split()
    long_text = make_text(2, 60_000)
    chain = [" ".join(words[start : start + 100]) for start in range(0, 280, 7)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "two words",
        *chain,
        *make_variants(60, 4),
        long_text,
        replace_words(long_text, 59_000),
    ]
    random.Random(0).shuffle(texts)
    groups_df = find_duplicate_groups(
        make_texts_df(spark, enumerate(texts)), SimilarityRule(percent / 100)
    )
    assert_same_rows(groups_df, reference_groups(texts, percent))


def test_similarity_threshold_is_inclusive(spark):
    texts = [make_text(1, 104), make_text(1, 89), make_text(2, 104), make_text(2, 88)]
    groups_df = find_duplicate_groups(
        make_texts_df(spark, enumerate(texts)), SimilarityRule(0.85)
    )
    assert_same_rows(
        groups_df.drop("kept"), [(0, 100, 0), (1, 85, 0), (2, 100, 2), (3, 84, 3)]
    )


def test_splitting_oversized_buckets_preserves_groups(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(near_dedup, "BLOCK_LOAD", 2_000)
    boilerplate = [
        f"{make_text(5, 90)} {make_text(100 + n // 2, 25 + n % 2)}" for n in range(31)
    ]
    texts = [*make_variants(70, 3), *boilerplate, *[make_text(6, 30)] * 50]
    groups_df = find_duplicate_groups(
        make_texts_df(spark, enumerate(texts)), SimilarityRule(0.85)
    )
    assert_same_rows(groups_df, reference_groups(texts, 85))


def test_near_duplicates_and_boilerplate_skip_cross_block_comparisons(
    spark, monkeypatch
):
    def confirm_spy(candidates_df, *args):
        row_counts.append(candidates_df.count())
        return original_confirm(candidates_df, *args)

    row_counts = []
    original_confirm = near_dedup._confirm
    monkeypatch.setattr(near_dedup, "BLOCK_LOAD", 4_000)
    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    texts = [
        *make_variants(200, 1),
        *(f"{make_text(5, 90)} {make_text(100 + n, 30)}" for n in range(200)),
    ]
    groups_df = find_duplicate_groups(make_texts_df(spark, enumerate(texts)))
    assert groups_df.filter("kept").count() == 201 and row_counts[1:] == [0]


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text, other = make_text(1, 100), make_text(2, 9)
    expected = [(-3, text), (5, other), (6, None), (7, None), (None, text)]
    df = make_texts_df(
        spark, [*expected, (4, replace_words(text, 99).upper()), (-3, text), (5, other)]
    )
    result = drop_near_duplicates(corpora.with_clashing_columns(df))
    assert result.columns == ["doc_id", "text", *CLASHING_NAMES]
    assert_same_rows(result, [(*row, *CLASHING_NAMES) for row in expected])


def test_rows_with_same_id_are_treated_as_one_document(spark):
    text = make_text(1, 100)
    rows = [(1, text), (2, replace_words(text, 99)), (2, None), (2, "other words")]
    expected = [(1, 96, 1, True), (2, 96, 1, False), (2, 0, 1, False), (2, 1, 1, False)]
    assert_same_rows(find_duplicate_groups(make_texts_df(spark, rows)), expected)


def test_empty_input_returns_no_groups(spark):
    assert find_duplicate_groups(make_texts_df(spark, [])).isEmpty()


def test_near_duplicate_groups_match_reference_sql(spark, larger_sample_dir):
    result = queries.near_duplicate_groups(spark, larger_sample_dir)
    assert_matches_sql(result, NEAR_DUPLICATE_GROUPS_SQL, larger_sample_dir)


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    hashes = np.random.default_rng(0).integers(0, 2**63, 5_000, dtype=np.uint64)
    multipliers = permutation_multipliers(4_000, seed=0)
    matches = compute_signature(hashes[:4_000], multipliers) == compute_signature(
        hashes[1_000:], multipliers
    )
    assert matches.mean(axis=0) == pytest.approx([0.6, 0.6], abs=0.03)


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(100, 140)),
        (7_000, 7_000),
    ]
    components = dict(
        collect_rows(
            connected_components(create_local_df(spark, edges, "a long, b long"))
        )
    )
    assert components == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 140), 500], 100
    )
