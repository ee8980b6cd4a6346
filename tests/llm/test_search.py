import math
import random
from collections import Counter

import pytest
from pyspark.errors import PythonException

from payscope.llm import queries, search
from payscope.llm.search import quantize_vectors, find_top_k_matches
from payscope.llm.statements import NEAREST_VECTORS_SQL
from payscope.runtime import create_local_df
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpora import with_clashing_columns

SPARSE_SCHEMA = "id long, terms array<long>, weights array<long>"


def reference_matches(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> list[tuple]:
    expected = []
    for query_id, *query in query_rows:
        weights, best_scores = Counter(), {}
        for term, weight in zip(*query, strict=True):
            weights[term] += weight
        for row_id, *row in candidate_rows:
            score = sum(
                weights[term] * weight for term, weight in zip(*row, strict=True)
            )
            best_scores[row_id] = max(score, best_scores.get(row_id, score))
        best_scores.pop(query_id, None)
        ranked = sorted(best_scores.items(), key=lambda match: (-match[1], match[0]))[
            :k
        ]
        expected += [(query_id, rank, *match) for rank, match in enumerate(ranked, 1)]
    return expected


@pytest.mark.parametrize("in_blocks", [False, True])
def test_top_k_matches_brute_force_search(spark, monkeypatch, in_blocks):
    if in_blocks:
        monkeypatch.setattr(search, "BLOCK_ENTRIES", 50)
        monkeypatch.setattr(search, "SHARD_ENTRIES", 100)
        monkeypatch.setattr(search, "_SCORES", 100)
    rng = random.Random(0)
    sizes = [rng.randint(0, 6) for _ in range(220)]
    vectors = [
        (rng.choices(range(-9, 9), k=n), rng.choices(range(-2, 3), k=n)) for n in sizes
    ]
    rows = [(n % 200, *vector) for n, vector in enumerate(vectors)]
    null_rows = [(None, [1], [9]), (900, None, None)]
    queries_df, candidates_df = (
        with_clashing_columns(
            create_local_df(spark, [*subset, *subset[:3], *null_rows], SPARSE_SCHEMA)
        )
        for subset in (rows[:40], rows)
    )
    assert_same_rows(
        find_top_k_matches(queries_df, candidates_df, k=5),
        reference_matches(rows[:40], rows, 5),
    )


def test_scores_are_exact_beyond_double_precision(spark):
    large_weight = 2**30 + 1
    df = create_local_df(
        spark,
        [(1, [0], [large_weight]), (2, [0], [-large_weight]), (3, [], [])],
        SPARSE_SCHEMA,
    )
    result = find_top_k_matches(df.filter("id = 1"), df, k=5, skip_own_id=False)
    assert sorted(collect_rows(result)) == [
        (1, 1, 1, large_weight**2),
        (1, 2, 3, 0),
        (1, 3, 2, -(large_weight**2)),
    ]


def test_score_overflow_raises(spark):
    df = create_local_df(spark, [(1, [0], [2**40]), (2, [0], [2**40])], SPARSE_SCHEMA)
    with pytest.raises(PythonException, match="too large"):
        find_top_k_matches(df, df, k=1).collect()


def test_empty_queries_or_candidates_produce_no_matches(spark):
    df = create_local_df(spark, [(1, [0], [1])], SPARSE_SCHEMA)
    assert find_top_k_matches(df, df.limit(0), 5).isEmpty()
    assert find_top_k_matches(df.limit(0), df, 5).isEmpty()


def test_quantization_floors_values_and_drops_invalid_vectors(spark):
    vectors = [
        [0.5, -0.001],
        [],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf, 1.0],
    ]
    df = create_local_df(spark, enumerate(vectors), "key long, vector array<float>")
    assert_same_rows(
        quantize_vectors(df, "key", "vector", 256),
        [(0, [0, 1], [128, -1]), (1, [], [])],
    )


def test_report_matches_reference_sql(spark, larger_sample_dir):
    result = queries.nearest_vectors(spark, larger_sample_dir)
    assert_matches_sql(result, NEAREST_VECTORS_SQL, larger_sample_dir)
