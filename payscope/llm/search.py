"""Exact top-k inner product search with term-at-a-time scoring.

A sparse row is an `id` with arrays of `terms` and integer `weights`. Queries are partitioned into
blocks and candidates into shards, each of bounded size, so neither side is broadcast. Each task
builds posting lists for its shard, accumulates them into dense score arrays and selects the top k
per query. Spark then merges the partial results.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.runtime import stage

# Target number of entries per query block and per candidate shard.
BLOCK_ENTRIES = 2**20
SHARD_ENTRIES = 2**18

# Number of scores accumulated per batch, small enough to fit in the CPU cache.
_SCORES = 2**17


class Entries(NamedTuple):
    """The non-zero entries of sparse rows in coordinate (COO) format: row, term and weight."""

    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Entries":
        return Entries(*(column[indices] for column in self))


def quantize_vectors(
    vectors: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Convert dense vectors to sparse rows, with `floor(scale * x)` as each dimension's weight.

    Vectors that are null or contain a null, NaN or infinity are dropped.
    """
    vector = F.col(vector_column).cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return vectors.filter(is_finite).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(vector, lambda _, i: i.cast("long")).alias("terms"),
        F.transform(vector, lambda x: F.floor(x * scale)).alias("weights"),
    )


def find_top_k_matches(
    queries: DataFrame, candidates: DataFrame, k: int, skip_own_id: bool = True
) -> DataFrame:
    """Return `query_id`, `rank`, `id` and `score` for up to `k` top candidates per query.

    Ties go to the smaller id. Missing terms and null weights count as 0, so rows may differ in
    length or be empty, and duplicate terms are summed. Rows with a null id or a null array are
    dropped. Duplicate ids are returned once, with their highest score. Other columns are ignored.
    Raises OverflowError if the weights are large enough that a score could exceed 63 bits.
    """
    queries = _clean_sparse_rows(queries)
    candidates = _clean_sparse_rows(candidates)
    n_blocks = _partition_count(queries, BLOCK_ENTRIES)
    n_shards = _partition_count(candidates, SHARD_ENTRIES)
    query_blocks = queries.withColumns(
        {
            "block": _hash_partition_id(n_blocks),
            "shard": _explode_partition_ids(n_shards),
        }
    )
    candidate_shards = candidates.withColumns(
        {
            "block": _explode_partition_ids(n_blocks),
            "shard": _hash_partition_id(n_shards),
        }
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard.sort_by("id"), k, skip_own_id)

    cogrouped = query_blocks.groupBy("block", "shard").cogroup(
        candidate_shards.groupBy("block", "shard")
    )
    matches = cogrouped.applyInArrow(search, "query_id long, id long, score long")
    matches = matches.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return matches.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


def _clean_sparse_rows(rows: DataFrame) -> DataFrame:
    pairs = F.arrays_zip("terms", "weights").cast(
        "array<struct<term long, weight long>>"
    )
    entries = F.filter(
        pairs, lambda entry: entry.term.isNotNull() & (entry.weight != 0)
    )
    sparse_df = rows.select(F.col("id").cast("long"), entries.alias("entries"))
    return stage(sparse_df.dropna().distinct())


def _partition_count(rows: DataFrame, entries_per_partition: int) -> int:
    n_entries = rows.agg(F.sum(F.array_size("entries") + 1)).first()[0] or 1
    return math.ceil(n_entries / entries_per_partition)


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    query_ids = block["id"].to_numpy()
    row_ids = shard["id"].to_numpy()
    matches = [np.empty((3, 0), np.int64)]
    if len(query_ids) and len(row_ids):
        queries = _to_sparse_entries(block)
        postings = _to_sparse_entries(shard)
        dtype = _score_dtype(queries, postings)
        postings = postings.take(np.argsort(postings.terms, kind="stable"))
        postings = postings._replace(weights=postings.weights.astype(dtype))
        ids, first_idx = np.unique(row_ids, return_index=True)
        batch_size = max(_SCORES // len(row_ids), 1)
        for start, end in pairwise(
            [*range(0, len(query_ids), batch_size), len(query_ids)]
        ):
            batch = queries.take(slice(*np.searchsorted(queries.rows, [start, end])))
            scores = np.zeros((len(row_ids), end - start), dtype)
            _accumulate_scores(
                scores, batch._replace(rows=batch.rows - start), postings
            )
            if len(ids) < len(row_ids):
                scores = np.maximum.reduceat(scores, first_idx)
            for query_id, query_scores in zip(
                query_ids[start:end], scores.T.copy(), strict=True
            ):
                top_k = _top_k_indices(query_scores, k + 1)
                top_k = (top_k[ids[top_k] != query_id] if skip_own_id else top_k)[:k]
                matches.append(
                    np.stack(
                        [np.full(len(top_k), query_id), ids[top_k], query_scores[top_k]]
                    )
                )
    return pa.table(list(np.concatenate(matches, axis=1)), ["query_id", "id", "score"])


def _to_sparse_entries(rows: pa.Table) -> Entries:
    """Return entries sorted by row, summing the weights of duplicate terms within each row."""
    lists = rows["entries"].combine_chunks()
    columns = (lists.value_parent_indices(), *lists.flatten().flatten())
    entries = Entries(*(column.to_numpy() for column in columns))
    entries = entries.take(np.lexsort((entries.terms, entries.rows)))
    is_first = (np.diff(entries.rows, prepend=-1) != 0) | (
        np.diff(entries.terms, prepend=0) != 0
    )
    first_idx = np.flatnonzero(is_first)
    return entries.take(first_idx)._replace(
        weights=np.add.reduceat(entries.weights, first_idx)
    )


def _score_dtype(queries: Entries, postings: Entries) -> type:
    """Return int32 if every score and weight is guaranteed to fit, otherwise int64."""
    max_l1_norm = np.bincount(queries.rows, np.abs(queries.weights.astype(float))).max(
        initial=1
    )
    score_bound = max_l1_norm * np.abs(postings.weights.astype(float)).max(initial=1)
    if score_bound >= 2**63:
        raise OverflowError("The weights are too large for exact 64-bit scores")
    return np.int32 if score_bound < 2**31 else np.int64


def _accumulate_scores(scores: np.ndarray, queries: Entries, postings: Entries) -> None:
    """Update `scores` in place, scanning each term's posting list once per batch of queries."""
    terms, term_idx = np.unique(queries.terms, return_inverse=True)
    weights = np.zeros((len(terms), scores.shape[1]), scores.dtype)
    weights[term_idx, queries.rows] = queries.weights
    starts, ends = (
        np.searchsorted(postings.terms, terms, side) for side in ("left", "right")
    )
    for start, end, query_weights in zip(starts, ends, weights, strict=True):
        posting_list = postings.take(slice(start, end))
        scores[posting_list.rows] += np.multiply.outer(
            posting_list.weights, query_weights
        )


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the top scores without a full sort. Ties go to the lower index."""
    cutoff = (
        np.partition(scores, -count)[-count] if len(scores) > count else scores.min()
    )
    above = np.flatnonzero(scores > cutoff)
    tied = np.flatnonzero(scores == cutoff)
    return np.concatenate([above[np.argsort(-scores[above], kind="stable")], tied])[
        :count
    ]
