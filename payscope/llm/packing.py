"""Pack documents into training sequences with few splits and little padding.

Chunks are hashed into partitions of bounded size, and each partition is packed with best-fit
decreasing. A lower bound then either proves its sequence count optimal or gives an optimality gap.
Partitions with a gap are paired: the chunks of their underfilled sequences are repacked together,
and the result is split between them if it is better. This repeats with new pairs until the sequence
count stops decreasing. These steps shuffle only chunk lengths, not tokens.
"""

import itertools
import math
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.llm.batches import (
    to_binary_array,
    chunk_lists,
    map_text_batches,
    parent_indices,
    positions,
)
from payscope.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from payscope.llm.documents import nest_input_rows, document_id
from payscope.llm.tokenizing import shared_encoder
from payscope.operators.joins import join_materialized_lookup
from payscope.runtime import scratch_tables, stage

# Encoding uses many times the memory of the input text, on top of each worker's tokenizer.
_ENCODE_BATCH_BYTES = 2**19

_PLACEMENT_COLUMNS = ("sequence_id", "offset", "partition", "partition_gap")
_PACKED_SCHEMA = (
    "row long, draw long, length long, partition long, "
    "sequence_id long, offset long, partition_gap long"
)


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, capacity: int = 2_048, end_id: int = 0
) -> DataFrame:
    """Tokenize whole texts, append `end_id`, and split only those that exceed `capacity`.

    Returns `doc_id`, `piece`, `start`, `length`, and the `ids` as little-endian 32-bit integers. A
    null or empty text yields one chunk containing only `end_id`. Every row is processed, so
    duplicate rows give duplicate chunks and a null id stays null. Other columns are ignored.
    """
    encode = shared_encoder(documents.sparkSession, tokenizer_path)

    def chunk_batch(rows: pa.RecordBatch) -> list:
        tokens = encode(rows["text"]).ended_with(end_id)
        chunk_offsets, doc_offsets = chunk_lists(tokens.offsets, capacity)
        chunk_index = positions(0, np.diff(doc_offsets))
        ids = to_binary_array(tokens.ids.astype("<u4"), chunk_offsets)
        return [
            rows["doc_id"].take(parent_indices(doc_offsets)),
            chunk_index,
            chunk_index * capacity,
            np.diff(chunk_offsets),
            ids,
        ]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_text_batches(
        documents.select(document_id(), "text"),
        chunk_batch,
        schema,
        _ENCODE_BATCH_BYTES,
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = 2_048,
    partition_pieces: int = 32_768,
    exchanges: int | None = None,
) -> DataFrame:
    """Add `sequence_id` and `offset` to chunks that have `doc_id`, `piece` and `length` columns.

    Also adds `partition` and `partition_gap`, the partition's sequence count minus its lower bound,
    where 0 proves it optimal. These four columns are overwritten if present; others are preserved.
    Ties are broken by a hash of `doc_id` and `piece`, so input partitioning does not affect the
    result. Repacking continues while it reduces the sequence count, up to `exchanges` rounds if set.
    """
    chunk_hash = F.xxhash64("doc_id", "piece").alias("draw")
    rows = nest_input_rows(
        chunks.drop(*_PLACEMENT_COLUMNS), chunk_hash, F.col("length").cast("long")
    )
    rows = stage(rows.withColumn("row", F.monotonically_increasing_id()))
    n_partitions = max(1, math.ceil(rows.count() / partition_pieces))

    def pack(partition: pd.DataFrame) -> pd.DataFrame:
        return _pack_partition(partition, capacity)

    def repack(pair: pd.DataFrame) -> pd.DataFrame:
        return _repack_partition_pair(pair.drop(columns="pair"), capacity)

    with scratch_tables(chunks.sparkSession) as store:
        partitioned = rows.drop("document").withColumn(
            "partition", F.pmod("draw", F.lit(n_partitions))
        )
        packed = store(
            partitioned.groupBy("partition").applyInPandas(pack, _PACKED_SCHEMA)
        )
        optimal_dfs, n_previous_sequences = [], math.inf
        for iteration in itertools.islice(
            itertools.count(), exchanges if n_partitions > 1 else 0
        ):
            sequences = packed.where(F.col("offset") == 0)
            sequence_counts = store(
                sequences.groupBy("partition", "partition_gap").count()
            )
            has_gap = F.col("partition_gap") > 0
            totals = (
                F.sum("count"),
                F.sum(F.when(has_gap, F.col("count"))),
                F.count_if(has_gap),
            )
            n_sequences, n_gap_sequences, n_gap_partitions = sequence_counts.agg(
                *totals
            ).first()
            if n_gap_partitions < 2 or n_sequences == n_previous_sequences:
                break
            optimal_dfs.append(packed.where(~has_gap))
            pairs = _pair_partitions(
                sequence_counts.where(has_gap), n_gap_partitions, iteration
            )
            paired = packed.join(F.broadcast(pairs), "partition")
            packed = store(paired.groupBy("pair").applyInPandas(repack, _PACKED_SCHEMA))
            n_previous_sequences = n_gap_sequences
        placements = stage(
            reduce(DataFrame.union, optimal_dfs, packed).select(
                "row", *_PLACEMENT_COLUMNS
            )
        )
    return join_materialized_lookup(rows, placements, ["row"]).select(
        "document.*", *_PLACEMENT_COLUMNS
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's `ids`, with the `doc_ids` and `offsets` an attention mask needs."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    grouped = packed.groupBy("sequence_id").agg(sorted_chunks).withColumn("ids", ids)
    return grouped.selectExpr(
        "sequence_id", "ids", "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )


def _pair_partitions(partitions: DataFrame, count: int, iteration: int) -> DataFrame:
    """Assign a `pair` to `count` partitions, seeded by `iteration`. Any leftover joins pair 0."""
    window = Window.orderBy(F.xxhash64("partition", F.lit(iteration)), "partition")
    pair_id = (F.row_number().over(window) - 1) % (count // 2)
    return partitions.select("partition", pair_id.alias("pair"))


def _pack_partition(partition: pd.DataFrame, capacity: int) -> pd.DataFrame:
    if not partition["length"].between(1, capacity).all():
        raise ValueError(f"Every piece must have 1 to {capacity} tokens")
    ordered = partition.sort_values(["draw", "row"])
    return _finalize_packing(
        ordered, best_fit_decreasing(ordered["length"].to_numpy(), capacity), capacity
    )


def _repack_partition_pair(pair: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Repack the underfilled sequences of paired partitions and redistribute them round-robin."""
    pair = pair.sort_values(["draw", "row"])
    is_underfilled = pair.groupby("sequence_id")["length"].transform("sum") < capacity
    underfilled = pair[is_underfilled]
    bins = best_fit_decreasing(underfilled["length"].to_numpy(), capacity)
    if len(np.unique(bins)) >= underfilled["sequence_id"].nunique():
        return pair
    partition_ids = np.unique(pair["partition"])
    pair.loc[is_underfilled, "partition"] = partition_ids[bins % len(partition_ids)]
    pair.loc[is_underfilled, "sequence_id"] = -1 - bins
    partitions = (part for _, part in pair.groupby("partition"))
    return pd.concat(
        _finalize_packing(part, part["sequence_id"].to_numpy(), capacity)
        for part in partitions
    )


def _finalize_packing(
    partition: pd.DataFrame, bins: np.ndarray, capacity: int
) -> pd.DataFrame:
    """Assign sequence ids and chunk offsets, and compute the partition's optimality gap."""
    unique_bins, bin_indices = np.unique(bins, return_inverse=True)
    lengths = partition["length"]
    return partition.assign(
        sequence_id=partition["partition"] * 2**32 + bin_indices,
        offset=lengths.groupby(bin_indices).cumsum() - lengths,
        partition_gap=len(unique_bins)
        - bin_count_lower_bound(lengths.to_numpy(), capacity),
    )
