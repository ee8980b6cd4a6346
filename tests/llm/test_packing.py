import zlib

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from payscope.llm import packing, queries
from payscope.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from payscope.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from payscope.runtime import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text,
    make_texts_df,
    with_clashing_columns,
)


def min_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    options = [
        (*loads[:n], load + first, *loads[n + 1 :])
        for n, load in enumerate((*loads, 0))
    ]
    return min(
        min_bin_count(rest, capacity, option)
        for option in options
        if max(option) <= capacity
    )


def assert_gapless(packed: pd.DataFrame, capacity: int) -> None:
    ordered = packed.sort_values("offset")
    ends = ordered.groupby("sequence_id").length.cumsum()
    assert (ends == ordered.offset + ordered.length).all() and ends.max() <= capacity


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=7), st.integers(20, 23))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    items = np.array(lengths, int)
    loads = np.bincount(best_fit_decreasing(items, capacity), items)
    assert ((loads > 0) & (loads <= capacity)).all()
    optimum = min_bin_count(lengths, capacity)
    assert (
        sum(lengths) / capacity
        <= bin_count_lower_bound(items, capacity)
        <= optimum
        <= len(loads)
    )


def test_best_fit_picks_bin_with_least_remaining_capacity():
    assert best_fit_decreasing(np.array([1, 4, 7, 5]), 10).tolist() == [1, 1, 0, 1]


@pytest.mark.parametrize(
    ("lengths", "bins"), [([34] * 10, 5), ([70] * 4 + [31] * 4, 6)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bins):
    assert (
        bin_count_lower_bound(np.array(lengths), 100) == bins > -(-sum(lengths) // 100)
    )


def test_packs_each_token_once_and_splits_only_long_documents(spark, word_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 2_046,
        "a " * 2_047,
        "a " * 2_048,
        make_text(1, 100_000),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "one")]
    packed = queries.packing_layout(with_clashing_columns(make_texts_df(spark, rows)))
    expected = []
    for doc_id, text in rows:
        ids = np.array([*word_ids(text), 0], "<u4")
        for index, chunk in enumerate(np.split(ids, range(2_048, len(ids), 2_048))):
            expected.append(
                (doc_id, index, index * 2_048, len(chunk), zlib.crc32(chunk))
            )
    assert_same_rows(
        packed.select("doc_id", "piece", "start", "length", "ids_crc32"), expected
    )
    assert_gapless(packed.toPandas(), 2_048)


def test_exchanges_between_partitions_with_gaps_reduce_sequence_count(spark):
    lengths = np.random.default_rng(0).integers(15, 60, 1_500).tolist()
    rows = [(n, 0, length, "kept") for n, length in enumerate(lengths)]
    chunks_df = create_local_df(
        spark, rows, "doc_id long, piece int, length long, row string"
    )
    baseline = pack_chunks(chunks_df, 100, partition_pieces=60, exchanges=0).toPandas()
    exchanged = pack_chunks(chunks_df, 100, partition_pieces=60)
    assert_same_rows(
        pack_chunks(chunks_df.repartition(5), 100, partition_pieces=60), exchanged
    )
    exchanged = exchanged.toPandas()
    assert_gapless(exchanged, 100)
    assert sorted(exchanged.doc_id) == list(range(1_500)) and set(exchanged.row) == {
        "kept"
    }
    assert exchanged.sequence_id.nunique() < baseline.sequence_id.nunique()
    for _, group in exchanged.groupby("partition"):
        gap = group.sequence_id.nunique() - bin_count_lower_bound(
            group.length.to_numpy(), 100
        )
        assert set(group.partition_gap) == {gap}


@pytest.mark.parametrize(("with_gap", "sequences"), [((0, 4), 41), ((1, 2, 7), 37)])
def test_partitions_with_gaps_are_repacked_together_regardless_of_id(
    spark, with_gap, sequences
):
    ids = (
        spark.range(400)
        .selectExpr("id", "pmod(xxhash64(id, 0), 8) AS partition")
        .toPandas()
    )
    suboptimal_lengths = [20, 20, 24, 38, 42, 43]
    full_lengths = [100] * 6
    rows = [
        (doc_id, 0, length)
        for partition, group in ids.groupby("partition")
        for doc_id, length in zip(
            group.id, suboptimal_lengths if partition in with_gap else full_lengths
        )
    ]
    chunks_df = create_local_df(spark, rows, "doc_id long, piece int, length long")
    packed = pack_chunks(chunks_df, 100, partition_pieces=6).toPandas()
    assert_gapless(packed, 100)
    assert len(packed) == 48 and packed.sequence_id.nunique() == sequences


def test_exchanges_continue_while_sequence_count_decreases(spark):
    lengths = np.random.default_rng(0).integers(15, 60, 6_000).tolist()
    rows = [(n, 0, length) for n, length in enumerate(lengths)]
    chunks_df = create_local_df(spark, rows, "doc_id long, piece int, length long")
    after_two_rounds = pack_chunks(
        chunks_df, 100, partition_pieces=30, exchanges=2
    ).toPandas()
    packed = pack_chunks(chunks_df, 100, partition_pieces=30).toPandas()
    assert_gapless(packed, 100)
    assert sorted(packed.doc_id) == list(range(6_000))
    assert packed.sequence_id.nunique() < after_two_rounds.sequence_id.nunique()


def test_sequences_concatenate_chunk_token_ids(spark, word_file, word_ids):
    texts = ["a b c d", "e f", "g h i j k l"]
    chunks_df = tokenize_and_chunk(
        make_texts_df(spark, enumerate(texts)), word_file, capacity=8, end_id=9
    )
    sequences = assemble_sequences(pack_chunks(chunks_df, capacity=8)).collect()
    actual = [
        (row.doc_ids, row.offsets, list(np.frombuffer(row.ids, "<u4")))
        for row in sequences
    ]
    first, second, third = ([*word_ids(text), 9] for text in texts)
    assert sorted(actual) in (
        [([0, 1], [0, 5], first + second), ([2], [0], third)],
        [([1, 0], [0, 3], second + first), ([2], [0], third)],
    )


def test_empty_input_produces_no_sequences(spark):
    assert queries.packing_layout(make_texts_df(spark, [])).isEmpty()


def test_report_packing_efficiency_exceeds_99_percent(spark, larger_sample_dir):
    packed = queries.packed_pieces(spark, larger_sample_dir).toPandas()
    assert_gapless(packed, 2_048)
    assert packed.length.sum() > 0.99 * 2_048 * packed.sequence_id.nunique()


def test_encoder_batch_size_is_bounded(spark, word_file, word_ids, monkeypatch):
    encode = packing.shared_encoder(spark, word_file)
    text = make_text(1, 1_000)

    def encode_with_size_limit(texts):
        if texts.nbytes > 600_000:
            raise MemoryError
        return encode(texts)

    monkeypatch.setattr(packing, "shared_encoder", lambda *_: encode_with_size_limit)
    documents_df = (
        spark.range(400, numPartitions=1).toDF("doc_id").withColumn("text", F.lit(text))
    )
    token_count = (
        tokenize_and_chunk(documents_df, word_file).agg(F.sum("length")).first()[0]
    )
    assert token_count == 400 * (len(word_ids(text)) + 1)
