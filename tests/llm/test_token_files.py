import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from payscope.llm import queries, simple8b, token_files
from payscope.llm.batches import lengths_to_offsets
from payscope.llm.token_files import Shard, read_token_files, write_token_files
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text,
    make_texts_df,
    with_clashing_columns,
)

IDS = st.integers(0, 32).flatmap(
    lambda bits: st.integers(max(2**bits - 3, 0), 2**bits - 1)
)
RUNS = st.lists(st.tuples(IDS, st.integers(1, 3) | st.integers(1, 300)), max_size=8)
BLOCKS = st.lists(
    RUNS.map(lambda runs: [value for value, n in runs for _ in range(n)]), max_size=4
)


def flatten_blocks(blocks: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    values = np.array([value for block in blocks for value in block], np.uint32)
    return values, lengths_to_offsets(list(map(len, blocks)))


def reference_encoded_words(values: list[int]) -> list[int]:
    words = []
    while values:
        for selector, (count, width) in enumerate(
            zip(simple8b.COUNTS, simple8b.WIDTHS)
        ):
            if count <= len(values) and max(values[:count]) < 2**width:
                slots = (
                    value << slot * width for slot, value in enumerate(values[:count])
                )
                words, values = [*words, selector << 60 | sum(slots)], values[count:]
                break
    return words


@settings(deadline=None)
@given(BLOCKS)
def test_simple8b_packing_matches_greedy_reference(blocks):
    words, offsets = simple8b.pack(*flatten_blocks(blocks))
    words_by_block = [
        block_words.tolist() for block_words in np.split(words, offsets[1:])[:-1]
    ]
    assert words_by_block == [reference_encoded_words(block) for block in blocks]


@settings(deadline=None)
@given(BLOCKS)
def test_encode_decode_round_trip_preserves_ids(blocks):
    ids, offsets = flatten_blocks(blocks)
    decoded = simple8b.decode_blocks(
        *simple8b.encode_blocks(ids, offsets), np.diff(offsets)
    )
    assert decoded.tolist() == ids.tolist()


def test_escaped_id_does_not_increase_bit_width_of_adjacent_ids():
    words, _ = simple8b.encode_blocks(
        *flatten_blocks([[2] * 13 + [4_000_000_000] + [2] * 16])
    )
    assert len(words) == 2


def test_token_files_contain_all_rows_ordered_by_doc_id(
    spark, tmp_path, monkeypatch, word_file, word_ids
):
    monkeypatch.setattr(token_files, "DOCUMENTS_PER_RANGE", 10)
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_text(n, 30 * n) for n in range(30)),
        make_text(99, 100_000),
    ]
    rows = [
        (None, "no id"),
        (-(2**62), "far"),
        (-1, "twice"),
        (-1, "twice"),
        *enumerate(texts),
    ]
    output_dir = tmp_path / "é tokens"
    df = with_clashing_columns(make_texts_df(spark, reversed(rows)))
    manifest = write_token_files(
        df, str(output_dir), word_file, end_id=1, shard_tokens=3_000
    )

    ids = [np.array([*word_ids(text), 1], "<u4") for _, text in rows]
    starts = lengths_to_offsets(list(map(len, ids))).tolist()
    expected = [
        (row[0], start, len(tokens), tokens.tobytes())
        for row, start, tokens in zip(rows, starts, ids)
    ]
    assert_same_rows(read_token_files(spark, str(output_dir)), expected)

    shards = [
        Shard.from_bytes(path.read_bytes()) for path in sorted(output_dir.glob("*.s8b"))
    ]
    assert len(shards) == manifest.count() > 10
    decoded_docs = [
        shard.ids(n, n + 1) for shard in shards for n in range(len(shard.n_tokens))
    ]
    assert [tokens.tolist() for tokens in decoded_docs] == [
        tokens.tolist() for tokens in ids
    ]


def test_rejects_corrupt_shard_and_existing_output_dir(spark, tmp_path, word_file):
    df = make_texts_df(spark, [(1, "some text")])
    output_dir = tmp_path / "tokens"
    write_token_files(df, str(output_dir), word_file, end_id=1)
    with pytest.raises(FileExistsError):
        write_token_files(df, str(output_dir), word_file, end_id=1)
    # Simulate corruption by overwriting the shard's last byte.
    (shard_path,) = output_dir.glob("*.s8b")
    shard_path.write_bytes(shard_path.read_bytes()[:-1] + b"\0")
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(output_dir)).collect()


def test_empty_input_produces_no_shards(spark, tmp_path, word_file):
    output_dir = str(tmp_path / "tokens")
    assert write_token_files(
        make_texts_df(spark, []), output_dir, word_file, end_id=1
    ).isEmpty()
    assert read_token_files(spark, output_dir).isEmpty()


def test_report_matches_tokenizer_output(spark, sample_dir, word_ids):
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    expected, start = [], 0
    for doc_id, text in sorted(collect_rows(documents_df)):
        ids = np.array([*word_ids(text), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_file_index(spark, sample_dir), expected)
