"""Read and write token ids as Simple-8b encoded binary shards, sorted by ascending `doc_id`.

An output folder contains the shards and a Parquet `manifest` that lists each shard with its
checksum and global token offset. A shard is a sequence of little-endian 64-bit integers:

    header: magic, document count, null doc_id count, block count, word count, ids per block
    the id of each document (nulls first), then the token count of each document
    the word offset of each block, plus the end offset; each document starts a new block
    the packed Simple-8b words

Texts are tokenized and compressed map-side, so only the packed words are shuffled. Each task writes
a shard to a temporary file and then renames it, and task retries are idempotent. The manifest is
written last, so a folder without one is incomplete.
"""

import uuid
import zlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.llm.batches import (
    to_binary_array,
    chunk_lists,
    flatten_bytes,
    map_text_batches,
    lengths_to_offsets,
)
from payscope.llm.documents import document_id
from payscope.llm.ordering import Ranges, with_prefix_sums, exclusive_running_sum
from payscope.llm.simple8b import decode_blocks, encode_blocks
from payscope.llm.tokenizing import shared_encoder
from payscope.runtime import resolve_hadoop_path, scratch_tables

BLOCK_IDS = 512
DOCUMENTS_PER_RANGE = 2_048

_MAGIC = int.from_bytes(b"S8BIDS01", "little")
_HEADER_FIELDS = 6
_DECODE_BATCH_IDS = 2**20
_SHARDS_PER_RANGE = 100_000


class Shard(NamedTuple):
    """The sections of one shard file."""

    doc_ids: pa.Array
    n_tokens: np.ndarray
    blocks: np.ndarray
    words: np.ndarray
    block_ids: int = BLOCK_IDS

    def to_bytes(self) -> bytes:
        counts = [
            len(self.doc_ids),
            self.doc_ids.null_count,
            len(self.blocks) - 1,
            len(self.words),
        ]
        header = [_MAGIC, *counts, self.block_ids]
        ids = self.doc_ids.fill_null(0).to_numpy()
        sections = [header, ids, self.n_tokens, self.blocks, self.words.view(np.int64)]
        return np.concatenate(sections, dtype="<i8").tobytes()

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        values = np.frombuffer(content, "<i8")
        magic, n_documents, n_null_ids, n_blocks, _, ids_per_block = values[
            :_HEADER_FIELDS
        ].tolist()
        if magic != _MAGIC:
            raise ValueError("Not a token shard")
        section_ends = np.cumsum(
            [_HEADER_FIELDS, n_documents, n_documents, n_blocks + 1]
        )
        _, ids, n_tokens, block_offsets, words = np.split(values, section_ends)
        doc_ids = pa.array(ids, mask=np.arange(n_documents) < n_null_ids)
        return cls(doc_ids, n_tokens, block_offsets, words.view("<u8"), ids_per_block)

    def ids(self, first: int, end: int) -> np.ndarray:
        """Return the token ids of documents in `[first, end)`, decoding only their blocks."""
        first_block = int((-(-self.n_tokens[:first] // self.block_ids)).sum())
        token_offsets, _ = chunk_lists(
            lengths_to_offsets(self.n_tokens[first:end]), self.block_ids
        )
        word_offsets = self.blocks[first_block : first_block + len(token_offsets)]
        return decode_blocks(
            self.words[word_offsets[0] : word_offsets[-1]],
            word_offsets - word_offsets[0],
            np.diff(token_offsets),
        )


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 2**24,
) -> DataFrame:
    """Tokenize each text, append `end_id`, write shards to a new folder and return the manifest.

    A null or empty text produces only `end_id`, and a document is never split across shards. Every
    row is written: null ids sort first, and duplicate ids are ordered by encoded content. Other
    columns are ignored, and empty input produces an empty manifest. The folder must be on a file
    system that both Spark and PyArrow can access from the executors.
    """
    spark = documents.sparkSession
    file_system, output_path = resolve_hadoop_path(spark, folder)
    if file_system.exists(output_path):
        raise FileExistsError(f"{folder} exists already, so it is kept")
    file_system.mkdirs(output_path)
    uri = _resolve_uri(spark, folder)

    def write_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return _write_shard(
            rows, uri, "{:06d}-{:06d}.s8b".format(*(k.as_py() for k in key))
        )

    texts = documents.select(document_id(), "text")
    ranges = Ranges.of(texts, F.col("doc_id"), DOCUMENTS_PER_RANGE)
    encoded_df = _tokenize_and_compress(texts, tokenizer_path, end_id).withColumn(
        "range", ranges.number()
    )
    token_offset = exclusive_running_sum(
        "n_tokens", Window.partitionBy("range").orderBy("doc_id", "words")
    )
    shard_groups = encoded_df.withColumn(
        "part", F.floor(token_offset / shard_tokens)
    ).groupBy("range", "part")
    schema = "file string, documents long, n_tokens long, crc32 long"
    with scratch_tables(spark) as materialize:
        shards_df = materialize(shard_groups.applyInArrow(write_shard, schema))
        file_ranges = Ranges.of(shards_df, F.col("file"), _SHARDS_PER_RANGE)
        manifest_df = with_prefix_sums(
            shards_df, "n_tokens", file_ranges
        ).withColumnRenamed("before", "start")
        manifest_df.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with `doc_id`, `start` (global token offset), `n_tokens` and
    `ids` (little-endian 32-bit integers). A shard checksum mismatch raises an error."""
    manifest_df = spark.read.parquet(f"{folder}/manifest")
    uri = _resolve_uri(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_shard(
                    uri, entry["file"], entry["start"], entry["crc32"]
                )

    n_partitions = (manifest_df.agg(F.sum("n_tokens")).first()[0] or 0) // (
        8 * _DECODE_BATCH_IDS
    ) + 1
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return manifest_df.repartition(n_partitions).mapInArrow(read_shards, schema)


def _tokenize_and_compress(
    texts: DataFrame, tokenizer_path: str, end_id: int
) -> DataFrame:
    encode = shared_encoder(texts.sparkSession, tokenizer_path)

    def compress(rows: pa.RecordBatch) -> list:
        tokens = encode(rows["text"]).ended_with(end_id)
        token_offsets, doc_block_offsets = chunk_lists(tokens.offsets, BLOCK_IDS)
        words, word_offsets = encode_blocks(tokens.ids, token_offsets)
        block_sizes = pa.ListArray.from_arrays(doc_block_offsets, np.diff(word_offsets))
        compressed = to_binary_array(words, word_offsets[doc_block_offsets])
        return [rows["doc_id"], np.diff(tokens.offsets), block_sizes, compressed]

    schema = "doc_id long, n_tokens long, block_words array<int>, words binary"
    return map_text_batches(texts, compress, schema)


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, mapping the `s3a` scheme to `s3` for PyArrow."""
    uri = resolve_hadoop_path(spark, folder)[1].toUri().toASCIIString()
    return "s3:" + uri.removeprefix("s3a:") if uri.startswith("s3a:") else uri


def _write_shard(rows: pa.Table, uri: str, name: str) -> pa.Table:
    sort_keys = [("doc_id", "ascending"), ("words", "ascending")]
    rows = rows.sort_by(sort_keys, null_placement="at_start")
    doc_ids, n_tokens, block_sizes, words = (
        column.combine_chunks() for column in rows.columns[:4]
    )
    block_offsets = lengths_to_offsets(block_sizes.flatten().to_numpy())
    words = flatten_bytes(words)[0].view(np.uint64)
    shard = Shard(doc_ids, n_tokens.to_numpy(), block_offsets, words)
    content = shard.to_bytes()
    file_system, folder = fs.FileSystem.from_uri(uri)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream:
        stream.write(content)
    file_system.move(temp_path, f"{folder}/{name}")
    entry = [[name], [len(rows)], [int(shard.n_tokens.sum())], [zlib.crc32(content)]]
    return pa.table(entry, ["file", "documents", "n_tokens", "crc32"])


def _read_shard(
    uri: str, name: str, start: int, crc32: int
) -> Iterator[pa.RecordBatch]:
    file_system, folder = fs.FileSystem.from_uri(uri)
    with file_system.open_input_file(f"{folder}/{name}") as stream:
        content = stream.read()
    if zlib.crc32(content) != crc32:
        raise ValueError(f"{name} does not match its checksum")
    shard = Shard.from_bytes(content)
    offsets = lengths_to_offsets(shard.n_tokens)
    batch_starts = np.flatnonzero(
        np.diff(offsets[:-1] // _DECODE_BATCH_IDS, prepend=-1)
    ).tolist()
    for first, end in pairwise([*batch_starts, len(shard.n_tokens)]):
        batch_offsets = offsets[first : end + 1]
        ids = to_binary_array(
            shard.ids(first, end).astype("<u4"), batch_offsets - batch_offsets[0]
        ).cast(pa.binary())
        columns = [
            shard.doc_ids[first:end],
            start + batch_offsets[:-1],
            np.diff(batch_offsets),
            ids,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
