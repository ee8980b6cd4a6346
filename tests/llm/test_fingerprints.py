import hashlib
import struct

import numpy as np
import xxhash
from pyspark.sql import functions as F

from payscope.llm import fingerprints
from payscope.llm.fingerprints import (
    LANES,
    aggregate_fingerprints,
    text_fingerprint,
    tanimoto_similarity,
)
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    make_text,
    make_texts_df,
    with_clashing_columns,
)


def reference_fingerprint(text: str | None) -> list[int]:
    seeds = [
        xxhash.xxh64_intdigest(struct.pack("<i", lane), 42) for lane in range(LANES)
    ]
    sums = np.zeros(LANES, np.int64)
    for paragraph in filter(None, (text or "").split("\n")):
        digest = hashlib.sha256(paragraph.encode()).digest()
        hashes = np.array(
            [xxhash.xxh64_intdigest(digest, seed) for seed in seeds], np.uint64
        )
        sums += hashes.view(np.int64) >> 48
    return sums.tolist()


def collect_fingerprints(spark, texts) -> list[list[int]]:
    df = with_clashing_columns(make_texts_df(spark, enumerate(texts)))
    return [
        lanes
        for _, lanes in sorted(
            collect_rows(df.select("doc_id", text_fingerprint("text")))
        )
    ]


def test_fingerprint_is_sum_of_paragraph_hashes(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\n".join(make_text(seed, 40) for seed in range(5_000)),
    ]
    assert collect_fingerprints(spark, texts) == [
        reference_fingerprint(text) for text in texts
    ]


def test_fingerprint_ignores_paragraph_order_but_not_duplicates(spark):
    texts = ["a\nb", "b\n\na", "a\nb\na", "a\nB"]
    original, reordered, repeated, changed = collect_fingerprints(spark, texts)
    assert original == reordered and original not in (repeated, changed)


def test_stored_fingerprint_updates_incrementally(spark):
    stored = fingerprints.from_hex(
        fingerprints.to_hex(text_fingerprint(F.lit("a\nb\nc")))
    )
    updated = fingerprints.add_paragraphs(
        fingerprints.delete(stored, F.lit("b")), F.lit("d\ne")
    )
    assert spark.range(1).select(updated).first()[0] == reference_fingerprint(
        "a\nd\ne\nc"
    )


def test_lane_overflow_wraps_and_is_reversible(spark):
    max_lanes = F.array_repeat(F.lit(2**31 - 1), LANES)
    added = fingerprints.add_paragraphs(max_lanes, F.lit("a"))
    wrapped, restored = (
        spark.range(1).select(added, fingerprints.delete(added, F.lit("a"))).first()
    )
    assert min(wrapped) < 0 and restored == [2**31 - 1] * LANES


def test_corpus_fingerprint_is_independent_of_document_boundaries(spark):
    df = make_texts_df(spark, enumerate(["a\nb", None, "c", "a"]))
    corpus_fingerprint = aggregate_fingerprints(text_fingerprint("text"))
    assert df.agg(corpus_fingerprint).first()[0] == reference_fingerprint("a\na\nb\nc")
    assert df.limit(0).agg(corpus_fingerprint).first()[0] == [0] * LANES


def test_tanimoto_similarity_approximates_paragraph_overlap(spark):
    def make_lines(start: int) -> str:
        return "\n".join(f"line {number}" for number in range(start, start + 90))

    df = make_texts_df(
        spark,
        enumerate(
            [make_lines(0), make_lines(10), make_lines(45), make_lines(90), None]
        ),
    )
    current = text_fingerprint("text")
    baseline = text_fingerprint(F.lit(make_lines(0)))
    scores_df = df.select(
        "doc_id",
        tanimoto_similarity(current, baseline),
        tanimoto_similarity(current, current),
    )
    _, baseline_scores, self_scores = zip(*sorted(collect_rows(scores_df)), strict=True)
    assert np.allclose(baseline_scores, [1, 0.8, 1 / 3, 0, 0], atol=0.15)
    assert baseline_scores[0] == 1 and set(self_scores) == {1}


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = get_physical_plan(documents.select(text_fingerprint("text")))
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
