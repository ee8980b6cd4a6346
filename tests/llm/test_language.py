import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from payscope.llm import context_tree, language, queries
from payscope.llm.context_tree import (
    code_lengths,
    iter_ngram_batches,
    build_context_tree,
)
from payscope.llm.language import LanguageModel, filter_identified_documents
from payscope.runtime import create_local_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    make_text,
    make_texts_df,
    with_clashing_columns,
)

ALPHABETS = {"soft": "aeilmnou", "hard": "aäkptrzß"}
TRAINING_SAMPLES = [
    (lang, make_text(n, 150, letters))
    for lang, letters in ALPHABETS.items()
    for n in range(4)
]


def reference_bits(training_texts: list[str], text: str, order: int = 3) -> float:
    def extract_contexts(sample: str) -> list[tuple[list[bytes], int]]:
        data = b"\xff" * order + sample.encode()
        depths = range(order, -1, -1)
        return [
            ([data[i - d : i] for d in depths], data[i])
            for i in range(order, len(data))
        ]

    context_counts = defaultdict(Counter)
    for contexts, byte in (
        pair for sample in training_texts for pair in extract_contexts(sample)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in extract_contexts(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    invalid_samples = [(None, "qqq qqq"), ("soft", None), ("mute", "")]
    return LanguageModel.fit(
        create_local_df(
            spark, TRAINING_SAMPLES + invalid_samples, "lang string, text string"
        )
    )


def collect_language_predictions(spark, model, texts) -> list[tuple]:
    predictions_df = make_texts_df(spark, enumerate(texts)).select(
        "doc_id", model.identify().alias("found")
    )
    return [
        row[1:]
        for row in sorted(collect_rows(predictions_df.select("doc_id", "found.*")))
    ]


def test_code_lengths_match_reference_context_model(spark, model):
    texts = [
        "a",
        "a",
        *EDGE_CASE_TEXTS[-2:],
        *(make_text(9, 20, letters) for letters in ALPHABETS.values()),
    ]
    for text, prediction in zip(
        texts, collect_language_predictions(spark, model, texts), strict=True
    ):
        training_texts = {
            lang: [sample for label, sample in TRAINING_SAMPLES if label == lang]
            for lang in ALPHABETS
        }
        (min_bits, best_lang), (max_bits, _) = sorted(
            (reference_bits(v, text), k) for k, v in training_texts.items()
        )
        expected = (
            best_lang,
            1 / (1 + 2 ** (min_bits - max_bits)),
            min_bits / len(text.encode()),
        )
        assert prediction == pytest.approx(expected)


@pytest.mark.parametrize("context", [b"abr", b"xbr", b"xxr", b"xxx", b"\xff\xff\xff"])
def test_byte_probabilities_sum_to_one(context):
    ((ngrams, _),) = iter_ngram_batches(pa.array(["abracadabra", "barbra rare"]), 3)
    tree = build_context_tree(*np.unique(ngrams, return_counts=True), 3)
    bits = code_lengths(tree, (int.from_bytes(context) << 8) + np.arange(256))
    assert np.exp2(-bits).sum() == pytest.approx(1)


def test_contexts_are_preserved_across_batches(monkeypatch):
    texts = pa.array(["abcdefgh", None, "i", "", "jklmnopq"])
    ((expected, _),) = iter_ngram_batches(texts, 3)
    monkeypatch.setattr(context_tree, "SLICE_BYTES", 5)
    assert (
        np.concatenate([batch for batch, _ in iter_ngram_batches(texts, 3)]).tolist()
        == expected.tolist()
    )


def test_text_without_letters_is_undetermined(spark, model):
    assert set(
        collect_language_predictions(
            spark, model, [None, "", " \n", "123 456 !?", "🙂"]
        )
    ) == {("und", 0, None)}


def test_long_text_is_classified_without_truncation(spark, model):
    text = (
        make_text(1, 1_000, ALPHABETS["soft"]) * 200
        + make_text(2, 1_000, ALPHABETS["hard"]) * 400
    )
    assert collect_language_predictions(spark, model, [text])[0][0] == "hard"


def test_language_ties_are_broken_alphabetically(spark):
    tied_df = create_local_df(
        spark, [("b", "ab"), ("a", "ab")], "lang string, text string"
    )
    assert collect_language_predictions(spark, LanguageModel.fit(tied_df), ["ab"])[0][
        :2
    ] == ("a", 0.5)


def test_filter_keeps_identified_documents_and_preserves_columns(spark, model):
    valid_text = make_text(7, 30, ALPHABETS["soft"])
    rows = [
        (1, valid_text),
        (1, valid_text),
        (None, valid_text),
        (2, None),
        (3, "42"),
        (4, "совсем другой язык"),
    ]
    df = with_clashing_columns(make_texts_df(spark, rows))
    filtered_df = filter_identified_documents(df, model)
    assert (
        filtered_df.schema.fieldNames() == df.columns
        and get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert_same_rows(filtered_df, df.filter(F.col("text") == valid_text))
    assert filter_identified_documents(df.limit(0), model).isEmpty()


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    df = make_texts_df(spark, [(1, "abc"), (2, "123")])
    empty_model = LanguageModel.fit(df.withColumn("lang", F.lit(None).cast("string")))
    assert collect_language_predictions(spark, empty_model, ["abc"]) == [
        ("und", 0, None)
    ]
    assert collect_rows(filter_identified_documents(df, empty_model)) == [(1, "abc")]


def test_training_sample_is_bounded_per_language(spark):
    rows = [("big", f"{n:04d}") for n in range(2_000)] + [("small", "abcd")] * 5
    fitted = LanguageModel.fit(
        create_local_df(spark, rows, "lang string, text string"), 2, 100
    )
    ngram_totals = dict(collect_rows(fitted.counts.groupBy("lang").sum("count")))
    assert ngram_totals["small"] == 5 * 4 and 60 * 4 < ngram_totals["big"] < 140 * 4


def test_rejects_model_too_large_to_broadcast(model, monkeypatch):
    monkeypatch.setattr(language, "MAX_GRAMS", 10)
    with pytest.raises(ValueError, match="more than 10 grams"):
        model.identify()


def test_held_out_documents_are_identified(spark, larger_sample_dir):
    labels_df = spark.read.parquet(f"{larger_sample_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = (
        queries.predicted_languages(spark, larger_sample_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97
