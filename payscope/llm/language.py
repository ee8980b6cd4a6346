"""Language identification: predict the language whose context tree gives the shortest code length.

Spark counts byte n-grams per language, with partial aggregation before the shuffle. The fitted
trees are then broadcast, and each text is scored in full without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.llm.batches import map_text_batches, configure_arrow_batch_size
from payscope.llm.context_tree import (
    MAX_CONTEXT_ORDER,
    ContextLevel,
    code_lengths,
    iter_ngram_batches,
    build_context_tree,
)
from payscope.llm.documents import nest_input_rows, unnest_input_rows
from payscope.runtime import collect_bounded, create_local_df, stage

UNDETERMINED = "und"

# Broadcast size limits. A larger model raises an error instead of being pruned.
MAX_LANGUAGES = 1_000
MAX_GRAMS = 10_000_000

_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


@dataclass(frozen=True)
class LanguageModel:
    """Byte n-gram counts `(lang, gram, count)` with a context length of `order` bytes.

    To reuse a model, write `counts` like any other table.
    """

    counts: DataFrame
    order: int

    @classmethod
    def fit(
        cls, documents: DataFrame, order: int = 3, sample_documents: int = 10_000
    ) -> "LanguageModel":
        """Fit a model on `text` and `lang`, ignoring rows where either is null.

        A language with more than `sample_documents` rows is downsampled to about that many whole
        texts. Sampling is by content hash, so duplicate rows are all included or all excluded.
        """
        if not 0 <= order <= MAX_CONTEXT_ORDER:
            raise ValueError(f"order must be from 0 to {MAX_CONTEXT_ORDER}")
        labelled = documents.select("lang", "text").filter(F.col("lang").isNotNull())
        doc_counts = collect_bounded(
            labelled.groupBy("lang").count(), MAX_LANGUAGES, "languages"
        )
        sampling_rates = [
            (lang, sample_documents / n_docs) for lang, n_docs in doc_counts
        ]
        sampling_rates = create_local_df(
            documents.sparkSession, sampling_rates, "lang string, share double"
        )
        hash_fraction = F.pmod(F.xxhash64("text"), F.lit(2**40)) / 2**40
        sample = labelled.join(F.broadcast(sampling_rates), "lang").filter(
            hash_fraction < F.col("share")
        )
        partial_counts = map_text_batches(
            sample.select("lang", "text"),
            lambda rows: _count_ngrams(rows, order),
            "lang string, gram long, count long",
        )
        return cls(
            stage(
                partial_counts.groupBy("lang", "gram").agg(
                    F.sum("count").alias("count")
                )
            ),
            order,
        )

    def identify(self, text: str = "text") -> Column:
        """Return a struct of `lang_pred`, `score` and `bits_per_byte` for a text of any length.

        `score` is the predicted language's probability, normalized over all languages. Ties go to
        the first language in code point order. A text that is null or has no letters gets `und`
        with score 0 and null `bits_per_byte`, as does every text if the model is empty.
        """
        spark = self.counts.sparkSession
        configure_arrow_batch_size(spark)
        broadcast_trees = spark.sparkContext.broadcast(self._trees())
        order = self.order

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict_language(texts: pa.Array) -> pa.Array:
            return _predict_languages(texts, broadcast_trees.value, order)

        # Marked nondeterministic so that filtering on the prediction does not run the UDF twice.
        return predict_language.asNondeterministic()(
            F.when(has_letter(text), F.col(text))
        )

    def _trees(self) -> dict[str, list[tuple]]:
        """Build each language's tree as plain tuples, so executors can load it without payscope."""
        if self.counts.count() > MAX_GRAMS:
            raise ValueError(
                f"Found more than {MAX_GRAMS:,} grams: lower the order or the sample"
            )
        counts, trees = self.counts.toArrow(), {}
        for lang in sorted(counts["lang"].unique().to_pylist()):
            lang_counts = counts.filter(pc.field("lang") == lang)
            levels = build_context_tree(
                lang_counts["gram"].to_numpy(),
                lang_counts["count"].to_numpy(),
                self.order,
            )
            trees[lang] = [tuple(level) for level in levels]
        return trees


def has_letter(text: str = "text") -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def filter_identified_documents(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the documents confidently identified as a known language, preserving all columns.

    Drops texts that have no letters, score below `min_score`, or compress poorly even under the
    predicted language, such as those in another script. An empty model cannot apply the last two
    checks, so it only drops texts without letters.
    """
    if model.counts.isEmpty():
        return documents.filter(has_letter())
    predictions = nest_input_rows(documents, model.identify().alias("verdict"))
    is_confident = F.col("verdict.score") >= min_score
    return unnest_input_rows(
        predictions.filter(
            is_confident & (F.col("verdict.bits_per_byte") <= max_bits_per_byte)
        )
    )


def _count_ngrams(rows: pa.RecordBatch, order: int) -> list:
    langs = []
    ngrams = [np.empty(0, np.int64)]
    counts = [np.empty(0, np.int64)]
    for lang in rows["lang"].unique().to_pylist():
        for batch, _ in iter_ngram_batches(
            rows["text"].filter(pc.equal(rows["lang"], lang)), order
        ):
            unique_ngrams, batch_counts = np.unique(batch, return_counts=True)
            langs += [lang] * len(unique_ngrams)
            ngrams.append(unique_ngrams)
            counts.append(batch_counts)
    return [langs, np.concatenate(ngrams), np.concatenate(counts)]


def _predict_languages(
    texts: pa.Array, trees: dict[str, list[tuple]], order: int
) -> pa.StructArray:
    n_bytes = pc.binary_length(texts).fill_null(0).to_numpy()
    is_undetermined = (n_bytes == 0) | (not trees)
    bits = (
        _text_code_lengths(texts, trees, order) if trees else np.zeros((1, len(texts)))
    )
    min_bits = bits.min(axis=0)
    columns = [
        pa.array([*trees, UNDETERMINED]).take(
            np.where(is_undetermined, len(trees), bits.argmin(axis=0))
        ),
        pa.array(
            np.where(is_undetermined, 0.0, 1 / np.exp2(min_bits - bits).sum(axis=0))
        ),
        pa.array(min_bits / np.maximum(n_bytes, 1), mask=is_undetermined),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "bits_per_byte"])


def _text_code_lengths(
    texts: pa.Array, trees: dict[str, list[tuple]], order: int
) -> np.ndarray:
    """Compute the code length of each text in each language. Each distinct n-gram is scored once
    per batch: the counts are fixed, so its code length does not depend on its position.
    """
    bits = np.zeros((len(trees), len(texts)))
    for batch, offsets in iter_ngram_batches(texts, order):
        encoded = pa.array(batch).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        nonempty = np.flatnonzero(np.diff(offsets))
        for lang_bits, tree in zip(bits, trees.values(), strict=True):
            ngram_bits = code_lengths(
                [ContextLevel(*level) for level in tree], unique_ngrams
            )
            lang_bits[nonempty] += np.add.reduceat(
                ngram_bits[indices], offsets[nonempty]
            )
    return bits
