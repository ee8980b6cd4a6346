"""An ordinal regression quality classifier trained on graded documents.

A linear model over hashed text features produces a score, and ordered thresholds map it to a grade.
This gives an expected grade for ranking and the probability of reaching a grade for filtering.
Spark computes the likelihood and its gradients per block, and scoring requires no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.batches import (
    to_binary_array,
    flatten_bytes,
    map_text_batches,
    lengths_to_offsets,
    configure_arrow_batch_size,
    slice_by_bytes,
)
from payscope.llm.cumulative_link import (
    init_threshold_params,
    minimize,
    nll_and_gradients,
    ordered_thresholds,
    backprop_thresholds,
    tail_probabilities,
)
from payscope.llm.text_features import SparseFeatures, extract_text_features
from payscope.runtime import collect_bounded, scratch_tables
from payscope.sources.storage import read_json, write_json

BUCKETS = 2**20
MAX_GRADES = 100

_DOCUMENTS_PER_BLOCK = 1_000
_Z_SCORE_THRESHOLD = 2
_BLOCK_SCHEMA = (
    "block long, grades binary, buckets binary, values binary, offsets binary"
)
_BLOCK_DTYPES = (np.int64, np.int32, np.float32, np.int64)


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model: ascending grades, the thresholds between them, and per-bucket weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        sample_size: int = 20_000,
        penalty: float = 1e-3,
        max_passes: int = 40,
    ) -> "QualityModel":
        """Fit on `text` and an integer `grade` by maximum likelihood with a ridge penalty.

        Inputs larger than `sample_size` rows are sampled by content hash to about that many whole
        texts. Rows with a null grade are dropped, and duplicate rows count once. With a single
        grade the model always predicts that grade, and with none it predicts null.
        """
        train_df = train_df.select(F.col("grade").cast("long"), "text").dropna(
            subset="grade"
        )
        with scratch_tables(train_df.sparkSession) as materialize:
            sample = materialize(_sample_and_featurize(train_df, sample_size))
            grade_counts = sorted(
                collect_bounded(sample.groupBy("grade").count(), MAX_GRADES, "grades")
            )
            grades, counts = np.array(grade_counts, np.int64).reshape(-1, 2).T
            if len(grades) < 2:
                return cls(grades, np.empty(0), np.empty(0, np.int64), np.empty(0))
            buckets, scales = _select_features(sample, grades, counts)
            blocks = materialize(
                _build_training_blocks(sample, grades, buckets, scales)
            )
            x0 = np.append(init_threshold_params(counts), np.zeros(len(buckets)))
            solution = minimize(
                partial(_objective, blocks, len(grades), penalty), x0, max_passes
            )
        threshold_params, weights = np.split(solution, [len(grades) - 1])
        return cls(
            grades, ordered_thresholds(threshold_params), buckets, weights * scales
        )

    def rate(self, min_grade: int, text_column: str = "text") -> Column:
        """Return a struct of `expected_grade` and `tail_chance`, the probability of `min_grade` or
        higher. Texts are not truncated, and null is scored as an empty string."""
        spark = SparkSession.active()
        configure_arrow_batch_size(spark)
        broadcast_model = spark.sparkContext.broadcast(vars(self))

        @F.arrow_udf("expected_grade double, tail_chance double")
        def rating(texts: pa.Array) -> pa.Array:
            return _predict_grades(texts, min_grade, **broadcast_model.value)

        return rating(text_column)

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(
            spark, path, {name: values.tolist() for name, values in vars(self).items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        return cls(
            **{
                name: np.array(values)
                for name, values in read_json(spark, path).items()
            }
        )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_grade: int, min_prob: float = 0.5
) -> DataFrame:
    """Keep documents whose probability of reaching `min_grade` is at least `min_prob`.

    All columns are preserved. A model fitted without any grades keeps every document.
    """
    return documents.filter(
        F.coalesce(model.rate(min_grade).tail_chance >= min_prob, F.lit(True))
    )


def _sample_and_featurize(train_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample texts by hash, assign each to a `block` of bounded size, and extract features."""

    def featurize(batch: pa.RecordBatch) -> list:
        buckets, values, offsets = extract_text_features(batch["text"], BUCKETS)
        return [
            *batch.columns[:3],
            to_binary_array(buckets, offsets),
            to_binary_array(values, offsets),
        ]

    n_rows = max(train_df.count(), 1)
    text_hash = F.pmod(F.xxhash64("text"), F.lit(2**40))
    block = text_hash % math.ceil(min(n_rows, sample_size) / _DOCUMENTS_PER_BLOCK)
    sample = train_df.filter(text_hash / 2**40 < sample_size / n_rows)
    sample = sample.select(
        block.alias("block"), text_hash.alias("draw"), "grade", "text"
    )
    schema = "block long, draw long, grade long, buckets binary, values binary"
    return map_text_batches(sample.distinct(), featurize, schema)


def _unpack_rows(
    rows: pa.Table, grades: np.ndarray
) -> tuple[np.ndarray, SparseFeatures]:
    """Return the grade indices and features of sampled rows in a deterministic order."""
    rows = rows.sort_by([("draw", "ascending"), ("grade", "ascending")])
    buckets, offsets = flatten_bytes(rows["buckets"].combine_chunks())
    values, _ = flatten_bytes(rows["values"].combine_chunks())
    features = SparseFeatures(
        buckets.view(np.int32), values.view(np.float32), offsets // 4
    )
    return np.searchsorted(grades, rows["grade"].to_numpy()), features


def _select_features(
    sample: DataFrame, grades: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets whose mean grade differs significantly from the overall mean, with scales.

    A scale measures the excess over the significance threshold. Scaling features by it reduces the
    penalty on rare but highly predictive words, such as insults.
    """
    mean = np.average(range(len(grades)), weights=counts)
    stddev = np.average((range(len(grades)) - mean) ** 2, weights=counts) ** 0.5

    def compute_bucket_stats(rows: pa.Table) -> pa.Table:
        labels, features = _unpack_rows(rows, grades)
        n_texts = np.bincount(features.buckets)
        sums = np.bincount(
            features.buckets, np.repeat(labels, np.diff(features.offsets))
        )
        nonempty = np.flatnonzero(n_texts)
        return pa.table(
            {"bucket": nonempty, "texts": n_texts[nonempty], "total": sums[nonempty]}
        )

    stats = sample.groupBy("block").applyInArrow(
        compute_bucket_stats, "bucket long, texts long, total double"
    )
    n_texts = F.sum("texts")
    excess = (
        F.abs(F.sum("total") - n_texts * mean)
        - F.sqrt(n_texts) * stddev * _Z_SCORE_THRESHOLD
    )
    scaled = stats.groupBy("bucket").agg(
        (excess / stddev / (n_texts + 1)).alias("scale")
    )
    selected = scaled.filter(F.col("scale") > 0).toArrow().sort_by("bucket")
    return selected["bucket"].to_numpy(), selected["scale"].to_numpy()


def _build_training_blocks(
    sample: DataFrame, grades: np.ndarray, buckets: np.ndarray, scales: np.ndarray
) -> DataFrame:
    """Pack each block into one row of arrays with the selected features, reindexed and scaled."""

    def pack_block(rows: pa.Table) -> pa.Table:
        labels, features = _unpack_rows(rows, grades)
        is_selected = np.isin(features.buckets, buckets)
        indices = np.searchsorted(buckets, features.buckets[is_selected])
        values = features.values[is_selected] * scales[indices]
        offsets = lengths_to_offsets(is_selected)[features.offsets]
        arrays = zip((labels, indices, values, offsets), _BLOCK_DTYPES, strict=True)
        columns = [
            rows["block"][:1],
            *([array.astype(dtype).tobytes()] for array, dtype in arrays),
        ]
        return pa.table(columns, ["block", "grades", *SparseFeatures._fields])

    return sample.groupBy("block").applyInArrow(pack_block, _BLOCK_SCHEMA)


def _objective(
    blocks: DataFrame, n_grades: int, penalty: float, point: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the total penalised loss and its gradient for the threshold parameters and weights."""
    threshold_params, weights = np.split(point, [n_grades - 1])
    thresholds = ordered_thresholds(threshold_params)

    def evaluate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, *buffers in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            labels, *arrays = map(np.frombuffer, buffers, _BLOCK_DTYPES)
            features = SparseFeatures(*arrays)
            loss, score_grad, threshold_grad = nll_and_gradients(
                features.dot(weights), labels, thresholds
            )
            grad_terms = (
                np.repeat(score_grad, np.diff(features.offsets)) * features.values
            )
            weight_grad = np.bincount(features.buckets, grad_terms, len(weights))
            sums = np.concatenate([[loss], threshold_grad, weight_grad])
            yield pa.record_batch({"block": [block], "sums": [sums.tobytes()]})

    partial_sums = sorted(
        blocks.mapInArrow(evaluate_blocks, "block long, sums binary").collect()
    )
    sums = sum(np.frombuffer(row.sums) for row in partial_sums)
    (loss,), threshold_grad, weight_grad = np.split(
        sums, [1, 1 + len(threshold_params)]
    )
    gradient = np.append(
        backprop_thresholds(threshold_params, threshold_grad),
        weight_grad + penalty * weights,
    )
    return loss + penalty * (weights @ weights) / 2, gradient


def _predict_grades(
    texts: pa.Array,
    min_grade: int,
    grades: np.ndarray,
    thresholds: np.ndarray,
    buckets: np.ndarray,
    weights: np.ndarray,
) -> pa.StructArray:
    columns = [pa.nulls(len(texts), pa.float64())] * 2
    if len(grades) and len(texts):
        dense_weights = np.bincount(buckets.astype(int), weights, BUCKETS)
        scores = [
            extract_text_features(texts[rows], BUCKETS).dot(dense_weights)
            for rows in slice_by_bytes(texts)
        ]
        tail_probs = tail_probabilities(np.concatenate(scores), thresholds)
        min_grade_prob = tail_probs[:, grades >= min_grade].max(axis=1, initial=0)
        columns = [
            (tail_probs * np.diff(grades, prepend=0)).sum(axis=1),
            min_grade_prob,
        ]
    return pa.StructArray.from_arrays(columns, ["expected_grade", "tail_chance"])
