"""Wrapper and shared training helpers for Spark ML random forest and gradient-boosted models."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.operators.encoding import FeatureSpace
from payscope.operators.joins import join_lookup
from payscope.runtime import checkpoint, parallelism

ROWS_PER_PARTITION = 100_000

# Targets are quantized to multiples of this step so that their sums do not depend on row order.
_TARGET_STEP = 2.0**-28

# Spark ML squares the number of bins in 32-bit arithmetic.
_MAX_INT32_SQRT = math.isqrt(2**31 - 1)


@dataclass(frozen=True)
class TreeEnsemble:
    """Predicts log salary as `offset` plus the weighted mean of Spark ML `models` on `tree_inputs`.

    A forest is fitted as several submodels, weighted by tree count. Boosting uses a single model.
    """

    space: FeatureSpace
    models: Sequence[RandomForestRegressionModel | GBTRegressionModel]
    offset: float = 0.0

    @property
    def shares(self) -> list[float]:
        tree_counts = [model.getNumTrees for model in self.models]
        return [count / sum(tree_counts) for count in tree_counts]

    def predict(self, df: DataFrame, output_col: str = "pred_log") -> DataFrame:
        """Add the predicted log salary. Batch input is scored once per distinct feature vector."""
        inputs_df = df.drop(output_col).select(
            F.struct("*").alias("row"), tree_inputs(self.space)
        )
        if df.isStreaming:
            predictions_df = self._with_total(inputs_df)
        else:
            distinct_df = (
                inputs_df.select("inputs").distinct().repartition(parallelism(df))
            )
            predictions_df = join_lookup(
                inputs_df, self._with_total(distinct_df), ["inputs"], "left"
            )
        return predictions_df.select("row.*", F.col("total").alias(output_col))

    def _with_total(self, df: DataFrame) -> DataFrame:
        initial_cols = {
            "features": array_to_vector("inputs"),
            "total": F.lit(self.offset),
        }
        predictions_df = df.withColumns(initial_cols)
        for model, weight in zip(self.models, self.shares, strict=True):
            total = F.col("total") + F.col("prediction") * weight
            predictions_df = (
                model.transform(predictions_df)
                .withColumn("total", total)
                .drop("prediction")
            )
        return predictions_df.drop("features")

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the squared error reduction across splits.

        Trees in a forest are weighted equally. In a boosted model, later trees fit smaller
        residuals and so contribute less.
        """
        model_importances = [
            model.featureImportances.toArray()[:-1] for model in self.models
        ]
        gains = np.average(model_importances, axis=0, weights=self.shares).tolist()
        total_gain = math.fsum(gains) or 1.0
        return {
            name: gain / total_gain
            for name, gain in zip(self.space.names, gains, strict=True)
        }


def tree_inputs(space: FeatureSpace) -> Column:
    """Return the feature array with a trailing placeholder feature that is 0 for every posting."""
    return F.array_append(space.vector(), 0.0).alias("inputs")


def feature_vector(space: FeatureSpace) -> Column:
    return array_to_vector(tree_inputs(space)).alias("features")


def quantized_target() -> Column:
    return F.rint(F.col("log_salary") / _TARGET_STEP) * _TARGET_STEP


def repartition_deterministically(
    df: DataFrame,
    n_rows: int,
    key: str,
    *sort_cols: str,
    per_partition: int | None = None,
) -> DataFrame:
    """Repartition, sort and checkpoint so that partitioning and row order depend only on the data.

    Spark ML samples and sums rows by position, so this is required for reproducible training.
    """
    n_partitions = math.ceil(n_rows / (per_partition or ROWS_PER_PARTITION))
    return checkpoint(
        df.repartition(n_partitions, key).sortWithinPartitions(key, *sort_cols)
    )


def required_max_bins(df: DataFrame, n_rows: int) -> int:
    """Return the `maxBins` needed for Spark ML to consider every split point in `inputs`.

    It must be at least the highest feature cardinality. Its square must also cover the row count,
    or Spark ML finds split candidates from only a sample. Unused bins add no cost.
    """
    values_df = df.select("inputs").distinct().select(F.posexplode("inputs")).distinct()
    max_cardinality = values_df.groupBy("pos").count().agg(F.max("count")).first()[0]
    return max(max_cardinality, min(math.isqrt(n_rows) + 1, _MAX_INT32_SQRT))
