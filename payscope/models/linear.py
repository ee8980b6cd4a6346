"""Least-squares and ridge models of log salary, fitted from a single aggregation."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.models.moments import centre_moments, collect_moments, solve_least_squares
from payscope.operators.encoding import FeatureSpace
from payscope.runtime import create_local_df


@dataclass(frozen=True)
class LinearModel:
    space: FeatureSpace
    intercept: float
    coefficients: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, space: FeatureSpace, alpha: float = 0.0) -> Self:
        """Minimise the sum of squared errors plus `alpha` times the sum of squared coefficients.

        Features are not scaled and the intercept is not penalised.
        """
        return cls.from_moments(collect_moments(df, space), space, alpha)

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, space: FeatureSpace, alpha: float = 0.0
    ) -> Self:
        centred = centre_moments(moments)
        coefficients = solve_least_squares(centred[:-1, :-1], centred[:-1, -1], alpha)
        means = moments[0, 1:] / moments[0, 0]
        intercept = means[-1] - means[:-1] @ coefficients
        return cls(space, float(intercept), tuple(coefficients.tolist()))

    def parameters(self) -> list[float]:
        """Return the intercept followed by the coefficients."""
        return [self.intercept, *self.coefficients]

    @staticmethod
    def apply(space: FeatureSpace, parameters: Column) -> Column:
        """Build the prediction expression from a `parameters` array, which may vary by row."""
        total = parameters[0]
        for index, feature in enumerate(space.numbers(), 1):
            total += feature * parameters[index]
        offset = len(space.numeric)
        for column, vocabulary in space.vocabularies.items():
            category_index = space.place(column)
            total += F.when(
                category_index > 0, parameters[offset + category_index]
            ).otherwise(0.0)
            offset += len(vocabulary)
        return total

    def prediction(self) -> Column:
        """Return the predicted log salary as a column expression for batch or streaming input."""
        return self.apply(self.space, F.lit(self.parameters()))

    def predict(self, df: DataFrame, output_col: str = "pred_log") -> DataFrame:
        return df.withColumn(output_col, self.prediction())

    def effects(self, means: np.ndarray) -> dict[str, Column]:
        """Return each input column's contribution relative to the prediction at `means`."""
        effects = {}
        for column, code in zip(
            self.space.columns, self.space.codes().values(), strict=True
        ):
            indices = self.space.positions(column)
            weights = [self.coefficients[index] for index in indices]
            is_categorical = column in self.space.vocabularies
            contribution = (
                F.lit([0.0, *weights])[code] if is_categorical else code * weights[0]
            )
            effects[column] = contribution - float(means[indices] @ weights)
        return effects

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of feature coefficients, with the intercept at position 0."""
        names = ["intercept", *self.space.names]
        rows = zip(range(len(names)), names, self.parameters(), strict=True)
        return create_local_df(
            spark, rows, "position int, feature string, coefficient double"
        )
