"""The ordered list of model features, and the encoding of rows into feature vectors."""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from typing import Any, Self
from urllib.parse import unquote

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.functions.columns import UNKNOWN, quoted, string_array
from payscope.runtime import collect_bounded
from payscope.schema import SALARY_COLUMNS
from payscope.settings import DEFAULTS

# The target and the columns it is computed from.
FORBIDDEN_FEATURES = (*SALARY_COLUMNS, "log_salary")


@dataclass(frozen=True)
class FeatureSpace:
    """The allow-list of model inputs: numeric columns, then one indicator per known category.

    It is fitted once and saved with the model, so later batches are encoded the same way.
    Missing numeric values are imputed as 0; a missing or unseen category sets no indicator.

    Rows are passed between jobs as `codes`, one number per source column, rather than as the much
    wider `vector`. Rows with equal codes form a *cell* and have identical feature vectors.
    """

    numeric: tuple[str, ...]
    vocabularies: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        leaking_cols = [
            name for name in self.columns if name.lower() in FORBIDDEN_FEATURES
        ]
        if leaking_cols:
            raise ValueError(
                f"Salary columns cannot be features: {', '.join(leaking_cols)}"
            )

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        max_categories: int = DEFAULTS.features.max_categories,
    ) -> Self:
        """Build vocabularies from the non-null values of `categorical_cols`, in code point order."""
        vocabularies = {column: [] for column in sorted(categorical_cols)}
        if vocabularies:
            values = (
                df.unpivot([], list(vocabularies), "source", "value")
                .dropna()
                .distinct()
            )
            for source, value in sorted(
                collect_bounded(values, max_categories, "categories")
            ):
                vocabularies[source].append(value)
        return cls(
            tuple(numeric_cols),
            {column: tuple(values) for column, values in vocabularies.items()},
        )

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> Self:
        vocabularies = {
            name: tuple(values) for name, values in document["vocabularies"].items()
        }
        return cls(tuple(document["numeric"]), vocabularies)

    def to_document(self) -> dict[str, Any]:
        return {
            "names": self.names,
            "numeric": self.numeric,
            "vocabularies": self.vocabularies,
        }

    @property
    def columns(self) -> list[str]:
        """The source columns of the features."""
        return [*self.numeric, *self.vocabularies]

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        return [
            *self.numeric,
            *(f"{column}_{value}" for column, value in self._categories()),
        ]

    @property
    def code_names(self) -> list[str]:
        return [f"_x{index}" for index in range(len(self.columns))]

    def positions(self, column: str) -> list[int]:
        """Return the 0-based vector indices of the features derived from `column`."""
        sources = [*self.numeric, *(source for source, _ in self._categories())]
        return [index for index, source in enumerate(sources) if source == column]

    def codes(self) -> dict[str, Column]:
        """Return the numeric features, then each category's vocabulary index (0 if unknown)."""
        category_indices = [self.place(column) for column in self.vocabularies]
        return dict(
            zip(self.code_names, [*self.numbers(), *category_indices], strict=True)
        )

    def numbers(self) -> list[Column]:
        """Return the numeric features as doubles, replacing null and NaN with 0."""
        return [
            F.expr(f"nvl(nanvl(double({quoted(name)}), 0D), 0D)")
            for name in self.numeric
        ]

    def place(self, column: str) -> Column:
        """Return the 1-based vocabulary index of a row's category, or 0 if null or unseen."""
        index = F.array_position(string_array(self.vocabularies[column]), F.col(column))
        return F.zeroifnull(index).cast("int")

    def indicators(self) -> dict[str, Column]:
        """Return one named 0/1 column per known category, without dropping a reference level."""
        return {
            f"{column}_{value}": _category_indicator(column, value)
            for column, value in self._categories()
        }

    def flags(self, column: str) -> Column:
        """Return the one-hot encoding of `column` as an array."""
        indicators = [
            _category_indicator(column, value) for value in self.vocabularies[column]
        ]
        return F.array(*indicators).cast("array<int>")

    def vector(self) -> Column:
        """Return all features as an unscaled array of doubles."""
        return F.array(*self.numbers(), *self.indicators().values()).cast(
            "array<double>"
        )

    def has_unknown_category(self) -> Column:
        """Return whether any of the row's categories is null or unseen."""
        return reduce(
            or_, (self.place(column) == 0 for column in self.vocabularies), F.lit(False)
        )

    def expand(self, codes: np.ndarray) -> np.ndarray:
        """Expand a matrix of codes into a matrix of feature vectors. Runs inside a task."""
        n_numeric = len(self.numeric)
        blocks = [codes[:, :n_numeric]]
        for index, values in enumerate(self.vocabularies.values(), n_numeric):
            blocks.append(codes[:, [index]] == np.arange(1, len(values) + 1))
        return np.hstack(blocks)

    def _categories(self) -> list[tuple[str, str]]:
        return [
            (name, value)
            for name, values in self.vocabularies.items()
            for value in values
        ]


def _category_indicator(column: str, value: str) -> Column:
    return F.col(column).eqNullSafe(value).cast("int")


def one_hot_encode(df: DataFrame, space: FeatureSpace) -> DataFrame:
    """Replace the categorical columns with indicator columns named by `escape_column_names`."""
    indicators = space.indicators()
    named_indicators = zip(
        escape_column_names(list(indicators)), indicators.values(), strict=True
    )
    return df.select(
        "*", *(indicator.alias(name) for name, indicator in named_indicators)
    ).drop(*space.vocabularies)


def escape_column_names(names: Sequence[str]) -> list[str]:
    """Escape column names for portability. `urllib.parse.unquote` restores the originals.

    Everything except ASCII letters, digits and underscores is percent-encoded. Uppercase letters
    are also encoded in names that differ only in case, which collide in Spark and most databases.
    """

    def percent_encode(match: re.Match) -> str:
        return "".join(f"%{byte:02X}" for byte in match[0].encode())

    name_counts = Counter(name.lower() for name in names)
    unsafe_patterns = {True: "[^a-z0-9_]", False: "[^A-Za-z0-9_]"}
    return [
        re.sub(unsafe_patterns[name_counts[name.lower()] > 1], percent_encode, name)
        for name in names
    ]


def summarize_columns(df: DataFrame, n_indicators: int) -> DataFrame:
    """Count the non-null values in each column. For the indicator columns, which must come last,
    also report the count and mean `log_salary` of the rows where they are set."""
    summaries = []
    first_indicator = len(df.columns) - n_indicators
    for index, name in enumerate(df.columns):
        value = F.col(quoted(name))
        is_indicator = index >= first_indicator
        is_set = value == 1 if is_indicator else F.lit(None).cast("boolean")
        summary = F.struct(
            F.lit(index + 1).alias("position"),
            F.lit(unquote(name) if is_indicator else name).alias("column_name"),
            F.count(value).alias("n_filled"),
            F.sum(is_set.cast("long")).alias("n_set"),
            F.avg(F.when(is_set, F.col("log_salary"))).alias("mean_log_salary"),
        )
        summaries.append(summary)
    return df.agg(F.array(*summaries).alias("columns")).select(F.inline("columns"))


def decode_categories(
    features_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Decode `country_name` and `level_name` using only the `features` vectors and feature names.

    Each one-hot group is decoded by argmax, taking the first on ties, so an all-zero group decodes
    to its first category. Those rows are flagged as `guessed`.
    """
    country, country_guessed = _decode_group(feature_names, "country_")
    level, level_guessed = _decode_group(feature_names, "job_level_")
    return features_df.withColumns(
        {
            "country_name": country,
            "level_name": level,
            "guessed": country_guessed | level_guessed,
        }
    )


def _decode_group(feature_names: Sequence[str], prefix: str) -> tuple[Column, Column]:
    names_by_index = {
        index: name
        for index, name in enumerate(feature_names)
        if name.startswith(prefix)
    }
    if not names_by_index:
        return F.lit(UNKNOWN), F.lit(True)
    values = F.array(*(F.col("features")[index] for index in names_by_index))
    labels = string_array(
        [name.removeprefix(prefix) for name in names_by_index.values()]
    )
    max_value = F.array_max(values)
    return (
        F.element_at(labels, F.array_position(values, max_value).cast("int")),
        max_value <= 0,
    )
