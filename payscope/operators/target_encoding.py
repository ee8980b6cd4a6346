"""Target encoding of high-cardinality columns, such as the employer, by mean log salary."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.operators.joins import join_lookup, join_materialized_lookup
from payscope.runtime import collect_bounded, stage
from payscope.settings import TargetEncoding


@dataclass(frozen=True)
class TargetEncoder:
    """A target encoder with a materialized lookup table per column and a default for unseen values.

    Each category is encoded as its mean log salary, smoothed towards the global `mean` using a
    pseudo-count. Every category is included, even null, so the tables grow with the data and are
    joined instead of collected.
    """

    tables: Mapping[str, DataFrame]
    mean: float

    @classmethod
    def fit(
        cls, training: DataFrame, config: TargetEncoding, n_folds: int
    ) -> tuple[Self, DataFrame]:
        """Fit on training rows with a `fold` column, and return the encoder and the encoded rows.

        Training rows get out-of-fold encodings to prevent target leakage.
        """
        agg_exprs = F.count("*").alias("n"), F.sum("log_salary").alias("total")
        fold_stats = sorted(
            collect_bounded(training.groupBy("fold").agg(*agg_exprs), n_folds, "folds")
        )
        n, total = (sum(row[name] for row in fold_stats) for name in ("n", "total"))
        out_of_fold_mean = F.lit(
            [(total - row.total) / (n - row.n) for row in fold_stats]
        )[F.col("fold")]

        def smoothed_mean(n: Column, total: Column, prior: Column | float) -> Column:
            return (total + config.smoothing * prior) / (n + config.smoothing)

        tables, encoded = {}, training
        for input_col, output_col in config.codes.items():
            category_stats = stage(training.groupBy(input_col, "fold").agg(*agg_exprs))
            encoding = smoothed_mean(F.sum("n"), F.sum("total"), total / n).alias(
                output_col
            )
            tables[input_col] = stage(category_stats.groupBy(input_col).agg(encoding))
            category_window = Window.partitionBy(input_col)
            out_of_fold_stats = (
                F.sum(stat).over(category_window) - F.col(stat)
                for stat in ("n", "total")
            )
            lookup = category_stats.select(
                input_col,
                "fold",
                smoothed_mean(*out_of_fold_stats, out_of_fold_mean).alias(output_col),
            )
            encoded = join_lookup(encoded, lookup, [input_col, "fold"])
        return cls(tables, total / n), stage(encoded)

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add the encoded columns to rows that were not used to fit the encoder."""
        for input_col, table in self.tables.items():
            output_col = table.columns[-1]
            rows = join_materialized_lookup(
                rows.drop(output_col), table, [input_col], "left"
            ).fillna({output_col: self.mean})
        return rows
