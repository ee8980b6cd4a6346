"""Salary prediction intervals computed from a model's residuals on held-out data.

Uses split conformal prediction (Lei et al., 2018), which makes no assumptions about the residual
distribution. It does assume that undisclosed and disclosed salaries follow the same distribution.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.operators.joins import join_lookup
from payscope.operators.quantiles import group_quantiles
from payscope.runtime import run_concurrently
from payscope.settings import DEFAULTS, Ranges


def with_prediction_intervals(
    predictions_df: DataFrame,
    calibration_df: DataFrame,
    config: Ranges = DEFAULTS.ranges,
) -> DataFrame:
    """Add `salary_low` and `salary_high`. Both inputs must have `country` and `pred_log` columns.

    Countries with too few calibration rows fall back to global residuals and are flagged `pooled`.
    """
    quantiles = {"below": (1 - config.coverage) / 2, "above": (1 + config.coverage) / 2}
    residual = (F.col("log_salary") - F.col("pred_log")).alias("value")
    residuals_df = calibration_df.select("country", residual, F.lit(0).alias("pool"))

    def join_country_quantiles() -> DataFrame:
        quantiles_df = group_quantiles(residuals_df, ["country"], quantiles).filter(
            F.col("n") >= config.least_rows
        )
        return join_lookup(predictions_df, quantiles_df, ["country"], "left")

    joined_df, pooled = run_concurrently(
        predictions_df.sparkSession,
        join_country_quantiles,
        lambda: group_quantiles(residuals_df, ["pool"], quantiles).first(),
    )
    low, high = (
        F.col("pred_log") + F.coalesce(name, F.lit(pooled[name])) for name in quantiles
    )
    return joined_df.select(
        *predictions_df.columns,
        F.expm1(low).alias("salary_low"),
        F.expm1(high).alias("salary_high"),
        F.col("n").isNull().alias("pooled"),
    )
