"""Feature drift between incoming postings and a model's training data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.columns import quoted
from payscope.operators.encoding import FeatureSpace
from payscope.operators.joins import null_safe_join
from payscope.operators.ranking import value_counts
from payscope.settings import FeatureRules

# Lower bound on shares, which keeps the PSI finite when a value is missing on one side.
SHARE_FLOOR = 0.0001


def population_stability_index(
    training: DataFrame, incoming: DataFrame, rules: FeatureRules, period_col: str
) -> DataFrame:
    """Compute the population stability index `psi` per input column and period of `incoming`.

    To avoid cross joining periods with all training values, each period starts from the PSI it
    would have if all of them were absent, then corrects for the values it does contain.
    """
    floor = F.lit(SHARE_FLOOR)
    expected = _value_shares(training, rules).select(
        "feature", "value", F.col("share").alias("expected")
    )
    initial_psi = expected.groupBy("feature").agg(
        F.sum(_psi_term(floor, F.col("expected"))).alias("start")
    )
    expected_share = F.coalesce("expected", floor)
    correction = _psi_term(F.col("share"), expected_share) - _psi_term(
        floor, expected_share
    )
    corrections = (
        null_safe_join(
            _value_shares(incoming, rules, period_col),
            expected,
            ["feature", "value"],
            "left",
        )
        .groupBy(period_col, "feature")
        .agg(F.sum("n").alias("n"), F.sum(correction).alias("correction"))
    )
    psi = F.greatest(F.zeroifnull("start") + F.col("correction"), F.lit(0.0))
    return corrections.join(initial_psi, "feature", "left").select(
        period_col, "feature", "n", psi.alias("psi")
    )


def _value_shares(df: DataFrame, rules: FeatureRules, *group_cols: str) -> DataFrame:
    numeric_cols = FeatureSpace(rules.base_features).numbers()
    imputed_df = df.withColumns(
        dict(zip(rules.base_features, numeric_cols, strict=True))
    )
    cell_counts = value_counts(imputed_df, *group_cols, *map(quoted, rules.inputs))
    string_cols = [
        F.col(quoted(name)).cast("string").alias(name) for name in rules.inputs
    ]
    counts = (
        cell_counts.unpivot([*group_cols, "n"], string_cols, "feature", "value")
        .groupBy(*group_cols, "feature", "value")
        .agg(F.sum("n").alias("n"))
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy(*group_cols, "feature"))
    return counts.withColumn("share", F.greatest(share, F.lit(SHARE_FLOOR)))


def _psi_term(actual: Column, expected: Column) -> Column:
    return (actual - expected) * F.log(actual / expected)
