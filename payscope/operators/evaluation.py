"""Evaluation metrics and error analysis for salary predictions.

Errors are reported in salary units for interpretability, and R-squared on the log scale on which
the models are fitted. A negative residual means that pay was under-predicted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from payscope.functions.columns import (
    is_finite,
    fill_unknown,
    percent,
    has_multiple_values,
)
from payscope.functions.features import segment
from payscope.functions.normal import Z_95
from payscope.functions.salary import log_salary
from payscope.operators.cleaning import select_modelling_rows
from payscope.operators.joins import find_hot_keys, join_lookup, join_salted
from payscope.operators.quantiles import box_stats
from payscope.operators.ranking import top_n_per_group
from payscope.runtime import collect_bounded, run_concurrently, stage
from payscope.settings import DEFAULTS, FeatureRules, Targets

MAX_REGISTERED_MODELS = 10_000
MAX_REPORT_GROUPS = 100_000

RESIDUAL_COLUMNS = (
    "model_name",
    "job_id",
    "country_name",
    "level_name",
    "segment",
    "pred_log",
    "pred_sal",
    "actual_sal",
    "residual",
)


def residual() -> Column:
    """Return predicted minus actual salary."""
    return F.expm1("pred_log") - F.col("salary_avg")


def with_residuals(
    rows: DataFrame, rules: FeatureRules = DEFAULTS.features
) -> DataFrame:
    """Add salary-scale residuals and grouping columns to postings that have a `pred_log`."""
    return rows.withColumns(
        {
            "country_name": fill_unknown("country"),
            "level_name": fill_unknown("job_level"),
            "segment": segment(rules),
            "pred_sal": F.expm1("pred_log"),
            "actual_sal": F.col("salary_avg"),
            "residual": residual(),
        }
    )


def join_predictions(
    postings: DataFrame, predictions: DataFrame, *keep_cols: str
) -> DataFrame:
    """Join the valid predictions to the modelling rows on `job_id`.

    Both sides are deduplicated first, so exact duplicates cannot fan out in the join. Jobs with
    very many distinct rows or predictions are salted across tasks.
    """
    join_keys = ["job_id"]
    actuals = select_modelling_rows(
        postings, *join_keys, "country", "job_level", "salary_avg", *keep_cols
    )
    raw_predictions = predictions.select("job_id", "model_name", "pred_log")
    valid_predictions = raw_predictions.filter(
        F.col("job_id").isNotNull() & is_finite("pred_log")
    )
    (actuals, actual_hot_keys), (valid_predictions, prediction_hot_keys) = (
        run_concurrently(
            postings.sparkSession,
            lambda: _detect_hot_jobs(actuals.drop("row_key"), postings),
            lambda: _detect_hot_jobs(valid_predictions.distinct(), valid_predictions),
        )
    )
    return join_salted(
        actuals,
        valid_predictions,
        join_keys,
        "inner",
        actual_hot_keys,
        prediction_hot_keys,
    )


def _detect_hot_jobs(
    deduplicated: DataFrame, raw: DataFrame
) -> tuple[DataFrame, dict[int, int]]:
    """Return the deduplicated rows and their hot `job_id` keys.

    The raw ids usually show that there are no hot keys. Otherwise the deduplicated rows are
    checked too: salting a key that is hot only because of duplicates would needlessly replicate
    its matching rows on the other side of the join.
    """
    if not find_hot_keys(raw, ["job_id"]):
        return deduplicated, {}
    staged_df = stage(deduplicated)
    return staged_df, find_hot_keys(staged_df, ["job_id"])


def scores(predictions: DataFrame, *group_cols: str, **extra_aggs: Column) -> DataFrame:
    """Score `pred_log` against actual pay per group: `n`, any `extra_aggs`, `mae`, `rmse`, `r2`."""
    error, target = residual(), log_salary()
    unexplained_fraction = F.try_divide(
        F.avg(F.pow(F.col("pred_log") - target, 2)), F.var_pop(target)
    )
    return predictions.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.when(has_multiple_values(target), 1 - unexplained_fraction).alias("r2"),
    )


def error_metrics_by(residuals: DataFrame, *group_cols: str) -> DataFrame:
    """Compute `n`, `mean_residual` (the bias), `mae` and `rmse` per group."""
    error = F.col("residual")
    return residuals.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        F.avg(error).alias("mean_residual"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )


def compare_to_targets(
    metrics: DataFrame, targets: Targets = DEFAULTS.targets
) -> DataFrame:
    """Compare each `mae` with the legacy method's MAE and the target MAE."""
    improvement = targets.legacy_mae - F.col("mae")
    return metrics.withColumns(
        {
            "improvement": improvement,
            "improvement_pct": percent(improvement, F.lit(targets.legacy_mae)),
            "gap_to_target": F.col("mae") - targets.target_mae,
        }
    )


@dataclass(frozen=True)
class ModelBenchmark:
    """A comparison of registered models on the postings that all of them have predictions for."""

    pairs: DataFrame
    standings: list[Row]

    @property
    def winner(self) -> str | None:
        return self.standings[0].model_name if self.standings else None

    @property
    def winning_pairs(self) -> DataFrame:
        return self.pairs.filter(F.col("model_name") == self.winner)


def benchmark_models(
    postings: DataFrame,
    predictions: DataFrame,
    registry: DataFrame,
    rules: FeatureRules = DEFAULTS.features,
) -> ModelBenchmark:
    """Rank the registered models by MAE, breaking ties by registry order.

    Only jobs predicted by every candidate are scored, so a model cannot rank first by skipping
    hard postings. A registered model with no usable predictions is not a candidate.
    """
    registered_models = registry.groupBy("model_name").agg(F.min("registry_order"))
    registry_order = dict(
        collect_bounded(registered_models, MAX_REGISTERED_MODELS, "registered models")
    )
    registered_predictions = predictions.filter(
        F.col("model_name").isin(*registry_order)
    )
    pairs = stage(join_predictions(postings, registered_predictions))
    candidates = collect_bounded(
        pairs.select("model_name").distinct(), len(registry_order), "entrants"
    )
    coverage = pairs.groupBy("job_id").agg(
        F.count_distinct("model_name").alias("models")
    )
    shared_jobs = coverage.filter(F.col("models") == len(candidates)).select("job_id")
    shared_pairs = with_residuals(
        join_lookup(pairs, shared_jobs, ["job_id"], "semi"), rules
    )
    results = collect_bounded(
        scores(shared_pairs, "model_name"), len(registry_order), "scored models"
    )
    results.sort(
        key=lambda row: (
            error_sort_key(row.mae),
            registry_order[row.model_name],
            row.model_name,
        )
    )
    return ModelBenchmark(shared_pairs, results)


def paired_error_differences(benchmark: ModelBenchmark) -> DataFrame:
    """Summarize how much each other model's per-job absolute error exceeds the best model's.

    Model errors are correlated on hard postings, so these paired differences are far less noisy
    than the two MAEs. `is_clear` means that the margin's 95% confidence interval lies above zero.
    """
    abs_error = F.avg(F.abs("residual")).alias("miss")
    job_errors = stage(benchmark.pairs.groupBy("job_id", "model_name").agg(abs_error))
    is_best_model = F.col("model_name") == benchmark.winner
    best_model_errors = job_errors.filter(is_best_model).select(
        "job_id", F.col("miss").alias("winning_miss")
    )
    error_diff = F.col("miss") - F.col("winning_miss")
    n = F.count("*")
    standard_error = F.stddev_samp(error_diff) / F.sqrt(n)
    is_significant = F.coalesce(F.avg(error_diff) > Z_95 * standard_error, F.lit(False))
    return (
        job_errors.filter(~is_best_model)
        .join(best_model_errors, "job_id")
        .groupBy("model_name", F.lit(benchmark.winner).cast("string").alias("winner"))
        .agg(
            n.alias("n_jobs"),
            F.avg(error_diff).alias("margin"),
            standard_error.alias("standard_error"),
            percent(F.count_if(error_diff < 0), n).alias("closer_pct"),
            is_significant.alias("is_clear"),
        )
    )


def error_sort_key(error: float) -> float:
    """Round off floating-point noise caused by summation order, so that equivalent models tie."""
    return float(f"{error:.12g}")


def build_report_fields(
    best_model: str | None,
    results: Mapping[str, Row],
    residuals: DataFrame,
    targets: Targets,
) -> dict[str, Any]:
    """Build the JSON comparison report: all models' `scores` and the best model's bias and error."""

    def collect_metric(group_col: str, metric: str) -> dict[str, float]:
        metric_df = error_metrics_by(residuals, group_col).select(group_col, metric)
        return dict(
            sorted(
                collect_bounded(metric_df, MAX_REPORT_GROUPS, f"values of {group_col}")
            )
        )

    by_country, by_level, by_segment = run_concurrently(
        residuals.sparkSession,
        lambda: collect_metric("country_name", "mean_residual"),
        lambda: collect_metric("level_name", "mean_residual"),
        lambda: collect_metric("segment", "mae"),
    )
    return {
        "best_model": best_model,
        "results": {
            name: {score.upper(): row[score] for score in ("mae", "rmse", "r2")}
            for name, row in results.items()
        },
        "legacy_mae": targets.legacy_mae,
        "industry_target_mae": targets.target_mae,
        "bias_country": by_country,
        "bias_level": by_level,
        "segment_mae": by_segment,
        "test_rows": results[best_model].n if results else 0,
    }


def residual_boxplot_stats(
    residuals: DataFrame, levels: Sequence[str] = DEFAULTS.categories.levels
) -> DataFrame:
    """Compute box-plot statistics of each model's residuals by country, expected level and segment."""
    level = F.when(F.col("level_name").isin(*levels), F.col("level_name"))
    dimensions = [
        F.col("country_name").alias("country"),
        level.alias("job_level"),
        "segment",
    ]
    values = stage(
        residuals.select("model_name", F.col("residual").alias("value"), *dimensions)
    )
    unpivoted_df = values.unpivot(
        ["model_name", "value"], None, "dimension", "group_name"
    )
    group_cols = ["model_name", "dimension", "group_name"]
    return box_stats(unpivoted_df.dropna(subset="group_name"), group_cols)


def scatter_points(residuals: DataFrame) -> DataFrame:
    """Return actual versus predicted salaries, with the endpoints of the identity line."""
    min_salary, max_salary = residuals.agg(
        F.min("actual_sal"), F.max("actual_sal")
    ).first()
    return residuals.select(
        "model_name",
        "job_id",
        "segment",
        "actual_sal",
        "pred_sal",
        F.lit(min_salary).cast("double").alias("line_min"),
        F.lit(max_salary).cast("double").alias("line_max"),
    )


def calibration(residuals: DataFrame, bands_per_log_unit: int = 10) -> DataFrame:
    """Compare each model's mean predicted and actual salary within narrow prediction bands."""
    band = F.floor(F.col("pred_log") * bands_per_log_unit)
    return residuals.groupBy(
        "model_name",
        F.expm1(band / bands_per_log_unit).alias("band_low"),
        F.expm1((band + 1) / bands_per_log_unit).alias("band_high"),
    ).agg(
        F.count("*").alias("n"),
        F.avg("pred_sal").alias("mean_predicted"),
        F.avg("actual_sal").alias("mean_actual"),
        F.avg(F.abs("residual")).alias("mae"),
    )


def leave_one_group_out_scores(residuals: DataFrame, group_col: str) -> DataFrame:
    """Score each model with one value of `group_col` excluded at a time, in a single aggregation.

    The remaining groups are totalled with prefix and suffix sums. Subtracting from the grand total
    would lose precision whenever the excluded group accounts for nearly all of the error.
    """
    error, target = F.col("residual"), log_salary()
    group_stats = residuals.groupBy(
        "model_name", F.col(group_col).alias("left_out")
    ).agg(
        F.count("*").alias("rows"),
        F.sum(F.abs(error)).alias("absolute"),
        F.sum(error * error).alias("squared"),
        F.sum(F.pow(F.col("pred_log") - target, 2)).alias("log_squared"),
        F.avg(target).alias("mean"),
        F.var_pop(target).alias("variance"),
        F.min(target).alias("least"),
        F.max(target).alias("greatest"),
    )
    model_window = Window.partitionBy("model_name")
    prefix_suffix_windows = [
        model_window.orderBy(direction("left_out")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        for direction in (F.asc, F.desc)
    ]

    def sum_other_groups(value: Column | str) -> Column:
        prefix_sum, suffix_sum = (
            F.zeroifnull(F.sum(value).over(window)) for window in prefix_suffix_windows
        )
        return prefix_sum + suffix_sum

    row_count, shift = F.col("rows"), F.col("shift")
    overall_mean = F.sum(row_count * F.col("mean")).over(model_window) / F.sum(
        row_count
    ).over(model_window)
    n = sum_other_groups(row_count)
    shifted_sum_squares = sum_other_groups(
        row_count * (F.col("variance") + shift * shift)
    )
    total_sum_squares = shifted_sum_squares - F.try_divide(
        F.pow(sum_other_groups(row_count * shift), 2), n
    )
    max_target = F.greatest(
        *(F.max("greatest").over(window) for window in prefix_suffix_windows)
    )
    min_target = F.least(
        *(F.min("least").over(window) for window in prefix_suffix_windows)
    )
    return group_stats.withColumn("shift", F.col("mean") - overall_mean).select(
        "model_name",
        "left_out",
        n.alias("n"),
        F.try_divide(sum_other_groups("absolute"), n).alias("mae"),
        F.sqrt(F.try_divide(sum_other_groups("squared"), n)).alias("rmse"),
        F.when(
            max_target > min_target,
            1 - F.try_divide(sum_other_groups("log_squared"), total_sum_squares),
        ).alias("r2"),
        F.sqrt(
            F.sum("squared").over(model_window) / F.sum(row_count).over(model_window)
        ).alias("rmse_all"),
    )


def largest_errors(residuals: DataFrame, group_col: str, size: int) -> DataFrame:
    """Return the top `size` postings by absolute error per model and non-null `group_col` value."""
    order_by = [F.abs("residual").desc(), "job_id", "actual_sal", "pred_log"]
    top_errors = top_n_per_group(
        residuals.dropna(subset=group_col), ["model_name", group_col], order_by, size
    )
    return top_errors.select(
        "model_name", group_col, "position", "job_id", "actual_sal", "residual"
    )
