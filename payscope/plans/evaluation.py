"""Jobs that evaluate external models' predictions from the `model_predictions` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.columns import position_in
from payscope.operators import evaluation
from payscope.runtime import create_local_df, new_scratch_path
from payscope.settings import DEFAULTS, Settings
from payscope.sources.storage import write_json, write_table
from payscope.sources.tables import read_postings, read_report, read_table

MISSES_PER_COMPANY = 3


def evaluation_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select the best registered model and return diagnostics, one row per report field and item.

    Writes `metrics.json` and the best model's `residuals`. The result is read back from the report.
    """
    out_dir = out_dir or new_scratch_path(spark, "evaluation")
    benchmark = _compare_registered_models(spark, data_dir, settings)
    results = {row.model_name: row for row in benchmark.standings}
    residuals_df = benchmark.winning_pairs.select(*evaluation.RESIDUAL_COLUMNS)
    residuals_df = write_table(residuals_df, f"{out_dir}/residuals")
    report = evaluation.build_report_fields(
        benchmark.winner, results, residuals_df, settings.targets
    )
    write_json(spark, f"{out_dir}/metrics.json", report)
    report_df = read_report(spark, f"{out_dir}/metrics.json")
    return _flatten_report(report_df.filter(F.col("best_model").isNotNull()))


def residuals(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join predictions to postings and add salary-scale residuals and display labels."""
    return _load_residuals(spark, data_dir, settings).select(
        *evaluation.RESIDUAL_COLUMNS
    )


def score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's MAE, RMSE and R-squared over all postings it has predictions for."""
    return evaluation.scores(_load_residuals(spark, data_dir), "model_name")


def scorecard(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare registered models to the legacy and target MAE on the postings they all cover."""
    benchmark = _compare_registered_models(spark, data_dir, settings)
    rows = [
        (*result, result.model_name == benchmark.winner)
        for result in benchmark.standings
    ]
    schema = "model_name string, n bigint, mae double, rmse double, r2 double, is_best boolean"
    return evaluation.compare_to_targets(
        create_local_df(spark, rows, schema), settings.targets
    )


def best_model(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the best model's scorecard row."""
    return (
        scorecard(spark, data_dir, settings=settings).filter("is_best").drop("is_best")
    )


def winner_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the best model's margin over each other registered model and its significance."""
    return evaluation.paired_error_differences(
        _compare_registered_models(spark, data_dir, DEFAULTS)
    )


def baseline_comparison(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each model's MAE by country to the legacy and target MAE."""
    group_cols = ["model_name", "country_name"]
    errors = evaluation.error_metrics_by(
        _load_residuals(spark, data_dir), *group_cols
    ).select(*group_cols, "n", "mae")
    return evaluation.compare_to_targets(errors, settings.targets)


def bias_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's bias (mean residual) by country."""
    errors = evaluation.error_metrics_by(
        _load_residuals(spark, data_dir), "model_name", "country_name"
    )
    return errors.select("model_name", "country_name", "n", "mean_residual")


def bias_by_level(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model's bias (mean residual) by job level."""
    errors = evaluation.error_metrics_by(
        _load_residuals(spark, data_dir), "model_name", "level_name"
    )
    level_order = position_in(settings.categories.levels, F.col("level_name")).alias(
        "level_order"
    )
    return errors.select("model_name", "level_name", level_order, "n", "mean_residual")


def segment_mae(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model's MAE for the premium and standard segments."""
    errors = evaluation.error_metrics_by(
        _load_residuals(spark, data_dir, settings), "model_name", "segment"
    )
    return errors.select("model_name", "segment", "n", "mae")


def residual_box_stats(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact box-plot statistics of each model's residuals by country, level and segment."""
    return evaluation.residual_boxplot_stats(
        _load_residuals(spark, data_dir, settings), settings.categories.levels
    )


def actual_vs_predicted(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the best model's actual and predicted salaries, with the identity line's endpoints."""
    return evaluation.scatter_points(
        _compare_registered_models(spark, data_dir, settings).winning_pairs
    )


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean actual salary per prediction bin to show where each model underpredicts.

    Unlike `actual_vs_predicted`, the output is small enough to plot at any data volume.
    """
    return evaluation.calibration(_load_residuals(spark, data_dir))


def scores_without_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-country-out metrics per model to show which country drives the error."""
    return evaluation.leave_one_group_out_scores(
        _load_residuals(spark, data_dir), "country_name"
    )


def largest_misses_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings with the largest absolute error for each model and company."""
    residuals_df = _load_residuals(spark, data_dir, DEFAULTS, "company")
    return evaluation.largest_errors(residuals_df, "company", MISSES_PER_COMPANY)


def _load_residuals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, *extra_cols: str
) -> DataFrame:
    postings = read_postings(spark, data_dir, settings)
    predictions = read_table(spark, data_dir, "model_predictions")
    joined_df = evaluation.join_predictions(postings, predictions, *extra_cols)
    return evaluation.with_residuals(joined_df, settings.features)


def _compare_registered_models(
    spark: SparkSession, data_dir: str, settings: Settings
) -> evaluation.ModelBenchmark:
    return evaluation.benchmark_models(
        read_postings(spark, data_dir, settings),
        read_table(spark, data_dir, "model_predictions"),
        read_table(spark, data_dir, "candidate_models"),
        settings.features,
    )


def _flatten_report(report: DataFrame) -> DataFrame:
    def get_metric_by_model(metric: str) -> Column:
        return F.transform_values("results", lambda _, metrics: metrics[metric])

    best_model_name = F.col("best_model")
    fields = {
        **{
            metric.lower(): get_metric_by_model(metric)
            for metric in ("MAE", "RMSE", "R2")
        },
        "best_model": F.create_map(
            best_model_name, get_metric_by_model("MAE")[best_model_name]
        ),
        **{name: F.col(name) for name in ("bias_country", "bias_level", "segment_mae")},
        **{
            name: F.create_map(F.lit("all"), F.col(name).cast("double"))
            for name in ("legacy_mae", "industry_target_mae", "test_rows")
        },
    }
    unpivoted_df = report.withColumns(fields).unpivot(
        [], list(fields), "field", "items"
    )
    return unpivoted_df.select("field", F.explode("items").alias("item", "value"))
