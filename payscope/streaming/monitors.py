"""Streaming monitors for feed data quality and pricing model error.

Late deliveries update the daily and weekly aggregates they belong to. Late data is never dropped,
so there is no watermark; the aggregates hold only one row per period and country.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payscope.functions.columns import is_unexpected_value, fill_unknown, percent
from payscope.functions.dates import utc_day, utc_week
from payscope.operators.evaluation import with_residuals
from payscope.runtime import new_scratch_path
from payscope.settings import DEFAULTS, Settings
from payscope.sources.keyed_table import Combiner, KeyedTable
from payscope.sources.tables import read_feed_stream
from payscope.streaming.feed import run_available_now, foreach_batch, state_settings
from payscope.streaming.pricing import load_or_fit_pricing_model
from payscope.streaming.tables import deduplicate_labelled_rows

_WEEKLY_KEYS = ("week_start", "country_name")
_SUM_COLUMNS = ("n", "signed", "absolute")
_ERROR_SUMS_SCHEMA = (
    "week_start date, country_name string, n bigint, signed double, absolute double"
)


def stream_validation_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert counts of null salaries, unexpected categories and late rows into `daily_checks`."""
    out_dir = out_dir or new_scratch_path(spark, "stream-checks")
    feed = read_feed_stream(spark, data_dir, settings.feed.files_per_batch)
    counts = daily_checks(feed, settings)
    keys = ["scrape_day", "country_name"]
    table = KeyedTable(spark, f"{out_dir}/daily_checks", counts.schema, keys)
    with state_settings(spark, on_disk=False):
        run_available_now(
            out_dir, daily_checks=foreach_batch(counts, table.upsert, mode="update")
        )
    return table.read()


def daily_checks(deliveries: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute data quality metrics per scrape day and country, for streaming or batch input."""
    expected = settings.categories
    n_missing_salary = F.count_if(F.col("salary_avg").isNull())
    delay_in_hours = (
        F.unix_micros("received_at") - F.unix_micros("scraped_at")
    ) / 3.6e9
    return deliveries.groupBy(
        utc_day("scraped_at").alias("scrape_day"),
        fill_unknown("country").alias("country_name"),
    ).agg(
        F.count("*").alias("n_rows"),
        n_missing_salary.alias("n_missing_salary"),
        percent(n_missing_salary, F.count("*")).alias("missing_pct"),
        F.count_if(is_unexpected_value("country", expected.countries)).alias(
            "n_unexpected_country"
        ),
        F.count_if(is_unexpected_value("job_level", expected.levels)).alias(
            "n_unexpected_level"
        ),
        F.count_if(delay_in_hours > settings.feed.late_after_hours).alias("n_late"),
    )


def stream_bias_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track a saved model's weekly bias and error per country, as disclosed salaries arrive.

    Redelivered scrapes are deduplicated. Each micro-batch adds to the running sums in the
    `weekly_errors` table. Scoring runs per batch so that tree models can be monitored too.
    """
    out_dir = out_dir or new_scratch_path(spark, "stream-bias")
    feed = read_feed_stream(spark, data_dir, settings.feed.files_per_batch)
    model = load_or_fit_pricing_model(spark, data_dir, out_dir, model_dir, settings)
    schema = StructType.fromDDL(_ERROR_SUMS_SCHEMA)
    combiner = Combiner(_aggregate_error_sums, _merge_error_sums)
    table = KeyedTable(
        spark, f"{out_dir}/weekly_errors", schema, _WEEKLY_KEYS, combiner
    )

    def upsert_batch_errors(batch_df: DataFrame, batch_id: int) -> None:
        errors = with_residuals(model.price_engineered(batch_df)).select(
            utc_week("scraped_at").alias("week_start"),
            "country_name",
            F.lit(1).alias("n"),
            F.col("residual").alias("signed"),
            F.abs("residual").alias("absolute"),
        )
        table.upsert(errors, batch_id)

    scrapes = deduplicate_labelled_rows(feed, model.rules, "scraped_at")
    with state_settings(spark):
        run_available_now(
            out_dir, weekly_errors=foreach_batch(scrapes, upsert_batch_errors)
        )
    mae = F.col("absolute") / F.col("n")
    return table.read().select(
        *_WEEKLY_KEYS,
        "n",
        (F.col("signed") / F.col("n")).alias("mean_residual"),
        mae.alias("mae"),
        (mae > settings.targets.legacy_mae).alias("worse_than_legacy"),
    )


def _aggregate_error_sums(errors: DataFrame) -> DataFrame:
    return errors.groupBy(*_WEEKLY_KEYS).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def _merge_error_sums(one: Column, other: Column) -> Column:
    sums = ((one[name] + other[name]).alias(name) for name in _SUM_COLUMNS)
    return F.struct(*(one[name].alias(name) for name in _WEEKLY_KEYS), *sums)
