"""Weekly trends in advertised salaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.columns import fill_unknown
from payscope.functions.dates import utc_week
from payscope.functions.salary import is_modelling_eligible
from payscope.operators.quantiles import group_medians
from payscope.runtime import run_concurrently, stage

ROLLING_WEEKS = 4

_MARKET_KEYS = ["country_name", "level_name"]


def weekly_observations(deliveries: DataFrame) -> DataFrame:
    """Return the market and salary `value` from each job's latest scrape per week.

    A job is omitted for the week if that scrape has no usable salary.
    """
    observation = F.struct(
        fill_unknown("country").alias("country_name"),
        fill_unknown("job_level").alias("level_name"),
        F.when(is_modelling_eligible(), F.col("salary_avg")).alias("value"),
    )
    latest = F.max_by(observation, F.struct("scraped_at", "delivery_id")).alias("last")
    latest_per_week = deliveries.groupBy(
        "job_id", utc_week("scraped_at").alias("week_start")
    ).agg(latest)
    return latest_per_week.select("week_start", "last.*").filter(
        F.col("value").isNotNull()
    )


def pay_trend(deliveries: DataFrame) -> DataFrame:
    """Compute exact weekly and four-week rolling medians and the week-over-week ratio per market."""
    observations = stage(weekly_observations(deliveries))
    group_cols = ["week_start", *_MARKET_KEYS]
    window_end_weeks = F.array(
        *(F.date_add("week_start", 7 * n) for n in range(ROLLING_WEEKS))
    )
    weekly, rolling = run_concurrently(
        deliveries.sparkSession,
        lambda: group_medians(observations, group_cols),
        lambda: group_medians(
            observations.withColumn("week_start", F.explode(window_end_weeks)),
            group_cols,
        ),
    )
    medians = weekly.toDF(*group_cols, "n", "median_salary").join(
        rolling.toDF(*group_cols, "n_4w", "median_4w"), group_cols
    )
    market_window = Window.partitionBy(_MARKET_KEYS).orderBy(F.unix_date("week_start"))
    previous_week_median = F.max("median_salary").over(
        market_window.rangeBetween(-7, -7)
    )
    return medians.withColumn(
        "week_ratio", F.try_divide("median_salary", previous_week_median)
    )
