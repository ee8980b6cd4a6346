"""Deduplicate postings to their latest scrape and detect changes since their first scrape."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.functions.columns import percent
from payscope.functions.salary import is_modelling_eligible
from payscope.operators.joins import join_lookup
from payscope.schema import CONTENT_COLUMNS, POSTING_COLUMNS

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"

_MICROS_PER_DAY = 86_400e6


def _recency_key() -> Column:
    """Return a sort key on scrape time, not arrival order, with `delivery_id` as tiebreaker."""
    return F.struct("scraped_at", "delivery_id")


def as_histories(deliveries: DataFrame) -> DataFrame:
    """Convert each delivery to a history record with a delivery count of one."""
    return deliveries.select(
        *POSTING_COLUMNS,
        "delivery_id",
        "scraped_at",
        F.col("scraped_at").alias("first_scraped_at"),
        F.lit(1).cast("long").alias("n_deliveries"),
    )


def combine_histories(histories: DataFrame) -> DataFrame:
    """Aggregate to one row per job with its latest version, first scrape time and delivery count.

    The aggregation is associative and commutative, so the result is independent of batching,
    and heavily skewed jobs are partially aggregated before the shuffle.
    """
    version = F.struct(*CONTENT_COLUMNS, "delivery_id", "scraped_at")
    jobs = histories.groupBy("job_id").agg(
        F.max_by(version, _recency_key()).alias("newest"),
        F.min("first_scraped_at").alias("first_scraped_at"),
        F.sum("n_deliveries").alias("n_deliveries"),
    )
    return jobs.select("job_id", "newest.*", "first_scraped_at", "n_deliveries")


def combine_two_histories(one: Column, other: Column) -> Column:
    """Merge two history structs for the same job using the rules of `combine_histories`."""
    one_key, other_key = (
        F.struct(row.scraped_at, row.delivery_id) for row in (one, other)
    )
    latest = F.when(other_key > one_key, other).otherwise(one)
    earliest = F.least(one.first_scraped_at, other.first_scraped_at)
    n_deliveries = one.n_deliveries + other.n_deliveries
    return latest.withField("first_scraped_at", earliest).withField(
        "n_deliveries", n_deliveries
    )


def pay_revisions(deliveries: DataFrame) -> DataFrame:
    """Return jobs whose first and latest scrapes differ in salary, with the type of `change`."""
    salary = F.when(is_modelling_eligible(), F.col("salary_avg"))
    jobs = deliveries.groupBy("job_id").agg(
        F.min_by(salary, _recency_key()).alias("first_salary"),
        F.max_by(salary, _recency_key()).alias("last_salary"),
        (F.unix_micros(F.max("scraped_at")) - F.unix_micros(F.min("scraped_at"))).alias(
            "micros"
        ),
    )
    first_salary = F.col("first_salary")
    last_salary = F.col("last_salary")
    change_type = (
        F.when(first_salary.isNull(), "disclosed")
        .when(last_salary.isNull(), "withdrawn")
        .when(last_salary > first_salary, "raised")
        .otherwise("cut")
    )
    return jobs.filter(~first_salary.eqNullSafe(last_salary)).select(
        "job_id",
        change_type.alias("change"),
        first_salary,
        last_salary,
        percent(last_salary - first_salary, first_salary).alias("change_pct"),
        (F.col("micros") / _MICROS_PER_DAY).alias("days_apart"),
    )


def build_initial_store(postings: DataFrame) -> DataFrame:
    """Build the initial merge target from deduplicated postings, with null scrape metadata."""
    return postings.distinct().withColumns(
        {
            "delivery_id": F.lit(None).cast("long"),
            "scraped_at": F.lit(None).cast("timestamp"),
            "origin": F.lit(KEPT),
        }
    )


def get_feed_upserts(target: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each job's latest delivery for upsert, unless the target is at least as recent.

    `origin` is relative to the initial table, so a job inserted by an earlier merge stays
    'inserted'.
    """
    stored_versions = (
        join_lookup(target, deliveries.select("job_id").distinct(), ["job_id"])
        .groupBy("job_id")
        .agg(
            F.max(_recency_key()).alias("held"),
            F.bool_or(F.col("origin") != INSERTED).alias("known"),
        )
    )
    latest = combine_histories(as_histories(deliveries))
    origin = F.when(F.col("known"), UPDATED).otherwise(INSERTED)
    return (
        latest.join(stored_versions, "job_id", "left")
        .filter(F.col("held").isNull() | (_recency_key() > F.col("held")))
        .select(*POSTING_COLUMNS, "delivery_id", "scraped_at", origin.alias("origin"))
    )
