"""Schemas for postings and related tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The required columns of a posting, in schema order.
POSTING_SCHEMA = StructType(
    [
        StructField("job_id", LongType()),
        StructField("job_title", StringType()),
        StructField("company", StringType()),
        StructField("location", StringType()),
        StructField("salary_min", DoubleType()),
        StructField("salary_max", DoubleType()),
        StructField("description", StringType()),
        StructField("country", StringType()),
        StructField("search_keyword", StringType()),
        StructField("experience_required", DoubleType()),
        StructField("degree_required", StringType()),
        StructField("skills", StringType()),
        StructField("num_skills", IntegerType()),
        StructField("job_level", StringType()),
        StructField("is_remote", BooleanType()),
        StructField("salary_avg", DoubleType()),
        StructField("has_salary", BooleanType()),
    ]
)
POSTING_COLUMNS = tuple(POSTING_SCHEMA.fieldNames())
CONTENT_COLUMNS = tuple(name for name in POSTING_COLUMNS if name != "job_id")
SALARY_COLUMNS = ("salary_min", "salary_max", "salary_avg")

FEED_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("scraped_at", TimestampType()),
        StructField("received_at", TimestampType()),
        *POSTING_SCHEMA.fields,
    ]
)

# Schema of `metrics.json`. Reports on external models omit the training-related fields.
REPORT_SCHEMA = """
    best_model string,
    results map<string, struct<MAE: double, RMSE: double, R2: double>>,
    legacy_mae double,
    industry_target_mae double,
    bias_country map<string, double>,
    bias_level map<string, double>,
    segment_mae map<string, double>,
    rf_best_params struct<max_depth: int, n_estimators: int>,
    gb_best_params struct<learning_rate: double, max_depth: int, n_estimators: int>,
    best_ridge_alpha double,
    overfit_depth int,
    vif_table array<struct<Feature: string, VIF: double>>,
    train_rows bigint,
    test_rows bigint,
    feature_cols array<string>
"""


def require_columns(df: DataFrame, required: Iterable[str] = POSTING_COLUMNS) -> None:
    """Raise a ValueError listing any required columns missing from the DataFrame."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in required if name not in existing_columns]
    if missing_columns:
        raise ValueError(f"Missing required columns: {', '.join(missing_columns)}")


def conform_to_schema(df: DataFrame, schema: StructType = POSTING_SCHEMA) -> DataFrame:
    """Select the schema's columns, cast them to their declared types and replace NaN with null.

    Scrapers use both NaN and null for missing values. Normalizing to null lets downstream steps
    compare, sort and count missing values consistently.
    """
    require_columns(df, schema.fieldNames())
    select_exprs = []
    for field in schema:
        expr = f"try_cast({field.name} AS {field.dataType.simpleString()})"
        if field.dataType == DoubleType():
            expr = f"nanvl({expr}, NULL)"
        select_exprs.append(f"{expr} AS {field.name}")
    return df.selectExpr(*select_exprs)
