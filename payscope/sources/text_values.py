"""Cast exported string fields to typed posting columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, StringType

from payscope.schema import POSTING_SCHEMA

# Placeholders that spreadsheets and DataFrame libraries write for missing values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Spark's cast also accepts Java numeric literals, so without this check "5d" would parse as 5.
_NUMBER_PATTERN = (
    r"(?i)\A\s*[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d{1,3})?|inf|infinity)\s*\z"
)


def cast_posting_columns() -> list[Column]:
    """Return expressions that cast each posting column from string to its schema type."""
    return [
        cast_text_column(field.name, field.dataType).alias(field.name)
        for field in POSTING_SCHEMA
    ]


def cast_text_column(name: str, data_type: DataType) -> Column:
    """Cast a string column to the given type. Null tokens and invalid values become null."""
    text = F.col(name)
    if data_type == StringType():
        return F.when(~text.isin(*NULL_TOKENS), text)
    if data_type == BooleanType():
        return F.when(F.lower(text) == "true", True).when(
            F.lower(text) == "false", False
        )
    numeric_text = F.when(text.rlike(_NUMBER_PATTERN), text)
    if data_type == DoubleType():
        return numeric_text.try_cast(data_type)
    # Cast via decimal to accept "4.0"; a double would lose precision on long IDs.
    decimal_value = numeric_text.try_cast("decimal(38, 18)")
    return F.when(
        decimal_value == F.floor(decimal_value), decimal_value.try_cast(data_type)
    )
