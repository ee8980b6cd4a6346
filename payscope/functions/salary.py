"""Column expressions for identifying disclosed, valid and misreported salaries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from payscope.functions.columns import is_finite
from payscope.settings import DEFAULTS, CurrencyRule


def is_labelled() -> Column:
    """Return true if the posting is flagged as disclosing pay. A null flag counts as false."""
    return F.col("has_salary").eqNullSafe(True)


def has_valid_salary() -> Column:
    """Return true if the salary is finite and above the -1 sentinel, so `log1p` is defined."""
    return is_finite("salary_avg") & (F.col("salary_avg") > -1)


def is_modelling_eligible() -> Column:
    """Return true for postings eligible for model training and evaluation."""
    return is_labelled() & has_valid_salary()


def log_salary(salary: Column | str = "salary_avg") -> Column:
    """Return the model target, ln(1 + salary), which reduces the right skew of salaries."""
    return F.log1p(salary)


def is_local_currency(rule: CurrencyRule = DEFAULTS.currency) -> Column:
    """Return true if the salary is too large to be in USD for its market."""
    return (
        F.col("country").eqNullSafe(rule.country)
        & is_finite("salary_avg")
        & (F.col("salary_avg") >= rule.threshold)
    )


def to_usd(column: str, rule: CurrencyRule = DEFAULTS.currency) -> Column:
    """Convert a salary column to USD where the posting reports pay in local currency."""
    return F.when(is_local_currency(rule), F.col(column) * rule.rate).otherwise(
        F.col(column)
    )
