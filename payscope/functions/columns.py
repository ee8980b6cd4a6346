"""General-purpose column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def quoted(name: str) -> str:
    """Backtick-quote a column name, since names derived from data may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers and false for null, NaN and infinities."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def is_unexpected_value(name: str, expected: Sequence[str]) -> Column:
    """Return true if the column value is non-null and not in `expected`."""
    return F.col(name).isNotNull() & ~F.col(name).isin(*expected)


def fill_unknown(name: str) -> Column:
    """Replace null categories with `UNKNOWN` so that those rows still appear in reports."""
    return F.coalesce(F.col(name), F.lit(UNKNOWN))


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero."""
    return F.try_divide(100.0 * part, total)


def string_array(values: Sequence[str]) -> Column:
    """Build a string array literal that keeps its type when empty."""
    return F.lit(list(values)).cast("array<string>")


def position_in(values: Sequence[str], value: Column) -> Column:
    """Return the 1-based index of `value` in `values`, or null if it is not found."""
    return F.nullifzero(F.array_position(string_array(values), value)).cast("int")


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group's values differ, without the floating-point error of a variance."""
    return F.max(value) > F.min(value)


def row_hash(columns: Sequence[str]) -> Column:
    """Compute a 128-bit hash of the given columns, to compare rows without shuffling their text.

    `xxhash64` skips nulls, so the null mask is hashed too. The two 64-bit halves use different
    seeds and opposite column orders.
    """
    exprs = [quoted(name) for name in columns] + [
        f"isnull({quoted(name)})" for name in columns
    ]
    args = ", ".join(exprs)
    reversed_args = ", ".join(reversed(exprs))
    return F.expr(
        f"struct(xxhash64(1, {args}) AS high, xxhash64(2, {reversed_args}) AS low)"
    )
