"""Estimate the salary premium of a posting attribute, controlling for the other features.

Comparing medians confounds a skill with the seniority of the roles that require it. A least-squares
regression of log salary separates the two effects and provides confidence intervals.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.columns import fill_unknown
from payscope.functions.normal import Z_95
from payscope.models.moments import (
    centre_moments,
    solve_least_squares,
    collect_group_moments,
    rank,
)
from payscope.operators.encoding import FeatureSpace
from payscope.runtime import create_local_df

# A flag whose unexplained share of variance is below this is collinear with the other features.
_MIN_UNEXPLAINED_SHARE = 1e-9

_EFFECTS_SCHEMA = "country_name string, feature string, n bigint, n_with bigint, log double, error double"


def premiums_by_country(
    df: DataFrame, space: FeatureSpace, flags: Sequence[str]
) -> DataFrame:
    """Estimate the premium for each binary feature by country, with a 95% confidence interval.

    All countries and flags are computed in a single pass. The premium is null if the flag is
    collinear with the other features. The interval is also null if there are too few rows.
    """
    effects = [
        (country, *effect)
        for country, moments in collect_group_moments(
            df, space, fill_unknown("country")
        ).items()
        for effect in _estimate_effects(moments, space, flags)
    ]
    effect = F.col("log")
    margin = Z_95 * F.col("error")
    bounds = {
        "premium_pct": effect,
        "low_pct": effect - margin,
        "high_pct": effect + margin,
    }
    percentages = {name: 100 * F.expm1(bound) for name, bound in bounds.items()}
    effects_df = create_local_df(df.sparkSession, effects, _EFFECTS_SCHEMA)
    return effects_df.withColumns(percentages).drop("log", "error")


def _estimate_effects(
    moments: np.ndarray, space: FeatureSpace, flags: Sequence[str]
) -> Iterator[tuple]:
    """Yield each flag's row counts, coefficient and standard error.

    The standard error uses the residual from regressing the flag on the other features (Frisch and
    Waugh, 1933), which is valid even though those features are collinear with each other.
    """
    n = int(moments[0, 0])
    centred = centre_moments(moments)
    gram, xty = centred[:-1, :-1], centred[:-1, -1]
    coefficients = solve_least_squares(gram, xty)
    rss = max(0.0, centred[-1, -1] - coefficients @ xty)
    residual_dof = n - 1 - rank(gram)
    for flag in flags:
        index = space.names.index(flag)
        controls = np.delete(np.arange(len(gram)), index)
        cross_products = gram[controls, index]
        flag_rss = gram[index, index] - cross_products @ solve_least_squares(
            gram[np.ix_(controls, controls)], cross_products
        )
        coefficient = std_error = None
        if flag_rss > _MIN_UNEXPLAINED_SHARE * gram[index, index]:
            coefficient = float(coefficients[index])
            std_error = (
                math.sqrt(rss / residual_dof / flag_rss) if residual_dof > 0 else None
            )
        yield flag, n, int(moments[0, index + 1]), coefficient, std_error
