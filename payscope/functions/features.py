"""Base features for job postings. None of them depends on a salary column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from payscope.settings import DEFAULTS, FeatureRules

# Report labels for senior and non-senior roles.
PREMIUM_SEGMENT = "Premium (Senior/Lead)"
STANDARD_SEGMENT = "Standard (Junior/Mid)"


def is_senior(rules: FeatureRules = DEFAULTS.features) -> Column:
    """Return true if `job_level` exactly matches a senior level; false otherwise or if null."""
    return F.coalesce(F.col("job_level").isin(*rules.senior_levels), F.lit(False))


def segment(rules: FeatureRules = DEFAULTS.features) -> Column:
    """Return the posting's pay segment label."""
    return F.when(is_senior(rules), PREMIUM_SEGMENT).otherwise(STANDARD_SEGMENT)


def experience_tier(rules: FeatureRules = DEFAULTS.features) -> Column:
    """Count the tier bounds the required years exceed. Most postings lack them: `missing_tier`."""
    years = F.nanvl(F.col("experience_required"), F.lit(None))
    tier = sum(((years > bound).cast("int") for bound in rules.tier_bounds), F.lit(0))
    return F.coalesce(tier, F.lit(rules.missing_tier))


def remote_flag() -> Column:
    """Encode `is_remote` as 1 or 0, preserving nulls."""
    return F.col("is_remote").cast("int")


def active_indicators(rules: FeatureRules = DEFAULTS.features) -> Column:
    """Return the names of the one-hot indicators that are set for the posting."""
    names = [
        F.concat(F.lit(f"{column}_"), column)
        for column in sorted(rules.encoded_columns)
    ]
    return F.array_compact(F.array(*names))
