"""Job configuration and default values."""

import tomllib
from dataclasses import dataclass, fields, is_dataclass, replace
from fractions import Fraction
from itertools import product
from typing import Any

UNLIMITED_DEPTH = 30


@dataclass(frozen=True)
class Categories:
    """Expected categorical values for validation. Levels are ordered by seniority."""

    countries: tuple[str, ...] = ("USA", "UK", "Canada", "Australia", "India")
    levels: tuple[str, ...] = ("Junior", "Mid", "Senior", "Lead")


@dataclass(frozen=True)
class FeatureRules:
    """Feature engineering settings, saved with every model.

    The `encoded_columns` are one-hot encoded. Cardinality above `max_categories` suggests free
    text and is rejected by jobs that require one-hot encoding.
    """

    skills: tuple[str, ...] = ("python", "sql", "spark", "aws")
    senior_levels: tuple[str, ...] = ("Senior", "Lead")
    tier_bounds: tuple[float, ...] = (2, 5, 9)
    missing_tier: int = 1
    encoded_columns: tuple[str, ...] = ("country", "job_level")
    max_categories: int = 5_000

    @property
    def skill_flags(self) -> dict[str, str]:
        """Mapping from flag column name to skill."""
        return {f"skill_{skill}": skill for skill in self.skills}

    @property
    def base_features(self) -> tuple[str, ...]:
        """Numeric feature columns, in model input order."""
        return (
            "num_skills",
            "experience_tier",
            "is_senior",
            "is_remote_int",
            *self.skill_flags,
        )

    @property
    def inputs(self) -> tuple[str, ...]:
        """All model input columns."""
        return (*self.base_features, *self.encoded_columns)


@dataclass(frozen=True)
class TargetEncoding:
    """Target encoding settings. `smoothing` is the weight of the prior mean, in rows."""

    columns: tuple[str, ...] = ("company", "job_title", "location")
    smoothing: float = 10.0

    @property
    def codes(self) -> dict[str, str]:
        """Mapping from source column name to target-encoded column name."""
        return {
            column: f"{column.removeprefix('job_')}_code" for column in self.columns
        }


@dataclass(frozen=True)
class Split:
    """Train/test split and cross-validation settings.

    With `by_job`, rows that share a `job_id` are sampled as a group, so versions of one posting
    do not leak across the split. Otherwise rows are sampled individually.
    """

    test_size: float = 0.2
    stratify: str | None = "job_level"
    by_job: bool = True
    folds: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.test_size < 1:
            raise ValueError("test_size must lie between 0 and 1")
        if self.folds < 2:
            raise ValueError("Cross-validation needs at least two folds")

    @property
    def test_share(self) -> Fraction:
        """`test_size` as an exact fraction, avoiding float error: 0.2 of 15 rows is 3, not 4."""
        return Fraction(str(self.test_size))


@dataclass(frozen=True)
class Ridge:
    """Regularization strength of the pricing model, and the alpha search grid (0.01 to 10,000)."""

    alpha: float = 0.01
    search: tuple[float, ...] = tuple(10 ** (-2 + 6 * step / 29) for step in range(30))


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters. A `max_depth` of None maps to `UNLIMITED_DEPTH`."""

    n_trees: int = 200
    max_depth: int | None = 12
    seed: int = 42

    @property
    def depth(self) -> int:
        return UNLIMITED_DEPTH if self.max_depth is None else self.max_depth


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters."""

    n_trees: int = 200
    max_depth: int = 4
    learning_rate: float = 0.05
    seed: int = 42


@dataclass(frozen=True)
class ForestGrid:
    """Hyperparameter grid for random forest tuning."""

    max_depth: tuple[int | None, ...] = (8, 12, None)
    n_trees: tuple[int, ...] = (100, 200)

    def candidates(self, seed: int) -> list[Forest]:
        return [
            Forest(n, depth, seed) for depth, n in product(self.max_depth, self.n_trees)
        ]


@dataclass(frozen=True)
class BoostingGrid:
    """Hyperparameter grid for gradient boosting tuning."""

    learning_rate: tuple[float, ...] = (0.05, 0.1)
    max_depth: tuple[int, ...] = (4, 6)
    n_trees: tuple[int, ...] = (100, 200)

    def candidates(self, seed: int) -> list[Boosting]:
        grid = product(self.learning_rate, self.max_depth, self.n_trees)
        return [Boosting(n, depth, rate, seed) for rate, depth, n in grid]


@dataclass(frozen=True)
class Diagnostics:
    """Depth curve settings and thresholds for model diagnostics."""

    curve_trees: int = 100
    curve_depths: tuple[int, ...] = tuple(range(3, 21))
    overfit_gap: float = 0.05
    vif_limit: float = 10.0
    top_features: int = 15


@dataclass(frozen=True)
class Targets:
    """Baseline MAE of the manual lookup table and the target MAE, both in USD."""

    legacy_mae: float = 18_500.0
    target_mae: float = 8_000.0


@dataclass(frozen=True)
class Ranges:
    """Prediction interval settings: target coverage and minimum test rows per market."""

    coverage: float = 0.8
    least_rows: int = 30

    def __post_init__(self) -> None:
        if not 0 < self.coverage < 1:
            raise ValueError("coverage must lie between 0 and 1")


@dataclass(frozen=True)
class CurrencyRule:
    """Salaries in `country` at or above `threshold` are in local currency (`rate` USD per unit)."""

    country: str = "India"
    threshold: float = 1_000_000.0
    rate: float = 0.012


@dataclass(frozen=True)
class Csv:
    """CSV options. `multi_line` allows CR/LF in fields but prevents parallel reads of a file."""

    multi_line: bool = True


@dataclass(frozen=True)
class Feed:
    """Feed ingestion settings: batch size and the threshold for late-arriving deliveries."""

    files_per_batch: int | None = 10_000
    late_after_hours: float = 24


@dataclass(frozen=True)
class Settings:
    """Top-level configuration, passed to jobs as `settings`."""

    categories: Categories = Categories()
    features: FeatureRules = FeatureRules()
    target_encoding: TargetEncoding = TargetEncoding()
    split: Split = Split()
    ridge: Ridge = Ridge()
    forest: Forest = Forest()
    forest_grid: ForestGrid = ForestGrid()
    boosting: Boosting = Boosting()
    boosting_grid: BoostingGrid = BoostingGrid()
    diagnostics: Diagnostics = Diagnostics()
    targets: Targets = Targets()
    ranges: Ranges = Ranges()
    currency: CurrencyRule = CurrencyRule()
    csv: Csv = Csv()
    feed: Feed = Feed()


DEFAULTS = Settings()


def load_settings(path: str) -> Settings:
    """Load settings from a TOML file with one table per section. Omitted keys keep their defaults.

    TOML has no null, so `false` means None for non-boolean settings, e.g. to disable the depth
    limit or stratification.
    """
    with open(path, "rb") as config_file:
        return apply_overrides(DEFAULTS, tomllib.load(config_file))


def apply_overrides(section: Any, overrides: dict[str, Any]) -> Any:
    """Return a copy of a settings object with overrides from parsed TOML or JSON applied."""
    unknown_keys = overrides.keys() - {field.name for field in fields(section)}
    if unknown_keys:
        raise ValueError(
            f"Unknown {type(section).__name__} keys: {', '.join(sorted(unknown_keys))}"
        )
    changes = {}
    for name, value in overrides.items():
        current = getattr(section, name)
        if is_dataclass(current):
            changes[name] = apply_overrides(current, value)
        else:
            changes[name] = value if isinstance(current, bool) else _freeze_value(value)
    return replace(section, **changes)


def _freeze_value(value: Any) -> Any:
    if isinstance(value, list):
        return tuple(_freeze_value(item) for item in value)
    return None if value is False else value
