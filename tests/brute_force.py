"""Naive reference implementations of cleaning, splitting and models, independent of the library."""

import hashlib
import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np

from tests.building import Record

Predictor = Callable[[np.ndarray], np.ndarray]

COLUMNS = (
    "job_id job_title company location salary_min salary_max description country search_keyword "
    "experience_required degree_required skills num_skills job_level is_remote salary_avg "
    "has_salary"
).split()
SKILLS = ("python", "sql", "spark", "aws")
BASE_FEATURES = ["num_skills", "experience_tier", "is_senior", "is_remote_int"]
BASE_FEATURES += [f"skill_{skill}" for skill in SKILLS]
_WHITESPACE = " \t\n\r\f\v"


def parse_list(text: str | None) -> list[str] | None:
    """Parse a list literal of strings character by character. Return None if it is malformed."""
    remaining = (text or "").strip(_WHITESPACE)
    items = []
    if not (remaining.startswith("[") and remaining.endswith("]")):
        return None
    remaining = remaining[1:-1].strip(_WHITESPACE)
    while remaining:
        quote, item, pos = remaining[0], "", 1
        if quote not in "'\"":
            return None
        while pos < len(remaining) and remaining[pos] != quote:
            pos += remaining[pos : pos + 2] in ("\\'", '\\"', "\\\\")
            item, pos = item + remaining[pos], pos + 1
        tail = remaining[pos + 1 :].lstrip(_WHITESPACE)
        if pos == len(remaining) or tail[:1] not in ("", ","):
            return None
        items.append(item)
        remaining = tail[1:].lstrip(_WHITESPACE)
    return items


def distinct(rows: Iterable[Record], *extra_columns: str) -> list[Record]:
    """Replace NaN with None, then deduplicate on the posting columns and `extra_columns`."""
    cleaned = ({name: x if x == x else None for name, x in row.items()} for row in rows)
    by_content = {
        tuple(row[name] for name in (*COLUMNS, *extra_columns)): row for row in cleaned
    }
    return list(by_content.values())


def can_be_modelled(row: Record) -> bool:
    salary = row["salary_avg"]
    return bool(row["has_salary"]) and salary is not None and -1 < salary < math.inf


def base_features(row: Record) -> list[int]:
    years = row["experience_required"]
    skills = parse_list(row["skills"]) or []
    has_years = years is not None and not math.isnan(years)
    return [
        row["num_skills"] or 0,
        sum(years > bound for bound in (2, 5, 9)) if has_years else 1,
        int(row["job_level"] in ("Senior", "Lead")),
        int(bool(row["is_remote"])),
        *(int(any(skill in item.lower() for item in skills)) for skill in SKILLS),
    ]


def sort_by_seeded_hash(rows: Iterable[Record], seed: int = 42) -> list[Record]:
    def sort_key(row: Record) -> tuple:
        digest = hashlib.md5(f"{seed}:{row['job_id']}".encode()).hexdigest()
        return digest, *((row[name] is not None, row[name]) for name in COLUMNS)

    return sorted(rows, key=sort_key)


def held_out(strata: Sequence[str | None]) -> np.ndarray:
    """Return the mask of a stratified 20% test split, given each row's stratum in seeded order."""
    sizes, n = Counter(strata), len(strata)
    n_test = -(-n // 5)
    quotas = {name: size * n_test // n for name, size in sizes.items()}
    ranked = sorted(
        sizes, key=lambda name: (-(sizes[name] * n_test % n), name is not None, name)
    )
    for name in ranked[: n_test - sum(quotas.values())]:
        quotas[name] += 1
    counters = {name: count() for name in sizes}
    return np.array([next(counters[name]) < quotas[name] for name in strata], bool)


@dataclass
class Matrix:
    """The modelling rows in seeded order, with their features, targets and train/test masks."""

    rows: list[Record]
    categories: list[tuple[str, str]]

    def __post_init__(self) -> None:
        self.names = BASE_FEATURES + [
            f"{column}_{value}" for column, value in self.categories
        ]
        self.x = self.encode(self.rows)
        self.salary = np.array([row["salary_avg"] for row in self.rows])
        self.y = np.log1p(self.salary)
        self.test = held_out([row["job_level"] for row in self.rows])
        self.train = ~self.test
        self.markets = np.array([category_label(row["country"]) for row in self.rows])

    def encode(self, rows: Sequence[Record]) -> np.ndarray:
        one_hot = [
            [row[column] == value for column, value in self.categories] for row in rows
        ]
        return np.array(
            [base_features(row) + flags for row, flags in zip(rows, one_hot)], float
        )

    def is_unknown(self, row: Record) -> bool:
        return any(
            (name, row[name]) not in self.categories
            for name in ("country", "job_level")
        )

    def folds(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the (train, validation) row indices for five-fold cross-validation."""
        train = np.flatnonzero(self.train)
        return [(np.setdiff1d(train, fold), fold) for fold in np.array_split(train, 5)]

    def fit(self, alpha: float = 0.01) -> "Linear":
        return ridge(self.x[self.train], self.y[self.train], alpha)

    def listing(self, *predictions: np.ndarray) -> list[tuple]:
        """Return a (job_id, split, target, *predictions) tuple for each row."""
        ids = [row["job_id"] for row in self.rows]
        splits = np.where(self.test, "test", "train")
        return list(
            zip(ids, *(column.tolist() for column in (splits, self.y, *predictions)))
        )


def category_label(category: str | None) -> str:
    return "Unknown" if category is None else category


def build_matrix(postings: Iterable[Record]) -> Matrix:
    rows = sort_by_seeded_hash(filter(can_be_modelled, distinct(postings)))
    categories = {
        (name, row[name]) for row in rows for name in ("country", "job_level")
    }
    return Matrix(rows, sorted(pair for pair in categories if pair[1] is not None))


@dataclass
class Linear:
    intercept: float
    coefficients: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self.intercept + x @ self.coefficients


def ridge(
    x: np.ndarray, y: np.ndarray, alpha: float, weight: np.ndarray | None = None
) -> Linear:
    """Fit ridge regression on unaggregated rows. Return the minimum-norm solution if alpha is 0."""
    weight = np.ones(len(y)) if weight is None else weight
    x_mean = weight @ x / weight.sum()
    y_mean = weight @ y / weight.sum()
    sqrt_w = np.sqrt(weight)
    inputs = np.vstack(
        [(x - x_mean) * sqrt_w[:, None], math.sqrt(alpha) * np.eye(x.shape[1])]
    )
    targets = np.r_[(y - y_mean) * sqrt_w, np.zeros(x.shape[1])]
    coefficients = np.linalg.lstsq(inputs, targets, rcond=1e-10)[0]
    return Linear(float(y_mean - x_mean @ coefficients), coefficients)


def scores(
    predicted_log: np.ndarray, salary: np.ndarray
) -> tuple[int, float, float, float]:
    """Return the row count, MAE and RMSE in salary units, and R² on the log scale."""
    errors = np.expm1(predicted_log) - salary
    y = np.log1p(salary)
    r2 = float(1 - np.mean((predicted_log - y) ** 2) / y.var()) if np.ptp(y) else None
    return len(y), float(np.abs(errors).mean()), math.sqrt(np.mean(errors**2)), r2


def fit_tree(x: np.ndarray, y: np.ndarray, depth: int) -> Predictor:
    """Fit a squared-error regression tree by exhaustive split search on unaggregated rows."""
    splits = []
    for feature, column in enumerate(x.T if depth else []):
        values = np.unique(column)
        for threshold in (values[1:] + values[:-1]) / 2:
            sides = y[column <= threshold], y[column > threshold]
            splits.append(
                (sum(side.var() * len(side) for side in sides), feature, threshold)
            )
    if not splits:
        return lambda rows: np.full(len(rows), y.mean())
    _, feature, threshold = min(splits)
    above = x[:, feature] > threshold
    left = fit_tree(x[~above], y[~above], depth - 1)
    right = fit_tree(x[above], y[above], depth - 1)
    return lambda rows: np.where(rows[:, feature] > threshold, right(rows), left(rows))


def boosting(
    x: np.ndarray, y: np.ndarray, n_trees: int, depth: int, learning_rate: float
) -> Predictor:
    trees, residuals = [], y - y.mean()
    for _ in range(n_trees):
        trees.append(fit_tree(x, residuals, depth))
        residuals = residuals - learning_rate * trees[-1](x)
    return lambda rows: y.mean() + learning_rate * sum(
        (tree(rows) for tree in trees), np.zeros(len(rows))
    )


def forest(x: np.ndarray, y: np.ndarray, n_trees: int, depth: int) -> Predictor:
    bootstrap_samples = np.random.default_rng(0).integers(
        len(y), size=(n_trees, len(y))
    )
    trees = [fit_tree(x[indices], y[indices], depth) for indices in bootstrap_samples]
    return lambda rows: np.mean([tree(rows) for tree in trees], axis=0)
