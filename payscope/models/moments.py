"""Sufficient statistics (sums of cross-products) for fitting linear models.

The moment matrix of a dataset is Z'Z, where each row of Z is (1, features, target). Moments are
additive, so one Spark pass covers every fold, market, ridge penalty and streaming micro-batch.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.operators.encoding import FeatureSpace
from payscope.runtime import collect_bounded

MAX_BLOCKS = 500_000

# For a matrix scaled to a unit diagonal, eigenvalues below this are floating-point noise.
NOISE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class GroupMoments(Mapping[Hashable, np.ndarray]):
    """Mapping from group key to moment matrix. A group with no rows maps to a zero matrix.

    Only a few sums are stored per category combination. A group's full matrix is quadratic in the
    total vocabulary size, so it is built on demand and not cached.
    """

    space: FeatureSpace
    blocks: Mapping[Hashable, list[tuple]]

    def __getitem__(self, group: Hashable) -> np.ndarray:
        space = self.space
        size = len(space.names) + 2
        target_index = len(space.numeric) + 1
        offsets = np.cumsum(
            [len(space.numeric), *map(len, space.vocabularies.values())]
        )
        moments = np.zeros((size, size))
        upper_indices = np.triu_indices(target_index + 1)
        for *codes, sums in self.blocks.get(group, ()):
            block = np.zeros((target_index + 1, target_index + 1))
            block[upper_indices] = block.T[upper_indices] = sums
            # An active one-hot indicator equals the constant term, which is at block index 0.
            indicators = [offset + code for offset, code in zip(offsets, codes) if code]
            matrix_indices = [*range(target_index), *indicators, size - 1]
            block_indices = [*range(target_index), *[0] * len(indicators), target_index]
            moments[np.ix_(matrix_indices, matrix_indices)] += block[
                np.ix_(block_indices, block_indices)
            ]
        return moments

    def __contains__(self, group: object) -> bool:
        return group in self.blocks

    def __iter__(self) -> Iterator[Hashable]:
        return iter(self.blocks)

    def __len__(self) -> int:
        return len(self.blocks)


def collect_moments(
    df: DataFrame, space: FeatureSpace, weight: Column | None = None
) -> np.ndarray:
    """Compute the moment matrix over all rows, with `log_salary` as the target."""
    return collect_group_moments(df, space, F.lit(0), weight)[0]


def collect_group_moments(
    df: DataFrame, space: FeatureSpace, group: Column, weight: Column | None = None
) -> GroupMoments:
    """Compute the moments of each group in a single pass.

    One-hot indicators are constant within a category combination, so Spark groups by category and
    sums only products of the numeric columns. The cost does not grow with vocabulary size.
    """
    numeric_cols = [F.lit(1.0), *space.numbers(), F.col("log_salary")]
    terms = {f"z{index}": term for index, term in enumerate(numeric_cols)}
    category_indices = {
        f"place{index}": space.place(name)
        for index, name in enumerate(space.vocabularies)
    }
    inputs = {
        **terms,
        **category_indices,
        "part": group,
        "w": F.lit(1.0) if weight is None else weight,
    }
    upper_indices = np.triu_indices(len(terms))
    sums = F.expr(
        f"array({', '.join(f'sum(w * z{i} * z{j})' for i, j in zip(*upper_indices))}) AS sums"
    )
    blocks_df = df.withColumns(inputs).groupBy("part", *category_indices).agg(sums)

    blocks_by_group = defaultdict(list)
    rows = collect_bounded(blocks_df, MAX_BLOCKS, "combinations of categories")
    for group_key, *block in sorted(rows, key=lambda row: (str(row[0]), row[1:-1])):
        blocks_by_group[group_key].append(tuple(block))
    return GroupMoments(space, dict(blocks_by_group))


def zero_out_features(
    moments: np.ndarray, feature_indices: Sequence[int]
) -> np.ndarray:
    """Return the moment matrix as if the given features were 0 in every row."""
    keep_mask = np.isin(np.arange(len(moments)) - 1, feature_indices, invert=True)
    return moments * np.outer(keep_mask, keep_mask)


def centre_moments(moments: np.ndarray) -> np.ndarray:
    """Return mean-centred cross-products of (features, target), exactly 0 for constant columns."""
    if moments[0, 0] <= 0:
        raise ValueError("There are no training rows")
    sums = moments[0, 1:]
    centred = moments[1:, 1:] - np.outer(sums, sums) / moments[0, 0]
    has_variance = np.diag(centred) > NOISE_TOLERANCE * np.diag(moments)[1:]
    return centred * np.outer(has_variance, has_variance)


def solve_least_squares(
    gram: np.ndarray, xty: np.ndarray, alpha: float = 0.0
) -> np.ndarray:
    """Return the minimum-norm solution of (gram + alpha * I) w = xty.

    Full one-hot encodings make `gram` singular. Its null space is computed after scaling to a unit
    diagonal, so rare categories are not mistaken for null directions, and is projected out of the
    solution. This also removes the null-space noise left by a small penalty on a large dataset.
    """
    solution = np.zeros(len(xty))
    active = np.flatnonzero(np.diag(gram) > 0)
    if not len(active):
        return solution
    gram = gram[np.ix_(active, active)]
    eigvals, eigvecs = _scaled_eigenpairs(gram + alpha * np.eye(len(active)))
    is_nonzero = eigvals > NOISE_TOLERANCE
    weights = eigvecs[:, is_nonzero] @ (
        eigvecs[:, is_nonzero].T @ xty[active] / eigvals[is_nonzero]
    )
    if alpha:
        eigvals, eigvecs = _scaled_eigenpairs(gram)
    null_basis, _ = np.linalg.qr(eigvecs[:, eigvals <= NOISE_TOLERANCE])
    solution[active] = weights - null_basis @ (null_basis.T @ weights)
    return solution


def rank(gram: np.ndarray) -> int:
    """Return the numerical rank of `gram`, using the same tolerance as `solve_least_squares`."""
    active = np.flatnonzero(np.diag(gram) > 0)
    eigvals, _ = _scaled_eigenpairs(gram[np.ix_(active, active)])
    return int((eigvals > NOISE_TOLERANCE).sum())


def _scaled_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scale = np.sqrt(np.diag(matrix))
    eigvals, eigvecs = np.linalg.eigh(matrix / np.outer(scale, scale))
    return eigvals, eigvecs / scale[:, None]
