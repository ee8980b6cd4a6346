"""Semi-supervised training on pseudo-labelled salaries as well as disclosed ones.

A linear model learns nothing from its own predictions, so an unlabelled posting's pseudo-label
also uses information outside the feature set: the model's residuals on disclosed salaries for
the same employer and for the same job title.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.models.linear import LinearModel
from payscope.models.moments import collect_moments
from payscope.operators.encoding import FeatureSpace
from payscope.operators.joins import join_lookup
from payscope.operators.propagation import GROUPINGS

ITERATIONS = 3

# A group's mean residual is shrunk as if it had this many extra rows with zero residual.
PRIOR_ROWS = 5

# Upper bound on a pseudo-label's sample weight. A disclosed salary has weight 1.
PSEUDO_LABEL_WEIGHT = 0.5


def self_train(
    training: DataFrame,
    unlabelled: DataFrame,
    space: FeatureSpace,
    alpha: float,
    iterations: int = ITERATIONS,
) -> Iterator[tuple[LinearModel, int]]:
    """Yield the supervised ridge model, then each retrained model, with its pseudo-label count.

    Both DataFrames must contain the features and `propagation.group_keys`.
    """
    labelled_moments = collect_moments(training, space)
    model = LinearModel.from_moments(labelled_moments, space, alpha)
    yield model, 0
    n_pseudo_labels = None
    for _ in range(iterations):
        pseudo_labels = generate_pseudo_labels(model, training, unlabelled)
        n_pseudo_labels = (
            pseudo_labels.count() if n_pseudo_labels is None else n_pseudo_labels
        )
        pseudo_moments = collect_moments(pseudo_labels, space, F.col("weight"))
        model = LinearModel.from_moments(
            labelled_moments + pseudo_moments, space, alpha
        )
        yield model, n_pseudo_labels


def generate_pseudo_labels(
    model: LinearModel, training: DataFrame, unlabelled: DataFrame
) -> DataFrame:
    """Return unlabelled rows that share a group with training rows, with `log_salary` and `weight`."""
    residuals = training.withColumn("miss", F.col("log_salary") - model.prediction())
    pseudo_label = model.prediction()
    support = F.lit(0)
    for name in GROUPINGS:
        group_stats = residuals.groupBy(name).agg(
            (F.sum("miss") / (F.count("*") + PRIOR_ROWS)).alias(f"{name}_miss"),
            F.count("*").alias(f"{name}_rows"),
        )
        unlabelled = join_lookup(unlabelled, group_stats, [name], "left")
        pseudo_label += F.zeroifnull(f"{name}_miss")
        support += F.zeroifnull(f"{name}_rows")
    weight = PSEUDO_LABEL_WEIGHT * support / (support + PRIOR_ROWS)
    return unlabelled.filter(support > 0).withColumns(
        {"log_salary": pseudo_label, "weight": weight}
    )
