"""The prepared dataset shared by all models."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.salary import has_valid_salary
from payscope.operators.encoding import FeatureSpace
from payscope.operators.features import engineer_labelled_features, fit_feature_space
from payscope.operators.splitting import assign_folds, split_train_test, with_sample_key
from payscope.settings import DEFAULTS, Settings


@dataclass
class TrainingSet:
    """The modelling rows with engineered features and a train/test split.

    The raw postings are scanned once. `rows` is materialized without their text, so repeated
    fitting and tuning passes read only a few bytes per posting. `labelled` is the same table before
    the split, including rows without a valid salary.
    """

    rows: DataFrame
    labelled: DataFrame
    postings: DataFrame
    settings: Settings

    @classmethod
    def prepare(
        cls, postings: DataFrame, settings: Settings = DEFAULTS, *passthrough_cols: str
    ) -> Self:
        """Clean raw postings, engineer features and split, retaining any `passthrough_cols`."""
        split = settings.split
        stratify_cols = [split.stratify] if split.stratify else []
        features = engineer_labelled_features(
            postings, settings.features, *stratify_cols, *passthrough_cols
        )
        labelled = with_sample_key(features, split)
        rows = labelled.filter(has_valid_salary()).drop("copies")
        return cls(
            split_train_test(rows, postings, split), labelled, postings, settings
        )

    @cached_property
    def space(self) -> FeatureSpace:
        """The feature space, fitted lazily so that only jobs that need the categories learn them."""
        return fit_feature_space(self.rows, self.settings.features)

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "test")

    @cached_property
    def folds(self) -> DataFrame:
        """The training rows with their cross-validation `fold`."""
        return assign_folds(self.train, self.postings, self.settings.split)
