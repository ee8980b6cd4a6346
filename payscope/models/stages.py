"""Spark ML stages for the salary features, so any regressor can be trained on the same inputs.

    Pipeline(stages=[PostingEncoder(), FMRegressor(predictionCol="pred_log")]).fit(postings)

The fitted pipeline predicts salaries from raw postings and supports standard save and load.
"""

import json
from dataclasses import asdict

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from payscope.functions.salary import log_salary
from payscope.operators.encoding import FeatureSpace
from payscope.operators.features import fit_feature_space, with_base_features
from payscope.settings import DEFAULTS, FeatureRules, apply_overrides


class _EncoderParams(
    HasFeaturesCol, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable
):
    rules = Param(
        Params._dummy(), "rules", "feature rules, as JSON", TypeConverters.toString
    )

    def feature_rules(self) -> FeatureRules:
        return apply_overrides(
            FeatureRules(), json.loads(self.getOrDefault(self.rules))
        )


class PostingEncoderModel(Model, _EncoderParams):
    """Adds the `features` vector to raw postings, and log salary as `label` if salary is present."""

    space = Param(
        Params._dummy(), "space", "feature list, as JSON", TypeConverters.toString
    )

    def feature_space(self) -> FeatureSpace:
        return FeatureSpace.from_document(json.loads(self.getOrDefault(self.space)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_cols = {
            self.getFeaturesCol(): array_to_vector(self.feature_space().vector())
        }
        if "salary_avg" in dataset.columns:
            output_cols[self.getLabelCol()] = log_salary()
        return with_base_features(dataset, self.feature_rules()).withColumns(
            output_cols
        )


class PostingEncoder(Estimator, _EncoderParams):
    """Learns the country and level vocabularies from the training postings."""

    def __init__(self, rules: FeatureRules = DEFAULTS.features) -> None:
        super().__init__()
        self.set(self.rules, json.dumps(asdict(rules)))

    def _fit(self, dataset: DataFrame) -> PostingEncoderModel:
        model = self._copyValues(PostingEncoderModel())
        model.set(
            model.space,
            json.dumps(fit_feature_space(dataset, self.feature_rules()).to_document()),
        )
        return model
