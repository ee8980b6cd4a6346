"""Salary prediction for raw postings, and model persistence."""

import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from typing import Any, Self

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.models.ensemble import TreeEnsemble
from payscope.models.linear import LinearModel
from payscope.operators.encoding import FeatureSpace
from payscope.operators.features import with_base_features
from payscope.operators.target_encoding import TargetEncoder
from payscope.settings import FeatureRules, apply_overrides
from payscope.sources.storage import exists, read_json, write_json, write_table

LINEAR = "Linear Regression"
RIDGE = "Ridge Regression"
FOREST = "Random Forest"
BOOSTING = "Gradient Boosting"


@dataclass(frozen=True)
class SalaryModel:
    """A fitted regressor with the feature rules and feature list used to build its inputs."""

    name: str
    regressor: LinearModel | TreeEnsemble
    rules: FeatureRules
    parameters: Mapping[str, Any] = field(default_factory=dict)
    encoder: TargetEncoder | None = None

    @property
    def encoded_by_pay(self) -> list[str]:
        """Names of the raw columns that are target-encoded by `encoder`."""
        return list(self.encoder.tables) if self.encoder else []

    def price(self, postings_df: DataFrame) -> DataFrame:
        """Score raw postings, adding `pred_log`, `pred_salary` and `unknown_category`."""
        return self.price_engineered(with_base_features(postings_df, self.rules))

    def price_engineered(self, df: DataFrame) -> DataFrame:
        """Like `price`, for rows that already have the base features."""
        has_unknown = self.regressor.space.has_unknown_category()
        predictions_df = self.regressor.predict(
            self.encoder.encode(df) if self.encoder else df
        )
        return predictions_df.withColumns(
            {"unknown_category": has_unknown, "pred_salary": F.expm1("pred_log")}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write `model.json` and any tree models in Spark ML format, replacing the previous model.

        Trees and encodings are written to new folders, and `model.json` is updated to point to them
        last. An interrupted save therefore leaves the previous model intact.
        """
        regressor = self.regressor
        metadata = {
            "name": self.name,
            "parameters": self.parameters,
            "rules": asdict(self.rules),
            "features": regressor.space.to_document(),
        }
        if isinstance(regressor, TreeEnsemble):
            metadata |= {
                "trees": f"trees-{uuid.uuid4().hex}",
                "offset": regressor.offset,
            }
            PipelineModel(list(regressor.models)).save(f"{path}/{metadata['trees']}")
        else:
            metadata |= {
                "intercept": regressor.intercept,
                "coefficients": regressor.coefficients,
            }
        if self.encoder:
            folders = {
                column: f"codes-{uuid.uuid4().hex}" for column in self.encoder.tables
            }
            for column, folder in folders.items():
                write_table(self.encoder.tables[column], f"{path}/{folder}")
            metadata["encodings"] = {"tables": folders, "mean": self.encoder.mean}
        write_json(spark, f"{path}/model.json", metadata)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return exists(spark, f"{path}/model.json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model. It remains usable if a newer one is later saved to the same path."""
        metadata = read_json(spark, f"{path}/model.json")
        space = FeatureSpace.from_document(metadata["features"])
        if "trees" in metadata:
            tree_models = PipelineModel.load(f"{path}/{metadata['trees']}").stages
            regressor = TreeEnsemble(space, tree_models, metadata["offset"])
        else:
            regressor = LinearModel(
                space, metadata["intercept"], tuple(metadata["coefficients"])
            )
        rules = apply_overrides(FeatureRules(), metadata["rules"])
        encoder = None
        if encodings := metadata.get("encodings"):
            folders = encodings["tables"].items()
            tables = {
                column: spark.read.parquet(f"{path}/{folder}")
                for column, folder in folders
            }
            encoder = TargetEncoder(tables, encodings["mean"])
        return cls(metadata["name"], regressor, rules, metadata["parameters"], encoder)
