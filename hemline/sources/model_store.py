"""Save and load trained models and their metrics, versioned by timestamp."""

import re
from collections.abc import Mapping
from dataclasses import asdict
from datetime import datetime
from typing import Any

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from hemline.ml.boosted import BoostedModel
from hemline.ml.features import category_encoding
from hemline.ml.linear import LinearModel
from hemline.sources.files import HadoopFileSystem
from hemline.sources.tables import Table

BOOSTED_MODEL_KIND = "revenue_boosted_model"
LINEAR_MODEL_KIND = "revenue_linear_model"

_HISTORY_SCHEMA = (
    "timestamp timestamp_ntz, model_type string, target_transform string, features array<string>, "
    "train_mse double, test_mse double, train_r2 double, test_r2 double"
)


class ModelStore:
    """A folder of ``{kind}_{YYYYMMDD_HHMMSS}`` folders, each with one model and its ``metrics.json``.

    ``model.json`` is written last, so a model whose saving was cut short is never loaded.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = HadoopFileSystem(spark)

    def save_boosted(
        self, model: BoostedModel, metrics: Mapping[str, Any], run_time: datetime
    ) -> str:
        """Save the GBT model with its feature list and category encoding, and return the model directory."""
        model_dir = self._folder(BOOSTED_MODEL_KIND, run_time)
        with self._files.replacing(f"{model_dir}/trees") as staging_path:
            model.trees.save(staging_path)
        Table(self.spark, f"{model_dir}/category_encoding").replace(
            model.encoding.table
        )
        return self._finish(model_dir, {"features": list(model.features)}, metrics)

    def load_boosted(self, model_dir: str | None = None) -> BoostedModel:
        """Load the boosted model from ``model_dir``, defaulting to the latest version."""
        model_dir = model_dir or self.newest(BOOSTED_MODEL_KIND)
        features = self._files.read_json(f"{model_dir}/model.json")["features"]
        encoding_df = Table(self.spark, f"{model_dir}/category_encoding").read()
        return BoostedModel(
            GBTRegressionModel.load(f"{model_dir}/trees"),
            features,
            category_encoding(encoding_df),
        )

    def save_linear(
        self, model: LinearModel, metrics: Mapping[str, Any], run_time: datetime
    ) -> str:
        return self._finish(
            self._folder(LINEAR_MODEL_KIND, run_time), asdict(model), metrics
        )

    def load_linear(self, model_dir: str | None = None) -> LinearModel:
        """Load the linear model from ``model_dir``, defaulting to the latest version."""
        return LinearModel(
            **self._files.read_json(
                f"{model_dir or self.newest(LINEAR_MODEL_KIND)}/model.json"
            )
        )

    def metrics(self, model_dir: str) -> dict[str, Any]:
        return self._files.read_json(f"{model_dir}/metrics.json")

    def history(self) -> DataFrame:
        """Return the metrics of all stored models, oldest first."""
        reader = self.spark.read.schema(_HISTORY_SCHEMA).options(
            multiLine="true", mode="FAILFAST"
        )
        return reader.json(f"{self.root}/*/metrics.json").orderBy("timestamp")

    def newest(self, kind: str) -> str:
        """Return the directory of the latest complete model of this ``kind``, by the timestamp in its name."""
        for name in reversed(self._files.names_in(self.root)):
            model_dir = f"{self.root}/{name}"
            if re.fullmatch(
                rf"{kind}_[0-9]{{8}}_[0-9]{{6}}", name
            ) and self._files.exists(f"{model_dir}/model.json"):
                return model_dir
        raise FileNotFoundError(f"There is no {kind} in {self.root}. Train one first.")

    def _folder(self, kind: str, run_time: datetime) -> str:
        return f"{self.root}/{kind}_{run_time:%Y%m%d_%H%M%S}"

    def _finish(
        self, model_dir: str, metadata: Mapping[str, Any], metrics: Mapping[str, Any]
    ) -> str:
        self._files.write_json(f"{model_dir}/metrics.json", metrics)
        self._files.write_json(f"{model_dir}/model.json", metadata)
        return model_dir
