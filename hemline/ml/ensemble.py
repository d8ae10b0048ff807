"""Convert trained regression trees to an MLlib model for scoring, persistence and inspection."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from hemline.runtime import create_local_dataframe, create_scratch_folder

_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


@dataclass
class Node:
    """A leaf or split node. A split sends values <= ``threshold`` to node ``left`` and the rest to ``left + 1``."""

    weight: float = 0.0
    value: float = 0.0
    left: int | None = None
    feature: int = -1
    threshold: float = math.inf
    gain: float = -1.0


def as_mllib_model(
    spark: SparkSession, trees: Sequence[Sequence[Node]], num_features: int
) -> GBTRegressionModel:
    """Build a model that sums the predictions of ``trees``. MLlib can only import trees from a saved model."""
    folder = create_scratch_folder(spark, "trees")

    def build_metadata(class_name: str, **extra_fields: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "sparkVersion": spark.version,
            "timestamp": 0,
        }
        params = {
            "paramMap": {"impurity": "variance", "weightCol": "weight"},
            "defaultParamMap": {},
        }
        return json.dumps({"uid": folder.name, **header, **params, **extra_fields})

    metadata_rows = [
        {
            "value": build_metadata(
                "GBTRegressionModel", numFeatures=num_features, numTrees=len(trees)
            )
        }
    ]
    tree_fields = {
        "metadata": build_metadata("DecisionTreeRegressionModel"),
        "weights": 1.0,
    }
    tree_rows = [{"treeID": tree_id, **tree_fields} for tree_id in range(len(trees))]
    node_rows = [
        {"treeID": tree_id, "nodeData": _node_data(node_id, node)}
        for tree_id, tree_nodes in enumerate(trees)
        for node_id, node in enumerate(tree_nodes)
    ]
    try:
        create_local_dataframe(spark, metadata_rows, "value string").coalesce(
            1
        ).write.text(f"{folder.path}/metadata")
        create_local_dataframe(spark, tree_rows, _TREES_SCHEMA).coalesce(
            1
        ).write.parquet(f"{folder.path}/treesMetadata")
        create_local_dataframe(spark, node_rows, _NODES_SCHEMA).coalesce(
            1
        ).write.parquet(f"{folder.path}/data")
        return GBTRegressionModel.load(folder.path)
    finally:
        folder.remove()


def _node_data(node_id: int, node: Node) -> dict[str, Any]:
    """Convert a node to MLlib's format. Impurity is NaN because split selection doesn't compute variances."""
    return {
        "id": node_id,
        "prediction": node.value,
        "impurity": math.nan,
        "impurityStats": [node.weight, node.weight * node.value, math.nan],
        "rawCount": int(node.weight),
        "gain": node.gain,
        "leftChild": node.left or -1,
        "rightChild": node.left + 1 if node.left else -1,
        "split": {
            "featureIndex": node.feature,
            "leftCategoriesOrThreshold": [node.threshold] if node.left else [],
            "numCategories": -1,
        },
    }
