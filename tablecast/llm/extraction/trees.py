"""NumPy inference for gradient-boosted trees trained with MLlib.

Scoring nodes in the task that parses them avoids passing each node through Spark and regrouping
by page.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tablecast.session import get_shared_dir
from tablecast.sources.files import Folder


@dataclass(frozen=True)
class TreeEnsemble:
    """The nodes of all trees in flat arrays. Both ``children`` of a leaf point back to the leaf."""

    roots: np.ndarray
    depth: int
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, spark: SparkSession, model: GBTClassificationModel) -> TreeEnsemble:
        """Build an ensemble from the serialized ``model``. All features must be continuous."""
        with Folder(spark, get_shared_dir(spark)).temporary("trees-") as temp_dir:
            model.save((temp_dir / "model").path)
            model_df = spark.read.parquet((temp_dir / "model" / "data").path)
            threshold = F.get("split.leftCategoriesOrThreshold", 0)
            fields = (
                "treeID",
                "id",
                "leftChild",
                "rightChild",
                "prediction",
                "split.featureIndex",
            )
            nodes = (
                model_df.select("treeID", "nodeData.*")
                .select(*fields, threshold)
                .toArrow()
            )
        nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
        tree_id, node_id, left, right, prediction, feature, threshold = (
            column.to_numpy() for column in nodes
        )

        roots = np.flatnonzero(node_id == 0)
        children = np.where(left < 0, node_id, [left, right]).T + roots[tree_id, None]
        # MLlib's margin is half the log odds.
        values = 2 * prediction * np.array(model.treeWeights)[tree_id]
        return cls(
            roots, model.getMaxDepth(), feature.clip(min=0), threshold, children, values
        )

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each row of a feature matrix."""
        flat_features = matrix.T.ravel()
        children = self.children.ravel()
        offsets = self.features * np.int64(len(matrix))
        row_indices = np.arange(len(matrix))
        scores = np.zeros(len(matrix))
        for root in self.roots:
            node = root
            for _ in range(self.depth):
                goes_right = (
                    flat_features[offsets[node] + row_indices] > self.thresholds[node]
                )
                node = children[2 * node + goes_right]
            scores += self.values[node]
        return scores
