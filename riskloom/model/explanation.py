"""Decompose a prediction into per-feature contributions.

A node's value is the mean of its leaves' contributions to the log-odds of fraud, weighted by their
training weight. Each split on a row's decision path attributes the change in that value to its
feature, so the contributions and the root values sum exactly to the row's log-odds.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, arrow_udf, col, lit, struct, when, zip_with

from riskloom.functions.columns import string_array_literal
from riskloom.model.classifier import FILLED, PROBABILITY
from riskloom.model.scoring import FraudModel
from riskloom.schema import ID

CONTRIBUTIONS = "contributions"


@dataclass(frozen=True)
class ValuedTrees:
    """The nodes of all trees as parallel arrays. Both child indices of a leaf point to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    @classmethod
    def from_nodes(
        cls, nodes: DataFrame, tree_weights: Sequence[float]
    ) -> "ValuedTrees":
        """Build from a saved model's nodes, collecting at most 2 ** (depth + 1) rows per tree."""
        rows = sorted(nodes.collect(), key=lambda node: (node.treeID, node.id))
        node_index = {(node.treeID, node.id): i for i, node in enumerate(rows)}
        feature = np.zeros(len(rows), dtype=int)
        children = np.zeros((len(rows), 2), dtype=int)
        threshold, value, weight = np.zeros((3, len(rows)))
        # Parents have lower ids than their children, so reverse order visits the children first.
        for i, node in reversed(list(enumerate(rows))):
            if node.leftChild < 0:
                children[i], weight[i] = i, node.impurityStats[0]
                # MLlib's margin is half the log-odds.
                value[i] = 2 * tree_weights[node.treeID] * node.prediction
            else:
                child_indices = [
                    node_index[node.treeID, child]
                    for child in (node.leftChild, node.rightChild)
                ]
                children[i], weight[i] = child_indices, weight[child_indices].sum()
                value[i] = np.average(
                    value[child_indices], weights=weight[child_indices]
                )
                feature[i] = node.split.featureIndex
                [threshold[i]] = node.split.leftCategoriesOrThreshold
        roots = np.array(
            [node_index[tree_id, 0] for tree_id in range(len(tree_weights))]
        )
        return cls(roots, feature, threshold, children, value)

    @property
    def base_log_odds(self) -> float:
        return float(self.value[self.roots].sum())

    def contributions(self, features: Column) -> Column:
        """Return each feature's contribution, summed over all trees, for an imputed feature array."""

        def compute_contributions(batch: pa.Array) -> pa.Array:
            matrix = self._walk(batch.flatten().to_numpy().reshape(len(batch), -1))
            rows = pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])
            return rows.cast(batch.type)

        return arrow_udf(compute_contributions, "array<double>")(features)

    def _walk(self, features: np.ndarray) -> np.ndarray:
        """Traverse each tree level by level, vectorised over rows, accumulating contributions."""
        row_indices = np.arange(len(features))
        contributions = np.zeros(features.shape)
        for root in self.roots:
            node = np.full(len(row_indices), root)
            while (self.children[node, 0] != node).any():
                feature = self.feature[node]
                child = self.children[
                    node, (features[row_indices, feature] > self.threshold[node]) * 1
                ]
                contributions[row_indices, feature] += (
                    self.value[child] - self.value[node]
                )
                node = child
        return contributions


def explain_predictions(
    model: FraudModel, trees: ValuedTrees, transactions: DataFrame
) -> DataFrame:
    """Return each transaction's probability, ``base_log_odds``, ``contributions`` and ``top_reason``.

    Contributions follow the model's feature order. The top reason is the feature with the largest
    positive contribution, with ties broken by name, or null if no contribution is positive.
    """
    feature_names = model.features.feature_names
    scored_df = model.classifier.predict_filled(model.features.transform(transactions))
    reason_sort_keys = zip_with(
        CONTRIBUTIONS,
        string_array_literal(feature_names),
        lambda contribution, name: when(
            contribution > 0, struct(-contribution, name.alias("name"))
        ),
    )
    return scored_df.withColumn(CONTRIBUTIONS, trees.contributions(col(FILLED))).select(
        ID,
        PROBABILITY,
        lit(trees.base_log_odds).alias("base_log_odds"),
        CONTRIBUTIONS,
        array_min(reason_sort_keys)["name"].alias("top_reason"),
    )


def contributions_to_struct(
    explanations: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Convert the ``contributions`` array to a struct with one field per feature."""
    fields = (col(CONTRIBUTIONS)[i].alias(name) for i, name in enumerate(feature_names))
    return explanations.withColumn(CONTRIBUTIONS, struct(*fields))
