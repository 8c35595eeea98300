"""End-to-end scoring, from raw transactions to fraud probabilities and recommended actions."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskloom.functions.scores import DEFAULT_THRESHOLD, recommended_action
from riskloom.model.classifier import PROBABILITY, Classifier
from riskloom.operators.features import FeatureBuilder, extend_feed
from riskloom.schema import ID, UNLABELLED, Feed


@dataclass(frozen=True)
class FraudModel:
    """A feature builder and classifier. A row's score never depends on other rows in the batch."""

    features: FeatureBuilder
    classifier: Classifier
    threshold: float = DEFAULT_THRESHOLD
    # DDL schema of the additional transaction columns used in training, e.g. "merchant string".
    extra_columns: str = ""

    @property
    def feed(self) -> Feed:
        """The input columns this model requires."""
        return extend_feed(UNLABELLED, self.extra_columns)

    def score(self, transactions: DataFrame, keep: Sequence[str] = (ID,)) -> DataFrame:
        """Return the ``keep`` columns and ``fraud_probability`` for each transaction."""
        return self.classifier.predict(
            self.features.transform(transactions, keep), keep
        )

    def decide(self, transactions: DataFrame, keep: Sequence[str] = (ID,)) -> DataFrame:
        """Score the transactions and add the model's ``threshold`` and ``recommended_action``."""
        action = recommended_action(col(PROBABILITY), self.threshold)
        decision_columns = {
            "threshold": lit(self.threshold),
            "recommended_action": action,
        }
        return self.score(transactions, keep).withColumns(decision_columns)

    def for_batch(self, transactions: DataFrame) -> "FraudModel":
        """Return a copy with lookups pruned to the rows needed by one batch or micro-batch."""
        return replace(self, features=self.features.for_batch(transactions))

    def with_rollup(self, rollup: DataFrame) -> "FraudModel":
        """Return a copy with an updated rollup, so newer ids do not appear to have no sessions."""
        return replace(self, features=self.features.with_rollup(rollup))
