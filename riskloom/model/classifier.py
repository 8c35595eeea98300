"""Class-weighted gradient-boosted trees, trained on a feature table with MLlib."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from riskloom import runtime
from riskloom.errors import ConfigurationError, TrainingError
from riskloom.functions.numeric import all_finite
from riskloom.operators.brackets import bracketed_medians, bracketed_medians_by_subset
from riskloom.operators.cuts import sample_rows
from riskloom.operators.features import impute_features
from riskloom.operators.folds import TRAINING_FRACTION, fraud_weight
from riskloom.operators.reshape import column_name
from riskloom.schema import ID, LABEL

PROBABILITY = "fraud_probability"
FILLED = "filled"


@dataclass(frozen=True)
class TrainingSettings:
    """Model training configuration. The defaults are the production settings."""

    trees: int = 160
    depth: int = 4
    learning_rate: float = 0.06
    row_sampling: float = 0.85
    column_sampling: float = 0.85
    seed: int = 42
    bins: int = 64
    training_share: Fraction = TRAINING_FRACTION
    # Amount medians and category shares use no labels, so by default they are fitted on both folds.
    lookups_from_training_fold: bool = False
    # Each tree level takes one pass over the data, so the fold is downsampled to this many rows.
    # Fill values, the class weight, validation and scoring always use all rows.
    max_fit_rows: int = 2_000_000
    # Partition count for those rows. Subsampling is positional, so changing this changes the model.
    fit_partitions: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.training_share < 1:
            raise ConfigurationError(
                "The training share must leave rows for both folds"
            )
        if min(self.max_fit_rows, self.fit_partitions) < 1:
            raise ConfigurationError("Fitting needs at least one row and one partition")


PRODUCTION = TrainingSettings()


def fit_fill_values(
    features: DataFrame, feature_names: Sequence[str], guide: DataFrame | None = None
) -> DataFrame:
    """Compute each feature's ``missing_count`` and ``fill_value`` (its exact median, or 0 if none).

    If ``features`` is not materialised, pass a materialised subset as ``guide`` so that it is
    evaluated only once.
    """
    medians = bracketed_medians(
        features, feature_names, features if guide is None else guide
    )
    return medians_to_fill_values(medians, feature_names)


def fit_fill_values_of_parts(
    features: DataFrame,
    feature_names: Sequence[str],
    parts: Sequence[tuple[Column, DataFrame]],
) -> list[DataFrame]:
    """Compute ``fit_fill_values`` for several (filter condition, guide) subsets in one pass."""
    subset_medians = bracketed_medians_by_subset(features, feature_names, parts)
    return [
        medians_to_fill_values(medians, feature_names) for medians in subset_medians
    ]


def medians_to_fill_values(
    medians: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Convert a ``compute_column_medians`` result to the ``fit_fill_values`` output schema."""
    return medians.select(
        column_name(feature_names).alias("feature"),
        col("missing").alias("missing_count"),
        coalesce("median", lit(0.0)).alias("fill_value"),
    )


def compute_fill_value_map(
    features: DataFrame, feature_names: Sequence[str]
) -> dict[str, float]:
    """Compute fill values as a dict keyed by feature name, in ``feature_names`` order."""
    return fill_values_to_dict(fit_fill_values(features, feature_names), feature_names)


def fill_values_to_dict(
    fill_values_df: DataFrame, feature_names: Sequence[str]
) -> dict[str, float]:
    """Collect a ``fit_fill_values`` result into a dict, in ``feature_names`` order."""
    values = dict(fill_values_df.drop("missing_count").collect())
    return {name: values.get(name, 0.0) for name in feature_names}


@dataclass(frozen=True)
class Classifier:
    """A fitted GBT model and its per-feature fill values, in feature vector order."""

    trees: GBTClassificationModel
    fill_values: Mapping[str, float]
    fraud_weight: float

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        feature_names: Sequence[str],
        settings: TrainingSettings = PRODUCTION,
        fill_values: Mapping[str, float] | None = None,
        weight: float | None = None,
    ) -> "Classifier":
        """Fit on a materialised table of ids, labels and features, which is scanned several times.

        ``fill_values`` and the fraud class ``weight`` are computed from the data unless provided.
        """
        row_count, default_weight = features.agg(count("*"), fraud_weight()).first()
        if not row_count:
            raise TrainingError("The training fold is empty")
        weight = default_weight if weight is None else weight
        fill_values = fill_values or compute_fill_value_map(features, feature_names)
        if row_count > settings.max_fit_rows:
            features = sample_rows(features, ID, settings.max_fit_rows, settings.seed)

        # Subsampling is positional, so partitioning and row order must not depend on storage layout.
        training_df = (
            impute_features(features, fill_values, keep=[ID, LABEL])
            .repartition(settings.fit_partitions, ID)
            .sortWithinPartitions(ID, LABEL, "features")
            .transform(_vectorise_features)
            .select(
                "features",
                col(LABEL).cast("double").alias("label"),
                when(col(LABEL) == 1, weight or 1.0).otherwise(1.0).alias("weight"),
            )
        )
        estimator = GBTClassifier(
            lossType="logistic",
            weightCol="weight",
            maxIter=settings.trees,
            maxDepth=settings.depth,
            stepSize=settings.learning_rate,
            subsamplingRate=settings.row_sampling,
            featureSubsetStrategy=str(float(settings.column_sampling)),
            maxBins=settings.bins,
            seed=settings.seed,
        )
        return cls(estimator.fit(runtime.checkpoint(training_df)), fill_values, weight)

    def predict(self, features: DataFrame, keep: Sequence[str] = (ID,)) -> DataFrame:
        """Return the ``keep`` columns and ``fraud_probability`` for each row."""
        return self.predict_filled(features, keep).drop(FILLED)

    def predict_filled(
        self, features: DataFrame, keep: Sequence[str] = (ID,)
    ) -> DataFrame:
        """Like ``predict``, but also return the imputed model inputs as the ``filled`` array."""
        vectorised_df = _vectorise_features(
            impute_features(features, self.fill_values, keep)
        )
        probability = vector_to_array(col("probability"))[1].alias(PROBABILITY)
        return self.trees.transform(vectorised_df).select(*keep, FILLED, probability)


def _vectorise_features(imputed: DataFrame) -> DataFrame:
    """Convert features to vectors of finite values, as a split between infinities would be NaN."""
    finite_df = imputed.withColumn(FILLED, all_finite(col("features")))
    return finite_df.withColumn("features", array_to_vector(col(FILLED)))
