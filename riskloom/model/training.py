"""Model training and validation on time-based splits."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from riskloom import runtime
from riskloom.model.classifier import (
    PROBABILITY,
    PRODUCTION,
    Classifier,
    TrainingSettings,
    medians_to_fill_values,
    fill_values_to_dict,
    fit_fill_values,
    fit_fill_values_of_parts,
)
from riskloom.model.scoring import FraudModel
from riskloom.operators import evaluation
from riskloom.operators.cuts import sample_rows
from riskloom.operators.features import FeatureBuilder, align_features
from riskloom.operators.folds import earliest_share_filters, fraud_weight
from riskloom.schema import (
    DATASET,
    ID,
    LABEL,
    LABELLED,
    present_columns,
    require_columns,
)

# Each backtest round trains on the rows up to one cumulative fraction and tests up to the next.
BACKTEST_FRACTIONS = tuple(Fraction(fifths, 5) for fifths in (2, 3, 4, 5))


@dataclass(frozen=True)
class Folds:
    """Materialized training and validation features, and the builder that produced them.

    ``training`` holds the rows used to fit the classifier and may be a sample. ``training_rows``,
    ``fraud_weight`` and ``fill_values`` always describe the full training fold.
    """

    builder: FeatureBuilder
    is_training: Column
    training: DataFrame
    validation: DataFrame
    training_rows: int
    fraud_weight: float
    is_stored_whole: bool
    fill_values: DataFrame | None = None

    @classmethod
    def by_time(
        cls,
        labelled: DataFrame,
        rollup: DataFrame,
        settings: TrainingSettings = PRODUCTION,
    ) -> "Folds":
        require_columns(labelled.columns, LABELLED)
        build_split_filters = partial(
            earliest_share_filters, labelled, [settings.training_share]
        )
        if settings.lookups_from_training_fold:
            [is_training] = build_split_filters()
            builder = FeatureBuilder.fit(labelled.filter(is_training), rollup)
        else:
            fit_builder = partial(FeatureBuilder.fit, labelled, rollup)
            spark = labelled.sparkSession
            [is_training], builder = runtime.run_concurrently(
                spark, build_split_filters, fit_builder
            )
        return cls.split(labelled, builder, is_training, settings)

    @classmethod
    def split(
        cls,
        labelled: DataFrame,
        builder: FeatureBuilder,
        is_training: Column,
        settings: TrainingSettings = PRODUCTION,
    ) -> "Folds":
        """Split the rows on ``is_training`` and fit the fill values on the training fold.

        Rows needed only for the medians are scanned, but not shuffled or materialized.
        """
        folds = cls._stored(labelled, builder, is_training, settings)
        return replace(folds, fill_values=_fit_all_fill_values(labelled, folds))

    @classmethod
    def walking_forward(
        cls,
        labelled: DataFrame,
        rollup: DataFrame,
        fractions: Sequence[Fraction],
        settings: TrainingSettings = PRODUCTION,
    ) -> list["Folds"]:
        """Build walk-forward splits that train up to each fraction and validate up to the next.

        Each split fits its lookups on its own training rows.
        """

        def build_folds(is_training: Column, is_included: Column) -> "Folds":
            builder = FeatureBuilder.fit(labelled.filter(is_training), rollup)
            return cls._stored(
                labelled.filter(is_included), builder, is_training, settings
            )

        periods = pairwise(earliest_share_filters(labelled, fractions))
        tasks = (partial(build_folds, *period) for period in periods)
        return _with_fill_values(
            labelled, runtime.run_concurrently(labelled.sparkSession, *tasks)
        )

    @classmethod
    def _stored(
        cls,
        labelled: DataFrame,
        builder: FeatureBuilder,
        is_training: Column,
        settings: TrainingSettings,
    ) -> "Folds":
        """Materialize the features and return the folds without fill values."""
        builder = builder.for_whole_table()
        training_fold = labelled.filter(is_training)
        row_count, weight = training_fold.agg(count("*"), fraud_weight()).first()
        is_stored_whole = row_count <= settings.max_fit_rows
        flagged = labelled.withColumn("is_training", is_training)
        if not is_stored_whole:
            flagged = sample_rows(
                flagged, ID, settings.max_fit_rows, settings.seed, among=is_training
            )
        passthrough_columns = [*_get_id_and_label_columns(labelled), "is_training"]
        features = runtime.stage(
            builder.transform(flagged, passthrough_columns), "features"
        )
        training = features.filter("is_training")
        validation = features.filter("NOT is_training")
        return cls(
            builder,
            is_training,
            training,
            validation,
            row_count,
            weight,
            is_stored_whole,
        )

    def fit(
        self, feature_names: Sequence[str], settings: TrainingSettings
    ) -> Classifier:
        """Fit a classifier on the training fold using the given features."""
        fill_values = fill_values_to_dict(self.fill_values, feature_names)
        return Classifier.fit(
            self.training, feature_names, settings, fill_values, self.fraud_weight
        )

    def validation_scores(self, classifier: Classifier) -> DataFrame:
        """Return the id, label and ``fraud_probability`` of each validation row."""
        return classifier.predict(
            self.validation, _get_id_and_label_columns(self.validation)
        )


@dataclass(frozen=True)
class TrainingRun:
    """A fitted model and its validation results.

    The threshold is tuned on the validation fold, so the F1 in ``best_threshold`` is optimistic.
    """

    model: FraudModel
    validation_scores: DataFrame
    threshold_screen: DataFrame
    best_threshold: dict
    # Predicate that selects the labelled rows in the validation fold.
    is_held_out: Column


def train(
    labelled: DataFrame,
    rollup: DataFrame,
    settings: TrainingSettings = PRODUCTION,
    extra_columns: str = "",
) -> TrainingRun:
    """Fit the classifier on the earlier fold and tune its decision threshold on the later one.

    The model records the ``extra_columns`` that ``labelled`` was read with, for use in later reads.
    """
    folds = Folds.by_time(labelled, rollup, settings)
    classifier = folds.fit(folds.builder.feature_names, settings)
    scores = runtime.checkpoint(folds.validation_scores(classifier))
    sweep = runtime.checkpoint(evaluation.sweep_thresholds(to_evaluation_input(scores)))
    best = evaluation.select_best_thresholds(sweep).drop("run_id").first().asDict()
    model = FraudModel(folds.builder, classifier, best["threshold"], extra_columns)
    return TrainingRun(model, scores, sweep.drop("run_id"), best, ~folds.is_training)


def backtest(
    labelled: DataFrame,
    rollup: DataFrame,
    settings: TrainingSettings = PRODUCTION,
    fractions: Sequence[Fraction] = BACKTEST_FRACTIONS,
) -> DataFrame:
    """Retrain at several points in time and evaluate each model on the following period.

    Each round fits everything, including the lookups, on its own training rows. The rounds run
    concurrently and share scans of the history where possible.
    """

    def run_round(round_no: int, folds: Folds) -> DataFrame:
        classifier = folds.fit(folds.builder.feature_names, settings)
        return evaluation.compute_ranking_metrics(
            to_evaluation_input(folds.validation_scores(classifier))
        ).select(
            lit(round_no).alias("round_no"),
            lit(folds.training_rows).cast("bigint").alias("train_rows"),
            col("n").alias("test_rows"),
            col("frauds").alias("test_frauds"),
            lit(classifier.fraud_weight).alias("scale_pos_weight"),
            "average_precision",
            "roc_auc",
        )

    splits = Folds.walking_forward(labelled, rollup, fractions, settings)
    tasks = (
        partial(run_round, *numbered_split)
        for numbered_split in enumerate(splits, start=1)
    )
    return reduce(
        DataFrame.union, runtime.run_concurrently(labelled.sparkSession, *tasks)
    )


def compare_feature_sets(
    folds: Folds,
    feature_sets: dict[str, Sequence[str]],
    settings: TrainingSettings = PRODUCTION,
) -> DataFrame:
    """Train a classifier per named feature set and evaluate each on the validation fold."""

    def evaluate_feature_set(name: str, feature_names: Sequence[str]) -> DataFrame:
        classifier = folds.fit(feature_names, settings)
        return evaluation.compute_ranking_metrics(
            to_evaluation_input(folds.validation_scores(classifier))
        ).select(
            lit(name).alias("feature_set"),
            lit(len(feature_names)).alias("feature_count"),
            col("n").alias("validation_rows"),
            col("frauds").alias("validation_frauds"),
            "average_precision",
            "roc_auc",
        )

    tasks = (
        partial(evaluate_feature_set, *feature_set)
        for feature_set in feature_sets.items()
    )
    return reduce(
        DataFrame.union, runtime.run_concurrently(folds.training.sparkSession, *tasks)
    )


def to_evaluation_input(scores: DataFrame) -> DataFrame:
    """Convert one model's labelled probabilities to the ``operators.evaluation`` input schema."""
    return scores.select(lit(0).alias("run_id"), col(PROBABILITY).alias("score"), LABEL)


def _with_fill_values(labelled: DataFrame, splits: Sequence[Folds]) -> list[Folds]:
    """Add fill values to each split, using the medians of its own training rows.

    The splits must be materialized and built from the same table and rollup.
    """
    sampled_splits = {
        i: split for i, split in enumerate(splits) if not split.is_stored_whole
    }
    # A shared scan needs extra narrow passes, which are not worth it for a single split.
    shared_splits = sampled_splits if len(sampled_splits) > 1 else {}
    tasks = (
        partial(
            _fit_lookup_fill_values if i in shared_splits else _fit_all_fill_values,
            labelled,
            folds,
        )
        for i, folds in enumerate(splits)
    )
    fit_shared = partial(_fit_shared_fill_values, labelled, shared_splits)
    shared_fills, *split_fills = runtime.run_concurrently(
        labelled.sparkSession, fit_shared, *tasks
    )
    return [
        replace(
            folds,
            fill_values=reduce(
                DataFrame.union, shared_fills.get(i, ()), split_fills[i]
            ),
        )
        for i, folds in enumerate(splits)
    ]


def _fit_shared_fill_values(
    labelled: DataFrame, splits: Mapping[int, Folds]
) -> dict[int, Sequence[DataFrame]]:
    """Fit each split's fill values for the features that do not depend on fitted lookups.

    Each row is read once for all the splits that contain it.
    """
    if not splits:
        return {}
    flags = {f"_in_fold_{i}": folds.is_training for i, folds in splits.items()}
    subsets = [
        (col(flag), folds.training) for flag, folds in zip(flags, splits.values())
    ]
    history = labelled.filter(reduce(or_, flags.values())).withColumns(flags)
    groups = splits[min(splits)].builder.unfitted_groups(history, list(flags))
    tasks = (
        partial(fit_fill_values_of_parts, df, df.drop(*flags).columns, subsets)
        for df in groups
    )
    return dict(
        zip(splits, zip(*runtime.run_concurrently(labelled.sparkSession, *tasks)))
    )


def _fit_all_fill_values(labelled: DataFrame, folds: Folds) -> DataFrame:
    if folds.is_stored_whole:
        groups = [align_features(folds.training, folds.builder.feature_names, keep=())]
    else:
        groups = folds.builder.feature_groups(labelled.filter(folds.is_training))
    tasks = (
        partial(fit_fill_values, group, group.columns, folds.training)
        for group in groups
    )
    return reduce(
        DataFrame.union, runtime.run_concurrently(labelled.sparkSession, *tasks)
    )


def _fit_lookup_fill_values(labelled: DataFrame, folds: Folds) -> DataFrame:
    """Fit the fill values that depend on the split's own amount medians and category shares."""
    training_fold = labelled.filter(folds.is_training)
    shares = folds.builder.category_shares
    amounts = folds.builder.amount_group(training_fold)
    amount_fills, share_fills = runtime.run_concurrently(
        labelled.sparkSession,
        lambda: fit_fill_values(amounts, amounts.columns, folds.training),
        lambda: runtime.checkpoint(
            medians_to_fill_values(shares.medians(training_fold), shares.feature_names)
        ),
    )
    return amount_fills.union(share_fills)


def _get_id_and_label_columns(labelled: DataFrame) -> list[str]:
    return present_columns(labelled, [DATASET, ID, LABEL])
