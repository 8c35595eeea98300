"""Save and load model bundles: self-contained directories with everything a scoring job needs.

Trees are stored in MLlib format and lookup tables as Parquet. The rollup grows with the data, so it
is partitioned by id range to let small batches prune most of it. ``manifest.json`` holds the feature
order, fill values, threshold and the size of every other artifact. It is cleared first and written
last, so a partially written or partially copied bundle is rejected.
"""

import json
from dataclasses import asdict
from functools import partial

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, desc, lit, row_number
from pyspark.sql.types import StructType

from riskloom import filesystem, runtime
from riskloom.errors import BundleError
from riskloom.functions.numeric import ratio_or_zero
from riskloom.functions.scores import DEFAULT_THRESHOLD
from riskloom.model.classifier import Classifier
from riskloom.model.scoring import FraudModel
from riskloom.operators.features import ENGINEERED_FEATURES, FeatureBuilder
from riskloom.operators.id_ranges import RANGE_NO, IdRanges
from riskloom.operators.lookups import AmountMedians, CategoryShares
from riskloom.operators.reshape import COLUMN_NO, column_name
from riskloom.sources.sinks import OutputFolder

_FORMAT_VERSION = 2
_MANIFEST_FILE = "manifest.json"
_TREES_DIR = "trees"
_ROLLUP_TABLE = "identity_rollup"


def get_lookup_tables(builder: FeatureBuilder) -> dict[str, DataFrame]:
    """Return a feature builder's fitted lookup tables, keyed by their name in the bundle."""
    return {
        "amount_medians": builder.amount_medians.table.rows,
        "category_shares": builder.category_shares.table,
    }


def save_bundle(model: FraudModel, bundle_dir: str) -> None:
    lookups = get_lookup_tables(model.features)
    spark = model.features.identity_rollup.sparkSession
    id_ranges = IdRanges.fit(model.features.identity_rollup)
    tables = {
        **lookups,
        _ROLLUP_TABLE: id_ranges.cluster(model.features.identity_rollup),
    }
    folder = OutputFolder(spark, bundle_dir)
    folder.write_json(_MANIFEST_FILE, {})
    runtime.run_concurrently(
        spark,
        partial(folder.write_tables, lookups),
        partial(
            folder.write_table,
            _ROLLUP_TABLE,
            tables[_ROLLUP_TABLE],
            folder_per=[RANGE_NO],
        ),
        partial(
            model.classifier.trees.write().overwrite().save, folder.path(_TREES_DIR)
        ),
    )
    manifest = {
        "format": _FORMAT_VERSION,
        "threshold": model.threshold,
        "fraud_weight": model.classifier.fraud_weight,
        "feature_order": list(model.classifier.fill_values),
        "fill_values": dict(model.classifier.fill_values),
        "category_columns": model.features.category_shares.columns,
        "extra_columns": model.extra_columns,
        "id_ranges": asdict(id_ranges),
        "schemas": {name: df.schema.jsonValue() for name, df in tables.items()},
        "part_bytes": {
            name: _get_stored_bytes(folder, name) for name in (_TREES_DIR, *tables)
        },
    }
    folder.write_json(_MANIFEST_FILE, manifest)


def load_bundle(spark: SparkSession, bundle_dir: str) -> FraudModel:
    """Load a model from its bundle. Raises ``BundleError`` if it is missing or incomplete."""
    folder = OutputFolder(spark, bundle_dir)
    manifest = _load_validated_manifest(folder)

    def read_table(name: str) -> DataFrame:
        schema = StructType.fromJson(manifest["schemas"][name])
        return spark.read.schema(schema).parquet(folder.path(name))

    trees, amount_medians, category_shares = runtime.run_concurrently(
        spark,
        lambda: GBTClassificationModel.load(folder.path(_TREES_DIR)),
        lambda: AmountMedians.from_table(read_table("amount_medians")),
        lambda: CategoryShares.from_table(
            read_table("category_shares"), manifest["category_columns"]
        ),
    )
    feature_order = tuple(manifest["feature_order"])
    fill_values = {name: manifest["fill_values"][name] for name in feature_order}
    id_ranges = IdRanges(**manifest["id_ranges"])
    return FraudModel(
        FeatureBuilder(
            amount_medians,
            category_shares,
            read_table(_ROLLUP_TABLE),
            feature_order,
            id_ranges,
        ),
        Classifier(trees, fill_values, manifest["fraud_weight"]),
        manifest.get("threshold", DEFAULT_THRESHOLD),
        manifest["extra_columns"],
    )


def read_tree_nodes(spark: SparkSession, bundle_dir: str) -> DataFrame:
    """Read a bundle's tree nodes in MLlib's storage format, each with its ``treeID``."""
    return spark.read.parquet(f"{bundle_dir}/{_TREES_DIR}/data").select(
        "treeID", "nodeData.*"
    )


def compute_gain_importances(spark: SparkSession, bundle_dir: str) -> DataFrame:
    """Rank features by mean gain per split, normalised to sum to 1. Unused features get 0.

    MLlib's built-in importances use total gain, which favours features that merely split often, so
    the mean is computed from the saved tree nodes. A split's gain is its impurity decrease times
    the total weight of the rows at that node.
    """
    feature_names = _load_validated_manifest(OutputFolder(spark, bundle_dir))[
        "feature_order"
    ]
    nodes = read_tree_nodes(spark, bundle_dir)
    splits = nodes.filter(col("leftChild") >= 0).select(
        col("split.featureIndex").alias(COLUMN_NO),
        (col("gain") * col("impurityStats")[0]).alias("gain"),
    )
    all_features = spark.range(len(feature_names), numPartitions=1).toDF(COLUMN_NO)
    gains = (
        splits.unionByName(all_features, allowMissingColumns=True)
        .groupBy(column_name(feature_names).alias("feature"))
        .agg(coalesce(avg("gain"), lit(0.0)).alias("gain"))
    )
    # Unpartitioned windows are safe here because there is only one row per feature.
    normalised_gain = ratio_or_zero(
        col("gain"), F.sum("gain").over(Window.partitionBy())
    )
    rank = row_number().over(Window.orderBy(desc("gain_importance"), "feature"))
    return gains.withColumn("gain_importance", normalised_gain).select(
        "feature",
        "gain_importance",
        rank.alias("importance_rank"),
        col("feature").isin(*ENGINEERED_FEATURES).alias("engineered"),
    )


def _load_validated_manifest(folder: OutputFolder) -> dict:
    if not filesystem.exists(folder.spark, folder.path(_MANIFEST_FILE)):
        raise BundleError(
            f"There is no model bundle at {folder.root}; train a model first"
        )
    try:
        manifest = json.loads(
            filesystem.read_text(folder.spark, folder.path(_MANIFEST_FILE))
        )
    except json.JSONDecodeError:
        manifest = {}
    if not manifest:
        raise BundleError(
            f"The model bundle at {folder.root} is incomplete: saving never finished"
        )
    if manifest.get("format") != _FORMAT_VERSION:
        raise BundleError(f"The model bundle at {folder.root} has an unknown format")
    for name, expected_bytes in manifest["part_bytes"].items():
        if _get_stored_bytes(folder, name) != expected_bytes:
            raise BundleError(
                f"The model bundle at {folder.root} is incomplete: {name} is missing or damaged"
            )
    return manifest


def _get_stored_bytes(folder: OutputFolder, name: str) -> int | None:
    if not filesystem.exists(folder.spark, folder.path(name)):
        return None
    return sum(filesystem.iter_data_file_sizes(folder.spark, folder.path(name)))
