"""Reproducible Spark ML regression forests with named predictors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shadowsift.defaults import MAX_BINS, MAX_DEPTH, NUM_TREES, SEED
from shadowsift.functions.names import quote_identifiers
from shadowsift.functions.numeric import all_finite
from shadowsift.models.matrix import ROW_KEY, LabelScaler, TrainingMatrix, training_rows
from shadowsift.sources.folders import Folder, materialize
from shadowsift.sources.local import create_local_df

IMPORTANCES_SCHEMA = "feature string, importance double, rank_no int"
NODES_SCHEMA = (
    "tree_no int, node_no bigint, feature string, threshold double, prediction double"
)

_MIN_PARTITION_CELLS = 1 << 17


@dataclass(frozen=True)
class ForestSize:
    """Forest hyperparameters. Training cost is roughly proportional to `num_trees * max_depth`.

    Attributes:
        min_leaf: Minimum number of rows on each side of a split. A deep tree has about rows / `min_leaf`
            nodes, all held in the driver JVM, so increase this for large tables.
        max_memory_mb: Spark ML's histogram memory budget per pass; a larger budget means fewer passes.
        cache_node_ids: Cache each row's node id instead of traversing every tree in every pass.
        checkpoint_interval: Number of passes between checkpoints of the node id cache; -1 disables them.
    """

    num_trees: int = NUM_TREES
    max_depth: int = MAX_DEPTH
    max_bins: int = MAX_BINS
    min_leaf: int = 1
    max_memory_mb: int = 256
    cache_node_ids: bool = False
    checkpoint_interval: int = 10

    def regressor(self, seed: int) -> RandomForestRegressor:
        """Build an estimator whose bootstrapped trees split by variance on a random third of the features."""
        return RandomForestRegressor(
            numTrees=self.num_trees,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            minInstancesPerNode=self.min_leaf,
            maxMemoryInMB=self.max_memory_mb,
            cacheNodeIds=self.cache_node_ids,
            checkpointInterval=self.checkpoint_interval,
            featureSubsetStrategy="onethird",
            seed=seed,
        )


FULL_FOREST = ForestSize()
QUICK_FOREST = ForestSize(num_trees=20, max_depth=5)


@dataclass(frozen=True)
class Forest:
    """A fitted forest with the predictor names and label scaler needed for inference."""

    model: RandomForestRegressionModel
    predictors: Sequence[str]
    labels: LabelScaler

    @classmethod
    def fit(
        cls, matrix: TrainingMatrix, col_nos: Sequence[int], size: ForestSize, seed: int
    ) -> Forest:
        """Fit a forest on the predictors at `col_nos` of a non-empty matrix."""
        training_df = (
            matrix.packed(col_nos)
            .repartition(matrix.partitions(len(col_nos), _MIN_PARTITION_CELLS), ROW_KEY)
            .sortWithinPartitions(ROW_KEY)
            .select(array_to_vector("predictors").alias("features"), "label")
        )
        return cls(
            size.regressor(seed).fit(training_df),
            [matrix.names[col_no - 1] for col_no in col_nos],
            matrix.labels,
        )

    def save(self, folder: Folder) -> None:
        """Save the model and its metadata to a new `folder`."""
        self.model.save((folder / "trees").path)
        folder.write_json(
            "forest.json",
            {"predictors": list(self.predictors), "labels": asdict(self.labels)},
        )

    @classmethod
    def load(cls, folder: Folder) -> Forest:
        """Load a saved forest from `folder`."""
        return cls(
            RandomForestRegressionModel.load((folder / "trees").path),
            *_read_forest_metadata(folder),
        )


def fit_forest(
    df: DataFrame,
    key: str,
    label: str | None = None,
    predictors: Sequence[str] | None = None,
    *,
    size: ForestSize = FULL_FOREST,
    seed: int = SEED,
) -> Forest | None:
    """Fit a forest on the distinct rows whose predictors and label are finite, or return None if there are none.

    The result is deterministic regardless of row order or partitioning.
    """
    matrix = TrainingMatrix.of(
        materialize(training_rows(df, key, label, predictors).usable)
    )
    return Forest.fit(matrix, matrix.col_nos, size, seed) if matrix.n_rows else None


def predict(forest: Forest | None, df: DataFrame) -> DataFrame:
    """Add a `prediction` column, which is null if `forest` is None or any predictor is not finite.

    This is a projection, so it also works on streaming DataFrames.
    """
    if forest is None:
        return df.withColumn("prediction", F.lit(None).cast("double"))
    values = F.array(
        [
            F.col(name).try_cast("double")
            for name in quote_identifiers(forest.predictors)
        ]
    )
    is_valid = all_finite(values)
    vector = array_to_vector(
        F.when(is_valid, values).otherwise(
            F.array_repeat(F.lit(0.0), len(forest.predictors))
        )
    )
    model = forest.model
    scored_df = model.transform(
        df.withColumn("_vector", vector), {model.featuresCol: "_vector"}
    )
    return scored_df.withColumn(
        "prediction", F.when(is_valid, forest.labels.restore(F.col("prediction")))
    ).drop("_vector")


def feature_importances(spark: SparkSession, forest: Forest | None) -> DataFrame:
    """Return each `feature` with its `importance` and `rank_no`, breaking ties by column order.

    Importance is the feature's share of a tree's total variance reduction, averaged over the trees.
    Importances sum to 1, or are all 0 if no tree has a split.
    """
    importances = (
        zip(forest.predictors, forest.model.featureImportances.toArray())
        if forest
        else []
    )
    ranked = sorted(importances, key=lambda pair: -pair[1])
    return create_local_df(
        spark,
        [(*pair, rank_no) for rank_no, pair in enumerate(ranked, 1)],
        IMPORTANCES_SCHEMA,
    )


def forest_nodes(folder: Folder) -> DataFrame:
    """Return one row per node of the forest saved in `folder`.

    The root of each tree is `node_no` 1. Rows with `feature` <= `threshold` go from node k to 2k
    and the rest to 2k + 1; both columns are null for leaves. `prediction` is the node's mean label.
    """
    predictors, label_scaler = _read_forest_metadata(folder)
    is_split = F.col("nodeData.leftChild") >= 0
    nodes_df = folder.spark.read.parquet((folder / "trees" / "data").path).select(
        (F.col("treeID") + 1).alias("tree_no"),
        F.when(is_split, F.lit(predictors)[F.col("nodeData.split.featureIndex")]).alias(
            "feature"
        ),
        F.when(is_split, F.col("nodeData.split.leftCategoriesOrThreshold")[0]).alias(
            "threshold"
        ),
        label_scaler.restore(F.col("nodeData.prediction")).alias("prediction"),
        "nodeData.id",
        "nodeData.leftChild",
        "nodeData.rightChild",
    )

    def assign_node_numbers(tree: pa.Table) -> pa.Table:
        tree = tree.sort_by("id")
        node_no = np.ones(len(tree), dtype=np.int64)
        # Spark numbers a tree's nodes in pre-order, so a parent comes before its children.
        for parent, (left, right) in enumerate(
            zip(tree["leftChild"].to_pylist(), tree["rightChild"].to_pylist())
        ):
            if left >= 0:
                node_no[left], node_no[right] = (
                    2 * node_no[parent],
                    2 * node_no[parent] + 1,
                )
        return tree.drop_columns(["id", "leftChild", "rightChild"]).add_column(
            1, "node_no", [node_no]
        )

    return nodes_df.groupBy("tree_no").applyInArrow(assign_node_numbers, NODES_SCHEMA)


def forest_leaves(folder: Folder) -> DataFrame:
    """Return `tree_no`, `leaf_no` (0-based, left to right), `depth` and `prediction` for each leaf of a saved forest."""
    node_path = F.bin("node_no")
    leaf_no = F.row_number().over(Window.partitionBy("tree_no").orderBy(node_path)) - 1
    leaves_df = forest_nodes(folder).where(F.col("feature").isNull())
    return leaves_df.select(
        "tree_no",
        leaf_no.alias("leaf_no"),
        (F.length(node_path) - 1).alias("depth"),
        "prediction",
    )


def predict_leaves(forest: Forest, df: DataFrame) -> DataFrame:
    """Add a `leaf_nos` array with the `leaf_no` that each row reaches in each tree. Predictors must be finite."""
    model = forest.model
    features_df = df.withColumn(
        "_vector", array_to_vector(F.array(quote_identifiers(forest.predictors)))
    )
    leaves_df = model.transform(
        features_df,
        {
            model.featuresCol: "_vector",
            model.predictionCol: "",
            model.leafCol: "_leaves",
        },
    )
    return leaves_df.withColumn(
        "leaf_nos", vector_to_array("_leaves").cast("array<int>")
    ).drop("_vector", "_leaves")


def _read_forest_metadata(folder: Folder) -> tuple[list[str], LabelScaler]:
    metadata = folder.read_json("forest.json")
    return metadata["predictors"], LabelScaler(**metadata["labels"])
