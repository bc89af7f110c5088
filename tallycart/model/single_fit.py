"""Single-model training with MLlib. To train many models on the same data, see :mod:`tallycart.model.boosting`."""

from __future__ import annotations

import math

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, Row, SparkSession

from tallycart.model.boosting import MAX_BINS, Settings, assemble, count_and_weight
from tallycart.model.registry import LEAF, MOST_NODES
from tallycart.model.splits import SEED
from tallycart.operators.features import LABEL, MODEL_FEATURES
from tallycart.runtime import literal_frame, materialize, unique_shared_path
from tallycart.sources import files
from tallycart.sources.schemas import SCHEMAS

# Each level of each tree is a Spark job, so tasks need enough rows to justify the scheduling overhead. As the
# data grows, the task count increases first, then the rows per task.
FEWEST_ROWS_PER_TASK = 25_000
MOST_ROWS_PER_TASK = 1_000_000
MOST_SMALL_TASKS = 64
# How often intermediate predictions are checkpointed to shared storage, limiting recomputation after executor loss.
TREES_PER_CHECKPOINT = 10


def fit_node_table(
    train_df: DataFrame, settings: Settings, seed: int = SEED
) -> DataFrame:
    """Fit one model to weighted training rows and return its node table.

    Rows are partitioned and sorted deterministically, so seeded sampling is reproducible across clusters and retries.
    """
    row_count, total_weight = count_and_weight(train_df)
    num_small_tasks = min(math.ceil(row_count / FEWEST_ROWS_PER_TASK), MOST_SMALL_TASKS)
    num_partitions = max(2, num_small_tasks, math.ceil(row_count / MOST_ROWS_PER_TASK))
    partitioned_df = train_df.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    assembled_df = materialize(
        assemble(partitioned_df).select("features", LABEL, "weight")
    )
    return _build_node_table(
        train_df.sparkSession,
        _build_classifier(settings, total_weight, seed).fit(assembled_df),
    )


def _build_classifier(
    settings: Settings, total_weight: float, seed: int
) -> GBTClassifier:
    return GBTClassifier(
        labelCol=LABEL,
        weightCol="weight",
        maxIter=settings.n_estimators,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        # MLlib expects the minimum as a fraction of the total weight, and requires it to be below 0.5.
        minWeightFractionPerNode=min(settings.min_leaf_weight / total_weight, 0.49),
        minInfoGain=settings.min_gain,
        maxBins=MAX_BINS,
        checkpointInterval=TREES_PER_CHECKPOINT,
        seed=seed,
    )


def _build_node_table(spark: SparkSession, model: GBTClassificationModel) -> DataFrame:
    """Convert a fitted model to a node table. MLlib only exposes per-node training weights in its saved format."""
    if model.totalNumNodes > MOST_NODES:
        raise ValueError(
            f"The fitted model has more than {MOST_NODES} nodes, which is too many to broadcast."
        )
    model_dir = unique_shared_path(spark, "trees")
    model.write().session(spark).save(model_dir)
    nodes = (
        spark.read.parquet(files.join(model_dir, "data"))
        .select("treeID", "nodeData.*")
        .collect()
    )
    tree_weights = model.treeWeights
    return literal_frame(
        spark,
        [_to_node_row(row, tree_weights[row.treeID]) for row in nodes],
        SCHEMAS["model_nodes"],
    )


def _to_node_row(node: Row, tree_weight: float) -> tuple:
    id_fields = (f"{node.treeID}-{node.id}", node.treeID, node.id)
    cover = node.impurityStats[0]
    if node.leftChild < 0:
        # MLlib's margin is half the log-odds.
        return (*id_fields, LEAF, 0.0, -1, -1, 2 * tree_weight * node.prediction, cover)
    # MLlib splits left on value <= threshold. Use the next double to get an equivalent strict comparison.
    threshold = math.nextafter(node.split.leftCategoriesOrThreshold[0], math.inf)
    feature = MODEL_FEATURES[node.split.featureIndex]
    return (*id_fields, feature, threshold, node.leftChild, node.rightChild, 0.0, cover)
