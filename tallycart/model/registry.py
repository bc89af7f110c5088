"""Saving and loading churn models.

A saved model consists of a table of tree nodes with their cover values, and an ordered feature list
in JSON. This is enough for scoring and explanations, regardless of which library trained the trees.
A registry stores these models as numbered versions and serves one of them.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from tallycart.model.trees import Leaf, Node, TreeModel
from tallycart.operators.features import MODEL_FEATURES
from tallycart.runtime import literal_frame
from tallycart.sources import files
from tallycart.sources.outputs import Outputs
from tallycart.sources.schemas import conform_to_schema
from tallycart.sources.tables import Tables

LEAF = "leaf"
# More than twice the largest model tuning can select (400 full trees of depth 8), but small enough to broadcast.
MOST_NODES = 500_000

_NODES_TABLE = "model_nodes"
_FEATURE_LIST_FILE = "features.json"
_FEATURE_LIST_SCHEMA = "features array<string>"
_METRICS_FILE = "metrics.json"


class ModelNotFoundError(FileNotFoundError):
    """Raised when a model is missing or has no trees."""


@dataclass(frozen=True)
class ModelRegistry:
    """A registry of model versions. Saved models are immutable, so a failure cannot corrupt the served one."""

    folder: Outputs

    def register(
        self, nodes: DataFrame, features: Sequence[str] = MODEL_FEATURES
    ) -> int:
        """Save a model as the next version, without serving it."""
        version = max(self._numbers("version"), default=0) + 1
        feature_list = literal_frame(
            self.folder.spark, [(list(features),)], _FEATURE_LIST_SCHEMA
        )
        self.version_folder(version).write(_FEATURE_LIST_FILE, feature_list, "json")
        self.version_folder(version).write(
            f"{_NODES_TABLE}.parquet",
            conform_to_schema(nodes, _NODES_TABLE).coalesce(1),
        )
        return version

    def adopt(self, model_dir: str) -> int:
        """Register a copy of the model that :func:`load_model` finds in ``model_dir``."""
        return self.register(*_read_model_artifacts(self.folder.spark, model_dir))

    def record_test_auc(self, version: int, auc: float | None) -> None:
        """Record a version's AUC on the test set from the latest model comparison."""
        metrics = literal_frame(self.folder.spark, [(auc,)], "test_auc double")
        self.version_folder(version).write(_METRICS_FILE, metrics, "json")

    def serve(self, version: int) -> None:
        """Serve ``version`` by recording a new release. Pass an older version to roll back."""
        self.load(version)
        release = max(self._numbers("release"), default=0) + 1
        self.folder.write(
            f"release={release}",
            literal_frame(self.folder.spark, [(version,)], "version long"),
            "json",
        )

    def served_version(self) -> int | None:
        """Return the version in the latest fully written release, or ``None`` if there is none."""
        releases = (
            f"release={number}"
            for number in sorted(self._numbers("release"), reverse=True)
        )
        latest = next(filter(self.folder.has, releases), None)
        return (
            latest and self.folder.read(latest, "version long", "json").first().version
        )

    def load(self, version: int | None = None) -> TreeModel:
        """Load the given version, defaulting to the served version."""
        return load_model(
            self.folder.spark,
            (self.version_folder(version) if version else self.folder).folder,
        )

    def version_folder(self, version: int) -> Outputs:
        """Return the folder containing a version's artifacts."""
        return self.folder.child(f"version={version}")

    def _numbers(self, kind: str) -> list[int]:
        return list(
            map(
                int,
                files.list_partition_values(
                    self.folder.spark, self.folder.folder, kind
                ),
            )
        )


def save_model(
    folder: Outputs, nodes: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> None:
    """Add a model to the registry in ``folder`` and serve it."""
    registry = ModelRegistry(folder)
    registry.serve(registry.register(nodes, features))


def load_model(spark: SparkSession, model_dir: str) -> TreeModel:
    """Load the model in ``model_dir``, or the served version if the directory is a registry."""
    return model_from_nodes(*_read_model_artifacts(spark, model_dir))


def _read_model_artifacts(
    spark: SparkSession, model_dir: str
) -> tuple[DataFrame, Sequence[str]]:
    """Read a model's node table and feature list, defaulting to ``MODEL_FEATURES`` if the list is missing."""
    registry = ModelRegistry(Outputs(spark, model_dir))
    folder = (
        registry.version_folder(version)
        if (version := registry.served_version())
        else registry.folder
    )
    tables = Tables(spark, folder.folder)
    if not tables.has(_NODES_TABLE):
        raise ModelNotFoundError(
            f"There is no churn model at {tables.path(_NODES_TABLE)}. Run churn_training to fit one."
        )
    features = MODEL_FEATURES
    if folder.has(_FEATURE_LIST_FILE):
        features = (
            folder.read(_FEATURE_LIST_FILE, _FEATURE_LIST_SCHEMA, "json")
            .first()
            .features
        )
    return tables.read(_NODES_TABLE), features


def model_from_nodes(
    nodes: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> TreeModel:
    """Build a model from its node table, raising ``ValueError`` if it is too large to broadcast."""
    rows = nodes.limit(MOST_NODES + 1).collect()
    if not rows:
        raise ModelNotFoundError(
            "The churn model has no trees. Run churn_training to fit one."
        )
    if len(rows) > MOST_NODES:
        raise ValueError(
            f"The churn model has more than {MOST_NODES} nodes, which is too many to broadcast."
        )
    if unknown_features := {row.feature for row in rows} - {LEAF, *features}:
        raise ValueError(
            f"The churn model splits on {sorted(unknown_features)}, which its feature list lacks."
        )
    trees: dict[int, dict[int, Row]] = defaultdict(dict)
    for row in rows:
        trees[row.tree][row.node] = row
    leaves, flat_nodes = (
        tuple(tuple(convert(trees[tree_id], features)) for tree_id in sorted(trees))
        for convert in (_extract_leaves, _flatten_tree)
    )
    return TreeModel(tuple(features), leaves, flat_nodes)


def _flatten_tree(tree: Mapping[int, Row], features: Sequence[str]) -> Iterator[Node]:
    index_by_id = {node_id: index for index, node_id in enumerate(sorted(tree))}
    for node_id, index in index_by_id.items():
        node = tree[node_id]
        if node.feature == LEAF:
            yield 0, 0.0, index, index, node.leaf_value
        else:
            yield features.index(node.feature), node.threshold, index_by_id[
                node.yes_node
            ], index_by_id[node.no_node], 0.0


def _extract_leaves(tree: Mapping[int, Row], features: Sequence[str]) -> Iterator[Leaf]:
    """Yield leaves depth-first, merging repeated splits on a feature into one condition per path."""
    stack = [(tree[0], {}, {})]
    while stack:
        node, bounds, shares = stack.pop()
        if node.feature == LEAF:
            yield node.leaf_value, tuple(
                (feature, *bounds[feature]) for feature in shares
            ), tuple(shares.values())
            continue
        feature, yes_child, no_child = (
            features.index(node.feature),
            tree[node.yes_node],
            tree[node.no_node],
        )
        low, high = bounds.get(feature, (-math.inf, math.inf))
        for child, child_bounds in (
            (yes_child, (low, min(high, node.threshold))),
            (no_child, (max(low, node.threshold), high)),
        ):
            share = (
                shares.get(feature, 1.0)
                * child.cover
                / (yes_child.cover + no_child.cover)
            )
            stack.append(
                (child, bounds | {feature: child_bounds}, shares | {feature: share})
            )
