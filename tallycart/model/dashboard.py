"""Dashboard datasets for a trained model, built only from the artifacts of its training run."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallycart.model import training
from tallycart.model.training import Artifacts
from tallycart.model.tuning import trial_leaderboard
from tallycart.operators import monitoring
from tallycart.operators.joins import union_by_name
from tallycart.runtime import map_concurrently
from tallycart.sources.outputs import Outputs


class Dataset(NamedTuple):
    """A dataset's source artifact, build function, and SQL expressions for each row's name, value and position."""

    artifact: str
    build: Callable[[DataFrame], DataFrame]
    name: str
    value: str
    position: str = "NULL"


DATASETS = {
    "metrics": Dataset(
        training.METRICS,
        lambda df: df.unpivot([], None, "metric", "figure"),
        "metric",
        "figure",
    ),
    "trials": Dataset(
        training.TRIALS, trial_leaderboard, "number", "val_auc", "position"
    ),
    "importance": Dataset(
        training.IMPORTANCE, lambda df: df, "feature", "mean_abs_shap", "position"
    ),
    "risk_tiers": Dataset(
        training.PREDICTIONS,
        partial(monitoring.risk_tier_counts, by=()),
        "tier",
        "count",
    ),
    "histogram": Dataset(
        training.PREDICTIONS,
        partial(monitoring.probability_histogram, by=()),
        "concat(bin, '/', risk_tier)",
        "count",
    ),
    "high_risk": Dataset(
        training.PREDICTIONS,
        partial(monitoring.high_risk_customers, by=()),
        "customer_id",
        "churn_probability",
        "position",
    ),
}


def publish_model_datasets(artifacts: Artifacts, outputs: Outputs) -> DataFrame:
    """Publish every dataset and return a summary of the rows read back from storage.

    A missing artifact is logged, and its datasets are published empty to overwrite any stale data.
    """

    def publish(dataset_name: str) -> DataFrame:
        dataset = DATASETS[dataset_name]
        return outputs.publish(
            dataset_name, dataset.build(artifacts.or_empty(dataset.artifact))
        ).selectExpr(
            f"'{dataset_name}' AS dataset",
            f"string({dataset.name}) AS name",
            f"double({dataset.value}) AS value",
            f"bigint({dataset.position}) AS position",
        )

    return union_by_name(map_concurrently(outputs.spark, publish, DATASETS).values())
