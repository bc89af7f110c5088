"""Bootstrap an installation from the source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycart.model.tuning import Search
from tallycart.operators.joins import union_by_name
from tallycart.operators.rfm import SNAPSHOT
from tallycart.plans import experiments, training
from tallycart.sources.outputs import Outputs
from tallycart.sources.store import Store
from tallycart.sources.tables import Tables

_SUMMARY_METRICS = ["test_auc", "test_acc", "test_f1", "cv_auc_mean", "cv_auc_std"]


def setup_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot: date = SNAPSHOT,
    search: Search = training.STANDARD_SEARCH,
) -> DataFrame:
    """Run the end-to-end setup: populate a new store, train the churn model on it and analyse its experiments.

    Stages run sequentially and each overwrites its own outputs, so a failure stops downstream stages and
    a rerun produces a single complete set of outputs.
    """
    outputs = Outputs.for_job(spark, out_dir, "setup_run")
    store = Store.inside(outputs)
    store.fill_from(Tables(spark, data_dir))
    metrics = training.churn_training(
        spark, store.folder, outputs.path(training.TRAINING_FOLDER), snapshot, search
    )
    ab_results = outputs.publish("ab_tests", experiments.ab_tests(spark, store.folder))
    sections = [
        store.row_counts().selectExpr(
            "'table' AS section", "table_name AS name", "row_count"
        ),
        metrics.withColumn("section", F.lit("model")).unpivot(
            "section", _SUMMARY_METRICS, "name", "metric"
        ),
        ab_results.selectExpr(
            "'experiment' AS section", "experiment_id AS name", "p_value", "significant"
        ),
    ]
    return outputs.publish("summary", union_by_name(sections))
