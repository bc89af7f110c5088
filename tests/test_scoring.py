"""Test a saved model's scores and SHAP values against brute-force reference implementations."""

import math
import random
from collections import Counter
from datetime import date
from itertools import permutations
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallycart.model import registry, scoring, trees
from tallycart.plans.catalog import JOBS
from tallycart.runtime import literal_frame
from tallycart.sources.outputs import Outputs
from tallycart.sources.tables import read_table
from tests import shops
from tests.helpers import assert_matches_sql, run_reference_sql, collect_sorted, table

FEATURES = ("d", "c", "unused", "b", "a")
NODES = shops.random_model(
    seed=3, trees=6, depth=7, ranges=dict.fromkeys("abcd", (1, 4))
)


def customers(spark, rows):
    return literal_frame(
        spark,
        rows,
        "customer_id string, " + ", ".join(f"{name} double" for name in FEATURES),
    )


def expected_log_odds(known):
    """Return the model's expected log-odds given a subset of known feature values."""
    nodes = {(tree, node): rest for _, tree, node, *rest in NODES}

    def evaluate_node(tree, node):
        feature, threshold, yes, no, leaf_value, cover = nodes[tree, node]
        if feature == "leaf":
            return leaf_value
        if feature in known:
            return evaluate_node(
                tree,
                (
                    yes
                    if known[feature] is not None and known[feature] < threshold
                    else no
                ),
            )
        return (
            sum(
                evaluate_node(tree, child) * nodes[tree, child][-1]
                for child in (yes, no)
            )
            / cover
        )

    return sum(evaluate_node(tree, node) for tree, node in nodes if node == 0)


def test_shap_values_match_mean_marginal_contribution_over_permutations(spark):
    rng = random.Random(6)
    model = registry.model_from_nodes(table(spark, "model_nodes", NODES), FEATURES)
    rows = [
        (
            str(n),
            *rng.choices([None, -math.inf, 1.0, 2.0, 2.5, 3.0, 4.0, math.inf], k=5),
        )
        for n in range(12)
    ]
    actual = {
        row[:2]: row for row in scoring.explain(customers(spark, rows), model).collect()
    }
    assert model.base_value == pytest.approx(expected_log_odds({}))
    for customer, *values in rows:
        known, expected = dict(zip(FEATURES, values, strict=True)), dict.fromkeys(
            FEATURES, 0.0
        )
        for permutation in permutations(FEATURES):
            log_odds = [
                expected_log_odds({name: known[name] for name in permutation[:count]})
                for count in range(6)
            ]
            for index, name in enumerate(permutation):
                expected[name] += (
                    log_odds[index + 1] - log_odds[index]
                ) / math.factorial(5)
        assert {
            name: actual[customer, name].shap_value for name in FEATURES
        } == pytest.approx(expected, abs=1e-12)
        assert actual[customer, "unused"].shap_value == 0
        assert actual[customer, "a"].churn_probability == pytest.approx(
            1 / (1 + math.exp(-expected_log_odds(known)))
        )


def test_top_drivers_breaks_ties_by_feature_name(spark):
    stumps = [
        (f"{tree}-{node}", tree, node, *rest)
        for tree, feature in enumerate("dc")
        for node, rest in enumerate(
            [
                (feature, 1.0, 1, 2, 0.0, 2.0),
                ("leaf", 0.0, -1, -1, -0.5, 1.0),
                ("leaf", 0.0, -1, -1, 0.5, 1.0),
            ]
        )
    ]
    model = registry.model_from_nodes(table(spark, "model_nodes", stumps), FEATURES)
    assert collect_sorted(
        scoring.top_drivers(customers(spark, [("x", 1.0, 0.0, 0.0, 0.0, 0.0)]), model)
    ) == [
        ("x", 1, "c", -0.5, "decreases"),
        ("x", 2, "d", 0.5, "increases"),
        ("x", 3, "a", 0, "decreases"),
    ]


def test_model_save_load_round_trip(spark, tmp_path):
    nodes_df = table(spark, "model_nodes", NODES)
    registry.save_model(Outputs(spark, str(tmp_path)), nodes_df, FEATURES)
    assert registry.load_model(spark, str(tmp_path)) == registry.model_from_nodes(
        nodes_df, FEATURES
    )


def test_rejects_invalid_models(spark, monkeypatch):
    with pytest.raises(registry.ModelNotFoundError, match="no trees"):
        registry.model_from_nodes(table(spark, "model_nodes", []))
    with pytest.raises(ValueError, match="feature list lacks"):
        registry.model_from_nodes(table(spark, "model_nodes", NODES))
    monkeypatch.setattr(registry, "MOST_NODES", 10)
    with pytest.raises(ValueError, match="too many to broadcast"):
        registry.model_from_nodes(table(spark, "model_nodes", NODES), FEATURES)


def test_failed_save_preserves_previous_model(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    nodes_df = table(spark, "model_nodes", NODES)
    registry.save_model(outputs, nodes_df, FEATURES)
    with pytest.raises(Exception, match="disk full"):
        registry.save_model(
            outputs,
            nodes_df.withColumn("cover", F.raise_error("disk full")),
            FEATURES[::-1],
        )
    assert registry.load_model(spark, outputs.folder) == registry.model_from_nodes(
        nodes_df, FEATURES
    )
    registry.save_model(outputs, nodes_df.filter("tree < 2"), FEATURES)
    assert len(registry.load_model(spark, outputs.folder).trees) == 2


def test_large_model_reuses_leaf_tables_across_batches(spark):
    nodes = shops.random_model(
        seed=4, trees=60, depth=8, ranges=dict.fromkeys("abcd", (1, 4))
    )
    model = registry.model_from_nodes(table(spark, "model_nodes", nodes), FEATURES)
    with patch.object(
        trees, "_leaf_tables", wraps=trees._leaf_tables
    ) as leaf_tables_spy:
        assert (
            len(list(trees._compute_shap_values(model.trees, [np.ones((5, 3))] * 4)))
            == 4
        )
    assert leaf_tables_spy.call_count == sum(map(len, model.trees[1:])) > 2048


def test_scoring_reads_published_feature_table(spark, tiny_dir, empty_dir, tmp_path):
    JOBS["feature_table_export"](spark, tiny_dir, str(tmp_path))
    scored_df = JOBS["score_customers"](
        spark, empty_dir, tiny_dir, features_dir=str(tmp_path)
    )
    assert_matches_sql(scored_df, tiny_dir, "score_customers")
    with pytest.raises(FileNotFoundError, match="feature_table_export"):
        JOBS["score_customers"](
            spark, empty_dir, tiny_dir, date(2018, 1, 1), str(tmp_path)
        )


@pytest.mark.parametrize("data", ["tiny_dir", "awkward_dir", "empty_dir"])
def test_retention_uplift_counts_scored_customer_exposures_since_snapshot(
    spark, request, data
):
    input_dir = request.getfixturevalue(data)
    tiers = {
        customer: tier
        for customer, *_, tier in run_reference_sql(input_dir, "score_customers")[1]
    }
    expected = Counter(
        (row.experiment_id, tiers[row.customer_id], row.variant)
        for row in read_table(spark, input_dir, "ab_events")
        .dropna(subset=["experiment_id", "event_date"])
        .collect()
        if row.customer_id in tiers
        and row.variant in ("control", "treatment")
        and row.event_date >= date(2018, 7, 1)
    )
    actual = JOBS["retention_uplift"](spark, input_dir).collect()
    assert (
        Counter(
            {
                (*row[:2], arm): row[f"n_{arm}"]
                for row in actual
                for arm in ("control", "treatment")
            }
        )
        == expected
    )
