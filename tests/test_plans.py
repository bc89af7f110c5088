"""Test physical plans for predicate pushdown, column pruning, and scan and shuffle counts."""

import re
from collections import Counter

import pytest

from tallycart.operators import ordering
from tallycart.plans.catalog import JOBS
from tallycart.sources.tables import Tables


def get_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def get_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("monthly_revenue", "EqualTo(status,delivered)", "customer_id"),
        ("customer_profile", "LessThan(order_date,2018-07-01)", "seller_id"),
        ("churn_rate", "LessThan(order_date,2018-07-01)", "score"),
        ("ab_test", "EqualTo(experiment_id,free_shipping_banner)", "customer_id"),
        (
            "high_risk_customers",
            "GreaterThanOrEqual(churn_probability,0.65)",
            "order_id",
        ),
        ("power_requests", "EqualTo(endpoint,power-analysis)", "customer_id"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, tiny_dir, capsys, name, pushed, unread
):
    plan = get_plan(JOBS[name](spark, tiny_dir), capsys)
    assert any(pushed in line for line in re.findall(r"PushedFilters: .*", plan))
    assert not any(unread in line for line in re.findall(r"ReadSchema: .*", plan))


@pytest.mark.usefixtures("cluster_plans")
@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("ab_tests", 1, 1),
        ("rfm_metrics", 2, 3),
        ("customer_profile", 4, 5),
        ("seller_scorecard", 4, 5),
    ],
)
def test_each_table_is_scanned_once_and_partitioning_is_reused(
    spark, tiny_dir, capsys, name, scans, shuffles
):
    operators = get_plan_operators(get_plan(JOBS[name](spark, tiny_dir), capsys))
    assert (operators.count("Scan"), operators.count("Exchange")) == (scans, shuffles)
    assert not {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BroadcastExchange",
        "BatchEvalPython",
    } & set(operators)


@pytest.mark.usefixtures("cluster_plans")
def test_exact_auc_shuffles_scores_only_to_deduplicate_and_sort(
    spark, tiny_dir, capsys
):
    shuffle_inputs = re.findall(
        r"\(\d+\) Exchange\n(Input .*)",
        get_plan(JOBS["roc_auc"](spark, tiny_dir), capsys),
    )
    assert ["churn_probability" in columns for columns in shuffle_inputs] == [
        True,
        True,
        False,
        False,
    ]


def test_top_categories_are_ranked_without_shuffle_or_join(spark, tiny_dir, capsys):
    operators = get_plan_operators(
        get_plan(JOBS["category_revenue"](spark, tiny_dir), capsys)
    )
    assert "TakeOrderedAndProject" in operators
    assert not {"Exchange", "BroadcastExchange"} & set(operators)


def test_row_number_plan_has_no_window_or_exchange(spark, capsys):
    operators = get_plan_operators(
        get_plan(ordering.with_row_number(spark.range(100), ["id"], "n"), capsys)
    )
    assert not {"Window", "Exchange"} & set(operators)


def test_dashboard_reads_orders_once_and_samples_items_once(
    spark, tiny_dir, monkeypatch
):
    calls = Counter()
    read = Tables.read
    sample = type(spark.range(0)).sample
    monkeypatch.setattr(
        Tables, "read", lambda tables, name: calls.update([name]) or read(tables, name)
    )
    monkeypatch.setattr(
        type(spark.range(0)),
        "sample",
        lambda *a, **k: calls.update(["probe"]) or sample(*a, **k),
    )
    JOBS["dashboard_refresh"](spark, tiny_dir)
    assert (calls["shop_orders"], calls["probe"]) == (1, 1)
