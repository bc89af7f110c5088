"""Test that estimates stay within their error bounds and that random samples are exactly sized and unbiased."""

import random
from collections import Counter, defaultdict

import pytest

from tallycart.operators import monitoring, planning
from tallycart.plans.catalog import JOBS
from tallycart.runtime import literal_frame
from tests.helpers import run_reference_sql, pairwise_auc, collect_sorted


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def exact_metrics(folder):
    dtypes, rows = run_reference_sql(folder, "rfm_metrics")
    return [dict(zip(dict(dtypes), row, strict=True)) for row in rows]


def test_approx_active_customers_within_error_bound(spark, folder):
    dtypes, exact_rows = run_reference_sql(folder, "exact_active_customers")
    estimates_df = JOBS["approx_active_customers"](spark, folder)
    assert estimates_df.dtypes == dtypes
    for estimate, expected in zip(
        collect_sorted(estimates_df), sorted(exact_rows), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.03)


def test_approx_quantiles_within_error_bound(spark, folder):
    metrics = exact_metrics(folder)
    estimates = JOBS["approx_feature_quantiles"](spark, folder).collect()
    assert (
        len({(row.measure, row.percent) for row in estimates})
        == len(estimates)
        == 5 * 8
    )
    for measure, percent, n, estimate in estimates:
        values = [row[measure] for row in metrics if row[measure] is not None]
        assert n == len(values)
        assert (estimate is None) == (n == 0)
        assert (
            sum(value < estimate for value in values) <= (percent / 100 + 0.001) * n + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percent / 100 - 0.001) * n - 1
        )


def test_approx_rfm_scores_within_quintile_error_bound(spark, folder):
    scored_rows = JOBS["approx_rfm_scores"](spark, folder).collect()
    passthrough_cols = ("customer_id", "recency_days", "frequency", "monetary")
    expected = [
        tuple(row[name] for name in passthrough_cols)
        for row in exact_metrics(folder)
        if row["monetary"] is not None
    ]
    assert sorted(row[:4] for row in scored_rows) == sorted(expected)
    assert all(
        row.rfm_score == row.r_score + row.f_score + row.m_score for row in scored_rows
    )
    n = len(scored_rows)
    for binned in (
        sorted((row.recency_days, 6 - row.r_score) for row in scored_rows),
        sorted((row.frequency, row.f_score) for row in scored_rows),
        sorted((row.monetary, row.m_score) for row in scored_rows),
    ):
        assert len(set(binned)) == len(dict(binned))
        for edge in (1, 2, 3, 4) if n else ():
            lower, upper = (
                binned[int((edge / 5 - 0.002) * n) - 1][0],
                binned[int((edge / 5 + 0.002) * n)][0],
            )
            assert all(quintile <= edge for value, quintile in binned if value <= lower)
            assert all(quintile > edge for value, quintile in binned if value > upper)


@pytest.mark.usefixtures("cluster_plans")
def test_exact_auc_gives_half_credit_to_ties_across_partitions(spark):
    rng = random.Random(5)
    rows = [
        (
            rng.choice("aab"),
            rng.choice([0.5, 0.5, 0.0, -0.0, rng.random()]),
            rng.randint(0, 1),
        )
        for _ in range(900)
    ]
    scored_df = literal_frame(
        spark, rows, "run_id string, churn_probability double, actual int"
    ).repartition(6)
    for run_id, result in zip(
        "ab", collect_sorted(monitoring.roc_auc(scored_df)), strict=True
    ):
        pairs = [row[1:] for row in rows if row[0] == run_id]
        class_counts = Counter(actual for _, actual in pairs)
        assert result == (
            run_id,
            class_counts[1],
            class_counts[0],
            pytest.approx(pairwise_auc(pairs), rel=1e-12),
        )


def test_approx_auc_within_error_bound(spark, folder):
    dtypes, exact_rows = run_reference_sql(folder, "roc_auc")
    estimates_df = JOBS["approx_roc_auc"](spark, folder)
    assert estimates_df.dtypes == dtypes
    for estimate, expected in zip(
        sorted(estimates_df.collect()), sorted(exact_rows), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate.auc == (
            None if expected[3] is None else pytest.approx(expected[3], rel=0.005)
        )


def test_approx_auc_within_error_bound_when_scores_fall_in_one_bin(spark):
    rng = random.Random(4)
    rows = [
        ("crowded", 0.7 + 1e-9 * (n % 2 + 2 * rng.random()), n % 2) for n in range(400)
    ]
    rows += [("spread", (n % 2 + 2 * rng.random()) / 3, n % 2) for n in range(400)]
    scored_df = literal_frame(
        spark, rows, "run_id string, churn_probability double, actual int"
    )
    estimates_df = monitoring.approx_roc_auc(scored_df)
    assert estimates_df.count() == 2
    for run_id, _, _, auc in estimates_df.collect():
        negatives, positives = (
            [
                p
                for row_run_id, p, actual in rows
                if (row_run_id, actual) == (run_id, label)
            ]
            for label in (0, 1)
        )
        assert auc == pytest.approx(
            sum(p > q for p in positives for q in negatives) / 200**2, rel=0.005
        )
        assert (
            monitoring.approx_roc_auc(scored_df.filter(f"run_id = '{run_id}'"), by=())
            .first()
            .auc
            == auc
        )


def make_customer_ids_df(spark, count):
    return spark.range(count).selectExpr("format_string('c%06d', id) AS customer_id")


@pytest.mark.parametrize(
    ("customers", "control", "treatment"),
    [(0, 0, 0), (7, 7, 0), (15, 10, 5), (500, 10, 10)],
)
def test_arms_have_exact_sizes_and_control_fills_first(
    spark, customers, control, treatment
):
    assignments = sorted(
        planning.assign_variants(
            make_customer_ids_df(spark, customers), ["e"], users_per_arm=10
        ).collect()
    )
    assert [row.draw_number for row in assignments] == list(
        range(1, control + treatment + 1)
    )
    assert [row.variant for row in assignments] == ["control"] * control + [
        "treatment"
    ] * treatment
    assert len({row.customer_id for row in assignments}) == len(assignments)


def test_assignments_are_uniform_independent_and_deterministic(spark):
    customers = make_customer_ids_df(spark, 40_000)
    customers_by_experiment = defaultdict(set)
    assignments = collect_sorted(planning.assign_variants(customers))
    for experiment, _, _, customer_id in assignments:
        customers_by_experiment[experiment].add(customer_id)
    first, second, third = customers_by_experiment.values()
    assert all(
        320 < len(overlap) < 480
        for overlap in (first & second, first & third, second & third)
    )
    assert all(
        880 < count < 1120
        for count in Counter(customer_id[:3] for customer_id in first).values()
    )
    assert (
        collect_sorted(planning.assign_variants(customers.repartition(5)))
        == assignments
    )
    assert collect_sorted(planning.assign_variants(customers, seed=1)) != assignments
