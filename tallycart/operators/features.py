"""Customer profiles and the churn feature table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycart.functions.orders import delivery_days, is_delivered, is_late
from tallycart.operators import rfm
from tallycart.operators.joins import union_by_name
from tallycart.operators.orders import REVIEW_TOTALS, filter_purchases, review_totals
from tallycart.operators.quantiles import (
    compute_distributions,
    quantile_probabilities,
    quantile_bin,
)
from tallycart.operators.rfm import CHURN_DAYS, SNAPSHOT
from tallycart.runtime import materialize

log = logging.getLogger(__name__)

# Model features in input order, mapped to the display names used in reports.
DISPLAY_NAMES = {
    "frequency": "Order Frequency",
    "log_monetary": "Total Spend (log)",
    "log_recency": "Days Since Last Order (log)",
    "avg_order_value": "Avg Order Value",
    "customer_age_days": "Customer Age (days)",
    "avg_review_score": "Avg Review Score",
    "review_count": "Review Count",
    "late_delivery_rate": "Late Delivery Rate",
    "avg_delivery_days": "Avg Delivery Days",
    "rfm_score": "RFM Score",
    "r_score": "Recency Score",
    "f_score": "Frequency Score",
    "m_score": "Monetary Score",
    "state_encoded": "Customer State",
}
MODEL_FEATURES = tuple(DISPLAY_NAMES)
LABEL = "churned"

# Fill values for customers with no reviews or no dated deliveries.
PROFILE_DEFAULTS = {
    "avg_review_score": 3.0,
    "review_count": 0,
    "late_delivery_rate": 0.0,
    "avg_delivery_days": 10.0,
}
# States encoded as 1 to 5; all others are encoded as 0.
TOP_STATES = ("SP", "RJ", "MG", "RS", "PR")
# Frequency and spend are capped at this quantile before they are scored.
SCORE_CAP = Fraction(99, 100)
PLAUSIBLE_CHURN_RATES = (0.1, 0.9)

PROFILE_COLUMNS = (
    "customer_id",
    "frequency",
    "monetary",
    "recency_days",
    "avg_order_value",
    "customer_age_days",
    *PROFILE_DEFAULTS,
    "customer_state",
)

# Per-customer aggregates that can be accumulated across snapshots.
_ADDITIVE_AGGREGATES = {
    "frequency": "count(sold_on)",
    "spend": "sum(gross)",
    "deliveries": "count(delivery_days)",
    "late_deliveries": "count_if(late)",
    "delivery_days": "sum(delivery_days)",
    **{name: f"sum({name})" for name in REVIEW_TOTALS},
}


def _purchase_measures() -> list[Column]:
    is_sale = is_delivered() & F.isnotnull("item_count")
    sale_date = F.when(is_sale, F.col("order_date"))
    return [
        F.count(sale_date).alias("frequency"),
        F.sum(F.when(is_sale, F.col("gross"))).alias("spend"),
        F.min(sale_date).alias("first_order"),
        F.max(sale_date).alias("last_order"),
    ]


def _review_measures() -> list[Column]:
    return [
        F.expr("try_divide(sum(score_sum), sum(scored_reviews)) AS avg_review_score"),
        F.expr("coalesce(sum(review_count), 0) AS review_count"),
    ]


def _has_dated_delivery() -> Column:
    return is_delivered() & F.isnotnull("delivered_date")


def _delivery_measures() -> list[Column]:
    has_delivery = _has_dated_delivery()
    return [
        F.avg(F.when(has_delivery, is_late().cast("int"))).alias("late_delivery_rate"),
        F.avg(F.when(has_delivery, delivery_days())).alias("avg_delivery_days"),
    ]


def _filter_orders_before(orders: DataFrame, snapshot: date) -> DataFrame:
    return orders.filter(F.isnotnull("customer_id") & (F.col("order_date") < snapshot))


def review_stats(orders: DataFrame, snapshot: date = SNAPSHOT) -> DataFrame:
    """Compute mean score and review count per customer from orders with review totals placed before ``snapshot``."""
    return (
        _filter_orders_before(orders, snapshot)
        .groupBy("customer_id")
        .agg(*_review_measures())
    )


def delivery_stats(orders: DataFrame, snapshot: date = SNAPSHOT) -> DataFrame:
    """Compute late rate and mean delivery time per customer over dated deliveries ordered before ``snapshot``."""
    return (
        _filter_orders_before(orders, snapshot)
        .filter(_has_dated_delivery())
        .groupBy("customer_id")
        .agg(*_delivery_measures())
    )


def buyer_histories(orders: DataFrame, snapshot: date = SNAPSHOT) -> DataFrame:
    """Compute RFM, review and delivery measures per buyer from orders with item and review totals.

    Each group of measures uses a different subset of orders. Conditional aggregation computes all three
    with a single scan and a single shuffle by customer.
    """
    return (
        _filter_orders_before(orders, snapshot)
        .groupBy("customer_id")
        .agg(*_purchase_measures(), *_review_measures(), *_delivery_measures())
        .filter("frequency > 0")
        .withColumns(rfm.measure_columns(F.lit(snapshot)))
        .selectExpr("customer_id", *rfm.MEASURES, *PROFILE_DEFAULTS)
    )


def customer_profile(
    customers: DataFrame, histories: DataFrame, *carried: str
) -> DataFrame:
    """Inner join :func:`buyer_histories` to ``customers`` to add the state, and fill nulls with defaults."""
    return (
        histories.join(customers, "customer_id")
        .fillna(PROFILE_DEFAULTS)
        .selectExpr(*PROFILE_COLUMNS, *carried)
    )


def _filter_valid_spend(profile: DataFrame) -> DataFrame:
    """Keep customers with non-null, non-negative spend, since the model log-transforms it."""
    return profile.filter("monetary >= 0")


def label_by_recency(profile: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Label customers as churned if their last order was more than ``days`` before the snapshot.

    Recency is also a feature, so training on this label causes target leakage. To predict future churn, use
    :func:`forward_labelled_profile`.
    """
    return _filter_valid_spend(profile).withColumn(LABEL, rfm.churned(days))


def _aggregate_snapshot_deltas(
    orders: DataFrame, reviews: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Aggregate events by customer and ``step``, the index of the first snapshot that includes the event."""

    def snapshot_index(date_column: str) -> Column:
        return F.expr(
            " + ".join(
                f"int({date_column} >= DATE '{cutoff}')" for cutoff in snapshot_dates
            )
        )

    def with_snapshot_index(df: DataFrame, event_step: Column) -> DataFrame:
        return df.filter(event_step < len(snapshot_dates)).withColumn(
            "step", F.greatest(snapshot_index("order_date"), event_step)
        )

    prior_orders = _filter_orders_before(orders, snapshot_dates[-1])
    purchases = filter_purchases(orders).select(
        "customer_id",
        snapshot_index("order_date").alias("step"),
        "order_date",
        F.expr("if(item_count IS NULL, NULL, order_date) AS sold_on"),
        F.expr("if(item_count IS NULL, NULL, gross) AS gross"),
    )
    deliveries = with_snapshot_index(
        prior_orders.filter(_has_dated_delivery()), snapshot_index("delivered_date")
    ).select(
        "customer_id",
        "step",
        is_late().alias("late"),
        delivery_days().alias("delivery_days"),
    )
    totals = review_totals(reviews, snapshot_index("review_date").alias("review_step"))
    reviewed_orders = with_snapshot_index(
        prior_orders.join(totals, "order_id"), F.col("review_step")
    )
    return (
        union_by_name(
            [
                purchases,
                deliveries,
                reviewed_orders.select("customer_id", "step", *REVIEW_TOTALS),
            ]
        )
        .groupBy("customer_id", "step")
        .agg(
            F.expr("min(order_date) AS first_purchase"),
            F.expr("min(sold_on) AS first_order"),
            F.expr("max(sold_on) AS last_order"),
            *[
                F.expr(agg_sql).alias(name)
                for name, agg_sql in _ADDITIVE_AGGREGATES.items()
            ],
        )
    )


def forward_labelled_profile(
    customers: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    snapshot: date | Sequence[date] = SNAPSHOT,
    days: int = CHURN_DAYS,
) -> DataFrame:
    """Build point-in-time profiles as of ``snapshot``, labelled churned if no order followed within ``days``.

    ``orders`` must include item totals. ``reviews`` must be unaggregated so that later reviews can be excluded.

    Multiple snapshots need no extra shuffles and are returned together with a ``snapshot_date`` column:
    each customer's running totals are forward-filled across snapshots until their next event, after the window step.
    """
    snapshot_dates = [snapshot] if isinstance(snapshot, date) else sorted(set(snapshot))
    running_window = Window.partitionBy("customer_id").orderBy("step")
    running_totals = _aggregate_snapshot_deltas(orders, reviews, snapshot_dates).select(
        "customer_id",
        "step",
        F.lead("step", default=len(snapshot_dates))
        .over(running_window)
        .alias("next_step"),
        F.min("first_purchase")
        .over(running_window.rowsBetween(1, Window.unboundedFollowing))
        .alias("next_purchase"),
        F.min("first_order").over(running_window).alias("first_order"),
        F.max("last_order").over(running_window).alias("last_order"),
        *[
            F.sum(name).over(running_window).alias(name)
            for name in _ADDITIVE_AGGREGATES
        ],
    )
    derived_columns = {
        **rfm.measure_columns(F.col("snapshot_date")),
        "avg_review_score": F.expr("try_divide(score_sum, scored_reviews)"),
        "late_delivery_rate": F.expr("try_divide(late_deliveries, deliveries)"),
        "avg_delivery_days": F.expr("try_divide(delivery_days, deliveries)"),
        LABEL: F.expr(f"if(datediff(next_purchase, snapshot_date) < {days}, 0L, 1L)"),
    }
    exploded_dates = F.explode(
        F.slice(F.lit(snapshot_dates), F.expr("step + 1"), F.expr("next_step - step"))
    )
    histories = (
        running_totals.filter("frequency > 0")
        .withColumn("snapshot_date", exploded_dates)
        .withColumns(derived_columns)
    )
    labelled = _filter_valid_spend(
        customer_profile(customers, histories, LABEL, "snapshot_date")
    )
    return labelled.drop("snapshot_date") if isinstance(snapshot, date) else labelled


def encode_category(column: str, categories: Sequence[str]) -> Column:
    """Encode a string column as its 1-based index in ``categories``, or 0 for unknown values and nulls."""
    return F.coalesce(
        F.array_position(F.lit(list(categories)), F.col(column)), F.lit(0)
    )


def with_quantile_scores(df: DataFrame) -> DataFrame:
    """Score recency, frequency and spend from 1 to 5 by exact quintiles over all rows of ``df``.

    Ties get the same score. Capping affects only the bin edges: a capped value falls in the top bin
    either way, so the measure columns are left unchanged.
    """
    distributions = compute_distributions(
        df,
        ["recency_days", "frequency", "monetary"],
        [*quantile_probabilities(5), SCORE_CAP],
    )
    return rfm.with_scores(
        df,
        quantile_bin("recency_days", distributions["recency_days"]),
        quantile_bin("frequency", distributions["frequency"].capped_at(SCORE_CAP)),
        quantile_bin("monetary", distributions["monetary"].capped_at(SCORE_CAP)),
    )


def build_feature_table(labelled: DataFrame) -> DataFrame:
    """Add scores, encoded state and log features to labelled profiles. The result is validated and cheap to reuse."""
    derived_columns = {
        "state_encoded": encode_category("customer_state", TOP_STATES),
        "log_monetary": F.log1p("monetary"),
        "log_recency": F.log1p("recency_days"),
    }
    return validate_features(
        with_quantile_scores(materialize(labelled)).withColumns(derived_columns)
    )


def validate_features(features: DataFrame) -> DataFrame:
    """Return ``features``, raising on null features or invalid labels and warning on an implausible churn rate."""
    has_null = " OR ".join(f"{name} IS NULL" for name in (*MODEL_FEATURES, LABEL))
    checks = features.selectExpr(
        f"count_if({has_null} OR {LABEL} NOT IN (0, 1))", f"avg({LABEL})"
    )
    invalid_count, churn_rate = checks.first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} customers have a null model feature or a label other than 0 or 1."
        )
    min_rate, max_rate = PLAUSIBLE_CHURN_RATES
    if churn_rate is not None and not min_rate <= churn_rate <= max_rate:
        log.warning(
            "The churn rate of %.4f lies outside %s to %s: check the snapshot date.",
            churn_rate,
            min_rate,
            max_rate,
        )
    return features


def lookup_features(features: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Look up model features for each distinct ``customer_id`` in ``customer_ids``, adding a ``found`` flag."""
    distinct_ids = (
        customer_ids.select("customer_id").filter("customer_id IS NOT NULL").distinct()
    )
    joined = distinct_ids.join(
        features.withColumn("found", F.lit(True)), "customer_id", "left"
    )
    return joined.selectExpr(
        "customer_id", "found IS NOT NULL AS found", *MODEL_FEATURES
    )
