"""Convert churn probabilities to risk tiers and predictions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk tiers in display order, and the minimum probabilities for MEDIUM and HIGH.
RISK_TIERS = ("LOW", "MEDIUM", "HIGH")
MEDIUM_RISK = 0.35
HIGH_RISK = 0.65

DECISION_THRESHOLD = 0.5


def risk_tier(
    probability: str = "churn_probability",
    medium: float = MEDIUM_RISK,
    high: float = HIGH_RISK,
) -> Column:
    """Map an unrounded probability to its risk tier. A value equal to a threshold gets the higher tier."""
    value = F.col(probability)
    return (
        F.when(value >= high, "HIGH")
        .when(value >= medium, "MEDIUM")
        .when(value < medium, "LOW")
    )


def predicts_churn(probability: str = "churn_probability") -> Column:
    """Return whether the probability is strictly above the decision threshold."""
    return F.col(probability) > DECISION_THRESHOLD


def format_percent(probability: str = "churn_probability") -> Column:
    """Format a probability as a string such as ``97.30%``, using decimal half-up rounding."""
    percent = F.col(probability).cast("decimal(5,4)") * 100
    return F.concat(percent.cast("decimal(5,2)").cast("string"), F.lit("%"))
