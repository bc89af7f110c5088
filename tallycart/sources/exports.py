"""Exports for consumers outside Spark: reports as JSON Lines and predictions as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.sources.outputs import Outputs
from tallycart.sources.schemas import DOUBLE, INT, LONG, TEXT, columns

REPORT_SCHEMAS = {
    "monthly_revenue": columns(month=TEXT, revenue=DOUBLE, orders=LONG),
    "revenue_by_state": columns(state=TEXT, revenue=DOUBLE, orders=LONG),
    "cohort_activity": columns(
        cohort_month=TEXT, order_month=TEXT, period=LONG, retention_pct=DOUBLE
    ),
}
PREDICTION_SCHEMA = columns(
    run_id=TEXT,
    customer_id=TEXT,
    churn_probability=DOUBLE,
    predicted=INT,
    actual=INT,
    risk_tier=TEXT,
)

_PREDICTIONS = "predictions"


def to_records(df: DataFrame) -> DataFrame:
    """Serialize each row to JSON in a ``record`` column, keeping null fields."""
    return df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record")
    )


def write_report(outputs: Outputs, report: str, df: DataFrame) -> None:
    """Write a report as JSON Lines, replacing any previous export."""
    outputs.write(report, to_records(df.to(REPORT_SCHEMAS[report])), "text")


def read_report(outputs: Outputs, report: str) -> DataFrame | None:
    """Read a report as the raw ``record`` plus its parsed columns, or return ``None`` if there is no export."""
    records_df = outputs.find(report, "record string", "text")
    if records_df is None:
        return None
    parsed = F.from_json("record", REPORT_SCHEMAS[report], {"mode": "FAILFAST"})
    return records_df.withColumn("parsed", parsed).select("record", "parsed.*")


def write_predictions(outputs: Outputs, predictions_df: DataFrame) -> None:
    """Write predictions as CSV, replacing any previous export."""
    outputs.write(_PREDICTIONS, predictions_df.to(PREDICTION_SCHEMA), "csv")


def read_predictions(outputs: Outputs) -> DataFrame | None:
    """Read the exported predictions, or return ``None`` if there is no export."""
    return outputs.find(_PREDICTIONS, PREDICTION_SCHEMA, "csv")
