"""Business definitions of delivered orders, late orders and gross value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_delivered() -> Column:
    """Return whether an order's status is exactly ``delivered`` (case- and whitespace-sensitive)."""
    return F.expr("status = 'delivered'")


def is_late() -> Column:
    """Return whether an order arrived strictly after its estimated delivery date; false if either date is null."""
    return F.expr("coalesce(delivered_date > estimated_delivery, false)")


def delivery_days() -> Column:
    """Return the number of days from order date to delivery date."""
    return F.expr("bigint(datediff(delivered_date, order_date))")


def gross() -> Column:
    """Return an item's price plus freight; null if either amount is null."""
    return F.expr("price + freight_value")
