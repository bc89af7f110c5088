"""Marketplace analytics on Spark: store loading, reports, experiments and churn modelling."""

__version__ = "0.1.0"
