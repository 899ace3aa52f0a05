"""Retail order analytics on Spark: builds curated tables, reports and alerts from raw exports."""

__version__ = "0.1.0"
