"""Data quality: raw table validation, rejected rows and reconciliation."""
