"""Daily pipeline: raw CSV to processed tables, then curated tables, then payment alerts."""
