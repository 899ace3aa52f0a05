"""Incremental updates to stored tables between full runs, for order corrections and late-arriving payments."""
