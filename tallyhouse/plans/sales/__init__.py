"""Sales reporting: top-N rankings, subtotals, trends and approximate aggregates."""
