"""Customer history: the SCD Type 2 dimension and point-in-time queries."""
