"""Default dates for the built-in queries, used unless the caller overrides them."""

from datetime import date

# Date of the full export, and the start of the reporting year that ends on that date.
RUN_DATE = date(2025, 9, 30)
YEAR_START = date(2024, 10, 1)

# Date of the previous run. Payments dated later were not visible to that run.
PREVIOUS_RUN_DATE = date(2025, 9, 23)

# Order update feed: the start date of its second batch and the date it is applied.
SECOND_DELIVERY_DATE = date(2025, 10, 4)
CORRECTION_DATE = date(2025, 10, 7)

# Date of the next full customer export.
SNAPSHOT_DATE = date(2025, 10, 31)

# Training cutoff for each model. The rest of the year is held out for evaluation.
PAYMENT_CUTOFF = date(2025, 7, 1)
CUSTOMER_CUTOFF = date(2025, 7, 2)
RECOMMENDATION_CUTOFF = date(2025, 8, 1)
DEMAND_CUTOFF = date(2025, 9, 3)
