"""Business rules shared across jobs. These predicates never evaluate to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment statuses for which no funds were transferred. They are matched exactly.
FAILED_STATUSES = ("failed", "cancelled")

# A payment is late when it comes more than this many days after its order.
PAYMENT_TERM_DAYS = 2

# A customer stays active for this many days after an order.
ACTIVE_DAYS = 90


def is_positive(amount: str) -> Column:
    return F.col(amount).isNotNull() & (F.col(amount) > 0)


def is_finite(amount: str) -> Column:
    """Check that an amount is non-null and finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.col(amount).isNotNull() & (F.abs(amount) < float("inf"))


def is_failed_status(status: str) -> Column:
    return F.col(status).isNotNull() & F.col(status).isin(*FAILED_STATUSES)


def is_accepted_status(status: str) -> Column:
    """Check that a status is non-null and not in ``FAILED_STATUSES``."""
    return F.col(status).isNotNull() & ~F.col(status).isin(*FAILED_STATUSES)


def all_not_null(*col_names: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    condition = F.lit(True)
    for col_name in col_names:
        condition &= F.col(col_name).isNotNull()
    return condition
