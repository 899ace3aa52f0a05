"""Registry of built-in queries by name. Every public function in a ``queries`` module is registered."""

import inspect
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import RUN_DATE
from tallyhouse.plans.corrections import queries as corrections
from tallyhouse.plans.customers import queries as customers
from tallyhouse.plans.daily import queries as daily
from tallyhouse.plans.deliveries import queries as deliveries
from tallyhouse.plans.history import queries as history
from tallyhouse.plans.payments import queries as payments
from tallyhouse.plans.predictions import queries as predictions
from tallyhouse.plans.products import queries as products
from tallyhouse.plans.quality import queries as quality
from tallyhouse.plans.sales import queries as sales
from tallyhouse.sources.exports import Source
from tallyhouse.streaming import queries as streaming

Query = Callable[[SparkSession, Source], DataFrame]

_MODULES = (
    daily,
    deliveries,
    quality,
    history,
    corrections,
    payments,
    sales,
    customers,
    products,
    predictions,
    streaming,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def shift_default_dates(query: Query, as_of_date: date) -> dict[str, date]:
    """Return the query's default dates, shifted by a common offset so that it runs as of ``as_of_date``."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(query).parameters.items()
    }
    default_dates = {
        name: default for name, default in defaults.items() if isinstance(default, date)
    }
    return {
        name: as_of_date - (max(RUN_DATE, *default_dates.values()) - day)
        for name, day in default_dates.items()
    }
