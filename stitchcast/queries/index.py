"""Registry of named queries for the CLI."""

import inspect

from stitchcast.queries import (
    forecasts,
    planning,
    runs,
    sales,
    search,
    seasonality,
    series,
    sheets,
    streams,
    uploads,
    weekly,
)

_QUERY_MODULES = (
    uploads,
    sheets,
    sales,
    series,
    weekly,
    seasonality,
    forecasts,
    runs,
    planning,
    search,
    streams,
)

QUERIES = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
