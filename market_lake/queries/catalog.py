"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from market_lake.queries import (
    audits,
    companies,
    ingest,
    markets,
    models,
    steps,
    streams,
    tables,
    updates,
)

_QUERY_MODULES = (
    ingest,
    tables,
    updates,
    streams,
    audits,
    companies,
    markets,
    models,
    steps,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
