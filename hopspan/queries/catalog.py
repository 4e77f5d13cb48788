"""Look up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hopspan.queries import (
    distances,
    edge_lists,
    estimates,
    histograms,
    models,
    searches,
    streams,
    structure,
)

_QUERY_MODULES = (
    histograms,
    searches,
    edge_lists,
    distances,
    structure,
    estimates,
    models,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
