"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from viewlake.plans import (
    ingestion,
    layers,
    models,
    quality,
    reports,
    stages,
    streams,
    upkeep,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (ingestion, layers, stages, reports, quality, models, streams, upkeep)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
