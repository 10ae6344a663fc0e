"""Lookup of built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from loanloom.plans import (
    evaluation,
    features,
    ingestion,
    monitoring,
    preparation,
    profiling,
    sampling,
    scoring,
    streams,
    training,
)

AREAS = (
    ingestion,
    preparation,
    features,
    sampling,
    training,
    scoring,
    evaluation,
    profiling,
    monitoring,
    streams,
)


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in AREAS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
