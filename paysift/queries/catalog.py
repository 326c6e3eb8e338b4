"""Catalog of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from paysift.queries import (
    bundles,
    evaluation,
    exploration,
    loading,
    preparation,
    serving,
    streams,
    training,
)

QUERY_MODULES = (
    loading,
    exploration,
    preparation,
    training,
    evaluation,
    bundles,
    serving,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
