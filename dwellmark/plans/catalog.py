"""Registry of all ready-to-run queries, keyed by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from dwellmark.plans import (
    audience,
    cleaning,
    content,
    estimates,
    loading,
    marts,
    predictions,
    reports,
    streams,
    traffic,
)

_QUERY_MODULES = (
    cleaning,
    loading,
    marts,
    traffic,
    audience,
    content,
    reports,
    streams,
    estimates,
    predictions,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in vars(module).items()
    if isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
