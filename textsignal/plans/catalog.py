"""Catalog of the named queries available from the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from textsignal.plans import (
    cleaning,
    cluster_analysis,
    clustering,
    features,
    intake,
    rule_previews,
    run_metrics,
    scoring,
    sentiment,
    training,
    vocabulary,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    intake,
    cleaning,
    rule_previews,
    vocabulary,
    features,
    clustering,
    cluster_analysis,
    training,
    scoring,
    sentiment,
    run_metrics,
)


def discover_queries() -> dict[str, Query]:
    """Return every public function with signature ``(spark, data_dir)`` in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
