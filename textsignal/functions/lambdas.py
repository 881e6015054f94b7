"""Helper for reusing a computed value inside the lambdas of higher-order array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if array lambdas reference it repeatedly."""
    return transform(array(value), lambda x: func(x))[0]
