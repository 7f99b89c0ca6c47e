"""Registry of built-in queries by name. Each takes a SparkSession and the input data directory."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from dropgate.models import queries as models
from dropgate.operators import queries as operators
from dropgate.plans import queries as plans
from dropgate.reports import queries as reports
from dropgate.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, streaming, operators, reports, models)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
