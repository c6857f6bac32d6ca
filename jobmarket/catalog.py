"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from jobmarket.curation import queries as curation
from jobmarket.ingest import queries as ingest
from jobmarket.models import queries as models
from jobmarket.plans import queries as plans
from jobmarket.quality import queries as quality
from jobmarket.reports import queries as reports

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (ingest, curation, reports, quality, models, plans)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the module's public functions with the signature ``(spark, data_dir)``."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in get_module_queries(module).items()
    }
