"""Catalog of the shop's queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from changeflow.plans.enrichment import queries as enrichment
from changeflow.plans.intake import queries as intake
from changeflow.plans.monitoring import queries as monitoring
from changeflow.plans.providers import queries as providers
from changeflow.plans.recharges import queries as recharges
from changeflow.plans.users import queries as users


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name and in module order."""
    return {
        name: function
        for module in (intake, enrichment, users, recharges, providers, monitoring)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
