"""Registry of the library's named queries."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

TOPICS = (
    "reports",
    "plans",
    "sources",
    "quality",
    "cohorts",
    "diagnoses",
    "utilization",
    "ledger",
    "maintenance",
    "streaming",
    "estimates",
    "learning",
)


def get_topic_queries(topic: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of a topic's ``queries`` module. Each takes a SparkSession and a data directory."""
    module = importlib.import_module(f"claimtally.{topic}.queries")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries from all topics, keyed by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
