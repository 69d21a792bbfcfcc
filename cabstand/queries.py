"""Registry of built-in queries. Each takes a session and a data directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# Packages whose ``queries`` module defines built-in queries.
TOPICS = (
    "plans",
    "quality",
    "runlog",
    "billing",
    "demand",
    "fleet",
    "features",
    "models",
    "streaming",
    "steps",
)


def get_topic_queries(topic: str) -> dict[str, Query]:
    """Return the public functions defined in a package's ``queries`` module, keyed by name."""
    module = import_module(f"cabstand.{topic}.queries")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
