"""Catalog of built-in queries: the public functions of each package's ``queries`` module."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "jobs",
    "reports",
    "market",
    "guidance",
    "quality",
    "research",
    "streaming",
)


def get_all_queries() -> dict[str, Query]:
    """Return all queries keyed by name. Each takes a SparkSession and a directory of tables."""
    queries = {}
    for package in _PACKAGES:
        module = import_module(f"tickwake.{package}.queries")
        for name, member in vars(module).items():
            if (
                isfunction(member)
                and member.__module__ == module.__name__
                and name[0] != "_"
            ):
                queries[name] = member
    return queries
