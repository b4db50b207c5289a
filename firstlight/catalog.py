"""Discover the library's queries and stored tables by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from firstlight import maintenance, models, plans, streaming
from firstlight.sources.store import Table

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Find all public functions that take ``(spark, data_dir)`` and return a DataFrame."""
    return {
        member.__name__: member
        for member in _iter_module_members()
        if _is_query(member)
    }


def discover_tables() -> dict[str, Table]:
    """Find all tables that jobs persist in a store."""
    tables = (member for member in _iter_module_members() if isinstance(member, Table))
    return {table.name: table for table in tables if table.name}


def _iter_module_members() -> Iterator[object]:
    for package in (streaming, maintenance, plans, models):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(module.name))
            yield from (
                value for name, value in members.items() if not name.startswith("_")
            )


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    has_query_params = list(signature.parameters) == ["spark", "data_dir"]
    return has_query_params and signature.return_annotation is DataFrame
