"""Discovery of built-in queries and registration of warehouse tables as temporary views."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from starwright import plans, streaming
from starwright.storage.keyed import KeyedTable
from starwright.storage.warehouse import Snapshot

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public `(spark, data_dir) -> DataFrame` functions in `plans` and `streaming`, keyed by name."""
    return {
        name: value
        for module in _iter_query_modules()
        for name, value in vars(module).items()
        if _is_query(value, module)
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL stored next to the query's module, or None if there is none."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None


def create_views(snapshot: Snapshot) -> None:
    """Register each published table that has data as a Spark SQL temporary view named `<layer>_<table>`."""
    keyed_tables = {
        value
        for module in _iter_query_modules()
        for value in vars(module).values()
        if isinstance(value, KeyedTable)
    }
    views = {
        table.base.path: table.read(snapshot)
        for table in keyed_tables
        if snapshot.has(table.base)
    }
    keyed_paths = {*views, *(table.changes.path for table in keyed_tables)}
    for path, folders in snapshot.tables.items():
        if folders and path not in keyed_paths and not path.startswith("exports/"):
            views[path] = snapshot.spark.read.option(
                "recursiveFileLookup", True
            ).parquet(*folders)
    for path, df in views.items():
        df.createOrReplaceTempView(path.replace("/", "_"))


def _iter_query_modules() -> Iterator[ModuleType]:
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)


def _is_query(value: object, module: ModuleType) -> bool:
    if (
        not inspect.isfunction(value)
        or value.__module__ != module.__name__
        or value.__name__.startswith("_")
    ):
        return False
    signature = inspect.signature(value)
    required_params = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )
