"""Predefined queries. Each takes a SparkSession and the directory containing the input tables."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

TOPICS = (
    "linkage",
    "tiers",
    "cleaning",
    "files",
    "profiles",
    "reports",
    "geography",
    "upkeep",
    "streams",
    "learned",
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in topic order."""
    modules = (importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
