"""Ready-to-run plans: each takes a SparkSession and a directory of tables, and returns a DataFrame.

A plan only wires tables to a job or report. Plans that write output use ``out_dir`` if given, or
else a scratch directory that lasts for the lifetime of the application. Most plans have an
equivalent DuckDB query, named ``<PLAN>_SQL``, which the tests use as the reference result.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

TOPICS = (
    "sync",
    "sync_steps",
    "streams",
    "maintenance",
    "accounts",
    "readings",
    "wide_rows",
    "columns",
    "quality",
    "consumption",
    "billing",
    "power_quality",
    "sketches",
    "models",
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans keyed by name, in the order of ``TOPICS``."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
