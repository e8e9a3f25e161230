"""Database connections and table names, read from a JSON file.

``${NAME}`` in a URL or property is expanded from the environment, which keeps credentials out of
the file. Tables omitted from the file keep their default names::

    {"source": {"url": "${SOURCE_URL}",
                "properties": {"user": "loader", "password": "${SOURCE_PASSWORD}"},
                "tables": {"channels": {"i": {"name": "amps", "columns": {"qty": "reading"}}}}},
     "target": {"url": "${TARGET_URL}", "text_type": "NVARCHAR",
                "tables": {"intervals": {"name": "report.energy_{month}"}}}}
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

from meterflow.sinks.database_target import TargetTables
from meterflow.sources.database import Database, DbTable, SourceTables


@dataclass(frozen=True)
class DatabaseConfig:
    """Source and target connections and tables for the database jobs."""

    source: Database
    source_tables: SourceTables
    target: Database
    target_tables: TargetTables


def read_config(spark: SparkSession, path: str) -> DatabaseConfig:
    """Read a config file in the format above. Unknown keys and unset variables raise an error."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    source_overrides = config["source"].pop("tables", {})
    target_overrides = config["target"].pop("tables", {})
    channels = {
        **SourceTables().channels,
        **_parse_tables(source_overrides.pop("channels", {})),
    }
    return DatabaseConfig(
        _build_database(spark, **config["source"]),
        SourceTables(channels, **_parse_tables(source_overrides)),
        _build_database(spark, **config["target"]),
        TargetTables(**_parse_tables(target_overrides)),
    )


def _parse_tables(entries: dict[str, dict]) -> dict[str, DbTable]:
    return {role: DbTable(**entry) for role, entry in entries.items()}


def _build_database(
    spark: SparkSession, url: str, properties: dict | None = None, **options
) -> Database:
    expanded_properties = {
        key: _expand_env_vars(str(value)) for key, value in (properties or {}).items()
    }
    return Database(spark, _expand_env_vars(url), expanded_properties, **options)


def _expand_env_vars(text: str) -> str:
    return re.sub(r"\$\{(\w+)\}", lambda match: os.environ[match[1]], text)
