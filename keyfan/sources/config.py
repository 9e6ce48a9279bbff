"""Build sources from JSON settings, for jobs whose database is configured at launch."""

from __future__ import annotations

import os
import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from keyfan.sources.base import Source
from keyfan.sources.cursors import ConnectionSettings
from keyfan.sources.dbapi import DbApiSource
from keyfan.sources.jdbc import JdbcSource

_VARIABLE_PATTERN = re.compile(r"\$\{(\w+)\}")
_CONNECTION_FIELDS = ("module", "arguments", "session_sql")


def source_from(spark: SparkSession, settings: Mapping[str, Any]) -> Source:
    """Create a :class:`JdbcSource` if the settings contain a ``url``, otherwise a :class:`DbApiSource`.

    ``${NAME}`` expands to an environment variable, which keeps passwords out of the config file.
    """
    if "url" in settings:
        return JdbcSource(spark, **_expand_variables(settings))
    options = {
        name: value
        for name, value in settings.items()
        if name not in _CONNECTION_FIELDS
    }
    return DbApiSource(
        spark, parse_connection_settings(settings), **_expand_variables(options)
    )


def parse_connection_settings(settings: Mapping[str, Any]) -> ConnectionSettings:
    """Build a connection factory from the settings of a DB-API source."""
    if "module" not in settings:
        raise ValueError("a connection factory needs the name of a DB-API module")
    fields = {
        name: value for name, value in settings.items() if name in _CONNECTION_FIELDS
    }
    return ConnectionSettings(**_expand_variables(fields))


def _expand_variables(value: Any) -> Any:
    if isinstance(value, str):
        return _VARIABLE_PATTERN.sub(lambda match: os.environ[match.group(1)], value)
    if isinstance(value, Mapping):
        return {name: _expand_variables(item) for name, item in value.items()}
    if isinstance(value, list):
        return [_expand_variables(item) for item in value]
    return value
