"""Registry of predefined queries by name, with reference SQL that defines the expected result for most of them."""

import inspect
import re
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from riverledger.plans import (
    checks,
    drainage,
    flows,
    maps,
    status,
    streams,
    update,
    upkeep,
)


def _get_public_functions(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


# Queries require only the input table directory. The remaining commands require additional paths.
QUERIES = _get_public_functions(update, checks, status, maps, drainage, flows, streams)
COMMANDS = QUERIES | _get_public_functions(upkeep)

_SQL_FOLDER = resources.files(__package__) / "sql"


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL that `read_reference_sql` can load."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def read_reference_sql(name: str) -> str:
    """Read the DuckDB statement in `sql/<name>.sql`, which queries views named after the input tables.

    The SQL favors readability over scalability, and the tests compare query results against it. An `{other}`
    placeholder is expanded recursively into a subquery containing the statement of that name.
    """
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{read_reference_sql(match[1])})", sql
    )
