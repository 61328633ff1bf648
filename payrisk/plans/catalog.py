"""Look up predefined queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "ingest",
    "quality",
    "features",
    "detection",
    "scoring",
    "audit",
    "reports",
    "streams",
    "backtests",
    "models",
)

# CTEs shared by the SQL statements, in dependency order: each may reference earlier ones.
_SHARED_CTES = (
    "parsed_messages",
    "usable_messages",
    "priced_payments",
    "payment_history",
    "fired_rules",
    "labelled_audit",
)


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    queries = {}
    for package in QUERY_PACKAGES:
        module = import_module(f"payrisk.plans.{package}.queries")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                queries[name] = member
    return queries


def get_sql_statement(query: Query) -> str | None:
    """Return a query's reference SQL, if any. The SQL expects views named after the tables."""
    sql_file = (
        resources.files(inspect.getmodule(query).__package__) / f"{query.__name__}.sql"
    )
    if not sql_file.is_file():
        return None
    statement = sql_file.read_text(encoding="utf-8")
    # Wrap in reverse order so that transitive CTE dependencies are included.
    for name in reversed(_SHARED_CTES):
        if re.search(rf"\b{name}\b", statement):
            cte_file = resources.files(__package__) / f"shared/{name}.sql"
            definition = cte_file.read_text(encoding="utf-8")
            statement = (
                f"WITH {name} AS (\n{definition})\nSELECT * FROM (\n{statement})\n"
            )
    return statement
