"""Registry of predefined queries and the reference DuckDB SQL for their expected results."""

import inspect
from collections.abc import Callable, Iterable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from casemirror.analytics import queries as analytics
from casemirror.catalog import queries as catalog
from casemirror.extracts import queries as extracts
from casemirror.models import queries as models
from casemirror.monitoring import queries as monitoring
from casemirror.plans import queries as plans
from casemirror.quality import queries as quality
from casemirror.replication import queries as replication
from casemirror.streaming import queries as streaming
from casemirror.surveillance import queries as surveillance

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    extracts,
    surveillance,
    replication,
    plans,
    catalog,
    quality,
    monitoring,
    analytics,
    streaming,
    models,
)


def find_queries(modules: Iterable[ModuleType] = MODULES) -> dict[str, Query]:
    """Return the query modules' public functions by name. Each takes a SparkSession and a source data directory."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def read_expected_sql(query: Query) -> str | None:
    """Read a query's reference SQL file, or return None if it has no exact SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None
