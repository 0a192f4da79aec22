"""Run user-supplied SQL against source tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from casemirror.functions.columns import quoted
from casemirror.sources.tables import Tables


def run_query(
    spark: SparkSession, query: str, tables: Tables, parameters: Mapping | Sequence = ()
) -> DataFrame:
    """Run a Spark SQL query that can reference `tables` by name.

    `parameters` are bound to `:name` or `?` markers as values and are never parsed as SQL. The tables are
    exposed as CTEs, so their names neither conflict with session views nor outlive the call.
    """
    dfs = {f"table{index}": df for index, df in enumerate(tables.values())}
    ctes = ", ".join(
        f"{_escape_braces(quoted(name))} AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(tables, dfs, strict=True)
    )
    bind_values = (
        dict(parameters) if isinstance(parameters, Mapping) else list(parameters)
    )
    return spark.sql(
        f"WITH {ctes} (\n{_escape_braces(query.rstrip().rstrip(';'))}\n)",
        args=bind_values,
        **dfs,
    )


def _escape_braces(text: str) -> str:
    """Escape braces for the formatter that `spark.sql` uses to substitute DataFrames."""
    return text.replace("{", "{{").replace("}", "}}")
