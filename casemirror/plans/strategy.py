"""Select the replication strategy for each target table."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, struct, when, zeroifnull

from casemirror.catalog.columns import filter_catalog, schema_differences
from casemirror.defaults import LOOKBACK_HOURS
from casemirror.functions.times import wall_clock
from casemirror.operators.joins import flag_matches
from casemirror.plans.watermarks import with_last_copy

FULL = "full"
CHANGED = "changed"
KEYED = "keyed"
SKIP = "skip"


@dataclass(frozen=True)
class Thresholds:
    """Thresholds that control a replication run."""

    small_table_age: timedelta = timedelta(hours=6)
    """A table flagged `replace_table` is fully reloaded when its last update is older than this."""
    any_table_age: timedelta = timedelta(days=30)
    """Any table is fully reloaded when its last update is older than this."""
    lookback_hours: int = LOOKBACK_HOURS
    """How many hours before the last load an incremental refresh starts."""
    first_keyed_pass: int = 3
    """From this pass on, tables whose row counts still differ are reconciled by key."""
    max_passes: int = 6
    """Maximum number of passes per run."""


def choose_strategy(
    tables: DataFrame, now: datetime, thresholds: Thresholds
) -> DataFrame:
    """Add the `strategy` and `rule_number` of the first matching rule.

    `tables` contains manifest rows with `pass_number`, `schemas_differ`, `counts_differ` and `last_copy`.
    Null flags are treated as false. Missing target metadata triggers a full reload.
    """
    age = wall_clock(now) - col("last_update_datetime")
    rules = [
        (col("pass_number") >= thresholds.first_keyed_pass, KEYED),
        (col("schemas_differ"), FULL),
        (col("replace_table") & (age > thresholds.small_table_age), FULL),
        (age.isNull() | (age > thresholds.any_table_age), FULL),
        (zeroifnull("to_rows") == 0, FULL),
        (col("replace_table") & col("counts_differ"), FULL),
        (
            col("replace_updated"),
            when(col("last_copy").isNull(), FULL).otherwise(CHANGED),
        ),
        (col("replace_keys"), KEYED),
        (lit(True), SKIP),
    ]
    outcomes = [
        when(
            condition,
            struct(
                lit(rule_number).alias("rule_number"), lit(strategy).alias("strategy")
            ),
        )
        for rule_number, (condition, strategy) in enumerate(rules, start=1)
    ]
    first_match = coalesce(*outcomes)
    return tables.withColumns(
        {"rule_number": first_match["rule_number"], "strategy": first_match["strategy"]}
    )


def plan_from_catalog(
    manifest: DataFrame,
    catalog: DataFrame,
    log: DataFrame,
    now: datetime,
    passes: Sequence[int],
    thresholds: Thresholds,
) -> DataFrame:
    """Build a dry-run plan for the given passes from recorded row counts and catalog metadata."""
    differences = schema_differences(
        manifest, filter_catalog(catalog, "source"), filter_catalog(catalog, "target")
    )
    tables = (
        with_last_copy(
            flag_matches(manifest, differences.select("to_table"), "schemas_differ"),
            log,
        )
        .withColumn("counts_differ", col("from_rows") != col("to_rows"))
        .withColumn("pass_number", explode(lit(list(passes))))
    )
    return choose_strategy(tables, now, thresholds).select(
        "to_table", "pass_number", "rule_number", "strategy"
    )
