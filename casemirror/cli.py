"""The command line: one subcommand per job."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from casemirror import defaults
from casemirror.catalog.columns import filter_catalog
from casemirror.catalog.declared import declared_catalog, load_declarations
from casemirror.catalog.definitions import define_targets
from casemirror.catalog.drift import run_drift_check
from casemirror.extracts.deidentified import (
    SUPPRESSION_ORDER,
    MIN_GROUP_SIZE,
    QUASI_IDENTIFIERS,
    publish_deidentified,
)
from casemirror.extracts.flatten import store_flattened
from casemirror.extracts.publish import (
    Recipient,
    publish_extracts,
    publish_to_recipients,
)
from casemirror.plans.keys import SourceLayout
from casemirror.plans.strategy import Thresholds
from casemirror.registry import find_queries
from casemirror.replication.control import ControlTables
from casemirror.replication.history import record_writes, initialize_history
from casemirror.replication.job import Replication
from casemirror.replication.relational import reconcile_databases
from casemirror.replication.serving import toxicology_as_of
from casemirror.session import build_session
from casemirror.sources.database import Database
from casemirror.sources.database_store import DatabaseStore
from casemirror.sources.formats import write_files
from casemirror.sources.products import PRODUCTS, Product
from casemirror.sources.published import PublishedFolder
from casemirror.sources.store import StoredSchema, TableStore
from casemirror.sources.tables import FolderTables, Tables
from casemirror.sources.targets import Targets
from casemirror.sources.upkeep import MAX_FOLDERS, compact, find_unused_folders
from casemirror.streaming.batches import Schedule, read_inbox
from casemirror.streaming.copies import AUDIT_COLUMNS, follow_audits
from casemirror.streaming.summaries import SUMMARIES, maintain_summaries
from casemirror.surveillance.keywords import run_surveillance

# The exit status of a job that ran to its end and found something that needs attention.
EXIT_NEEDS_ATTENTION = 3

# The schema of a store that holds the audit history and its summaries.
AUDIT_SCHEMA = "audit"

# The schema of a store that holds all versions of tables.
HISTORY_SCHEMA = "history"

STORE_PREFIX = "store:"
SCHEMA_MARKER = "{schema}"
SOURCE_HELP = (
    f"a folder of NAME.parquet tables, in whose path {SCHEMA_MARKER} stands for the schema; "
    f"a jdbc: URL; or {STORE_PREFIX}FOLDER for the copies in a store"
)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("casemirror").setLevel(logging.INFO)
    return (
        options.command(SparkSession.getActiveSession() or build_session(), options)
        or 0
    )


def _manifest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Set which tables a store copies, from a CSV file with a header."""
    ControlTables(TableStore(spark, options.store)).list_tables(
        spark.read.csv(options.file, header=True)
    )


def _replicate(spark: SparkSession, options: argparse.Namespace) -> int:
    """Bring the copies of all tables in the manifest up to date."""
    report = Replication(
        sources={
            schema: _open_source(spark, options, schema) for schema in options.schemas
        },
        store=_open_targets(spark, options),
        control=ControlTables(TableStore(spark, options.store)),
        thresholds=Thresholds(
            small_table_age=timedelta(hours=options.small_table_hours),
            any_table_age=timedelta(days=options.any_table_days),
            lookback_hours=options.lookback_hours,
        ),
        clock=lambda: options.now or datetime.now(),
        layout=SourceLayout(**options.layout),
        only=options.only,
        tables_at_once=options.tables_at_once,
        max_folders=options.max_folders,
    ).run()
    return EXIT_NEEDS_ATTENTION if report.still_differing else 0


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Repair one table's copy in a database from another database, by the keys whose row counts differ."""
    source = Database(spark, options.source, options.connection, options.schema)
    target = Database(
        spark, options.target, options.target_connection, options.to_schema
    )
    log = ControlTables(TableStore(spark, options.store)).log
    change = reconcile_databases(
        source, target, options.table, options.keys, log, datetime.now()
    )
    print(f"{change.deleted} rows deleted and {change.loaded} loaded")


def _define(spark: SparkSession, options: argparse.Namespace) -> int:
    """Define the copies of the manifest's tables for another database product, and show those it cannot hold."""
    manifest = ControlTables(TableStore(spark, options.store)).manifest.read()
    output = PublishedFolder(spark, options.output)
    refused = define_targets(
        manifest, _source_catalog(spark, options), options.product, output
    ).not_creatable
    refused.show(truncate=False)
    return 0 if refused.isEmpty() else EXIT_NEEDS_ATTENTION


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep one table's copy current from audit files that arrive in an inbox."""
    store = TableStore(spark, options.store)
    follow_audits(
        read_inbox(spark, options.inbox, AUDIT_COLUMNS, options.batch_bytes),
        Schedule(options.checkpoint, options.interval, options.max_folders),
        source=_open_source(spark, options, options.schema),
        table=options.table.lower(),
        target=store.table(options.table, options.to_schema),
        log=ControlTables(store).log,
        id_column=options.id_column,
    ).awaitTermination()


def _summarize(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep the summaries of the audit feed current from audit files that arrive in an inbox."""
    store = TableStore(spark, options.store)
    maintain_summaries(
        read_inbox(spark, options.inbox, AUDIT_COLUMNS, options.batch_bytes),
        Schedule(options.checkpoint, options.interval, options.max_folders),
        history=store.table("history", AUDIT_SCHEMA),
        tables={
            SUMMARIES[name]: store.table(name, AUDIT_SCHEMA)
            for name in options.summaries
        },
    ).awaitTermination()


def _flatten(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the case tables from a fully normalised source."""
    store_flattened(
        _open_source(spark, options, options.schema),
        TableStore(spark, options.store),
        options.to_schema,
    )


def _extracts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the five case extracts as CSV files."""
    publish_extracts(
        _open_source(spark, options, options.schema), options.years, options.output
    )


def _deliver(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the case extracts to several recipients, each report with its own case years."""
    recipients = {
        name: Recipient(**wishes) for name, wishes in options.recipients.items()
    }
    publish_to_recipients(_open_source(spark, options, options.schema), recipients)


def _deidentify(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the case file for outside researchers, and show how many cases it hides traits of."""
    source = _open_source(spark, options, options.schema)
    output = PublishedFolder(spark, options.output)
    release = publish_deidentified(source, output, options.hide, options.least_group)
    for level, cases in enumerate(release.released):
        print(f"{cases} cases released with {level} traits hidden")
    print(f"{release.withheld} cases withheld")


def _history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Record a table's writes in its history, which starts from the table as it is if there is none yet."""
    source = _open_source(spark, options, options.schema)
    history = TableStore(spark, options.store).table(options.table, HISTORY_SCHEMA)
    if not history.exists():
        initialize_history(source[options.table.lower()], history)
    record_writes(history, source[options.writes.lower()])


def _reproduce(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the toxicology extract as it stood at earlier times, from the history of the results."""
    history = TableStore(spark, options.store).table("tox_results", HISTORY_SCHEMA)
    rows = toxicology_as_of(
        history,
        _open_source(spark, options, options.schema),
        options.times,
        options.years,
    )
    PublishedFolder(spark, options.output, "csv").publish("toxicology_as_of", rows)


def _surveil(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save the day's keyword snapshot and show how many cases are new."""
    source = _open_source(spark, options, options.schema)
    run_surveillance(source, options.terms, options.output, options.date).show(
        truncate=False
    )


def _drift(spark: SparkSession, options: argparse.Namespace) -> int:
    """Report the live columns that the declared schemas lack."""
    declared = declared_catalog(
        spark, load_declarations(*options.declared), options.schema
    )
    findings = run_drift_check(
        _source_catalog(spark, options),
        declared,
        PublishedFolder(spark, options.output),
    )
    findings.show(truncate=False)
    return 0 if findings.isEmpty() else EXIT_NEEDS_ATTENTION


def _maintain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fold the merged and fragmented tables of a store, and list the folders that are no longer needed."""
    for table in TableStore(spark, options.store).tables():
        compact(table, options.max_folders, if_merged=True)
        for folder in find_unused_folders(table):
            print(folder)
    for output in (PublishedFolder(spark, path) for path in options.outputs):
        output.recover()
        for folder in output.archived():
            print(folder)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of tables, and show or save its result."""
    result = find_queries()[options.name](spark, options.folder)
    if options.output:
        write_files(result, options.output, options.format)
    else:
        result.show()


def _open_source(
    spark: SparkSession, options: argparse.Namespace, schema: str
) -> Tables:
    if options.source.startswith("jdbc:"):
        return Database(spark, options.source, options.connection, schema)
    if options.source.startswith(STORE_PREFIX):
        return StoredSchema(
            TableStore(spark, options.source.removeprefix(STORE_PREFIX)), schema
        )
    return FolderTables(spark, options.source.replace(SCHEMA_MARKER, schema))


def _source_catalog(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    source = _open_source(spark, options, options.schema)
    return (
        source.catalog()
        if isinstance(source, Database)
        else filter_catalog(source["catalog_columns"], "source")
    )


def _open_targets(spark: SparkSession, options: argparse.Namespace) -> Targets:
    if options.target:
        return DatabaseStore(
            spark,
            lambda schema: Database(
                spark, options.target, options.target_connection, schema
            ),
        )
    return TableStore(spark, options.store)


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _product(name: str) -> Product:
    return PRODUCTS[name] if name in PRODUCTS else Product(**_json_file(name))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="casemirror", description="Copy, extract, watch and check a case database."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *folders: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        for folder in folders:
            sub.add_argument(folder, required=True, metavar="FOLDER")
        return sub

    add(_manifest, "--store").add_argument("file")
    _add_replication_options(
        _add_source_options(add(_replicate, "--store"), one_schema=False)
    )

    reconcile = _add_target_options(
        _add_source_options(add(_reconcile, "--store")), required=True
    )
    reconcile.add_argument("--table", required=True)
    reconcile.add_argument("--keys", nargs="+", required=True, metavar="COLUMN")
    reconcile.add_argument("--to-schema", help="the schema of the copy")

    product_help = (
        f"one of {', '.join(PRODUCTS)}, or a JSON file of type names and limits"
    )
    define = _add_source_options(add(_define, "--store", "--output"))
    define.add_argument("--product", required=True, type=_product, help=product_help)

    follow = _add_inbox_options(_add_source_options(add(_follow, "--store")))
    follow.add_argument("--table", required=True)
    follow.add_argument(
        "--id-column",
        default=SourceLayout.id_column,
        help="the column that the audits name",
    )
    follow.add_argument("--to-schema", help="the schema of the copy")

    summarize = _add_inbox_options(add(_summarize, "--store"))
    summarize.add_argument(
        "--summaries", nargs="+", choices=SUMMARIES, default=list(SUMMARIES)
    )

    _add_source_options(add(_flatten, "--store")).add_argument(
        "--to-schema", required=True, help="the schema to write"
    )
    _add_year_options(_add_source_options(add(_extracts, "--output")))
    _add_source_options(add(_deliver)).add_argument(
        "recipients", type=_json_file, help="a JSON file of folders and years"
    )

    deidentify = _add_source_options(add(_deidentify, "--output"))
    deidentify.add_argument(
        "--hide",
        nargs="*",
        choices=QUASI_IDENTIFIERS,
        default=SUPPRESSION_ORDER,
        help="in the order of hiding",
    )
    deidentify.add_argument(
        "--least-group",
        type=int,
        default=MIN_GROUP_SIZE,
        help="how many cases must look alike",
    )

    history = _add_source_options(add(_history, "--store"))
    history.add_argument("--table", required=True)
    history.add_argument(
        "--writes",
        required=True,
        metavar="TABLE",
        help="the source table that lists its writes",
    )

    reproduce = _add_year_options(
        _add_source_options(add(_reproduce, "--store", "--output"))
    )
    reproduce.add_argument(
        "--times", nargs="+", required=True, type=datetime.fromisoformat
    )

    surveil = _add_source_options(add(_surveil, "--output"))
    surveil.add_argument("--terms", nargs="+", default=defaults.KEYWORDS)
    surveil.add_argument("--date", type=date.fromisoformat, default=date.today())

    _add_source_options(add(_drift, "--output")).add_argument(
        "--declared", nargs="+", required=True, metavar="YAML"
    )

    maintain = _add_compaction_options(add(_maintain, "--store"))
    outputs_help = "output folders whose interrupted publications to finish and whose archives to list"
    maintain.add_argument(
        "--outputs", nargs="+", default=[], metavar="FOLDER", help=outputs_help
    )

    _add_query_options(add(_query))
    return parser


def _add_source_options(
    sub: argparse.ArgumentParser, one_schema: bool = True
) -> argparse.ArgumentParser:
    sub.add_argument("--source", required=True, help=SOURCE_HELP)
    sub.add_argument(
        "--connection",
        type=_json_file,
        help="a JSON file of JDBC properties, such as user and password",
    )
    if one_schema:
        sub.add_argument(
            "--schema", default=defaults.AUDITED_SCHEMA, help="the schema to read"
        )
    return sub


def _add_target_options(
    sub: argparse.ArgumentParser, required: bool
) -> argparse.ArgumentParser:
    sub.add_argument(
        "--target",
        required=required,
        metavar="URL",
        help="a jdbc: database that holds the copies",
    )
    sub.add_argument(
        "--target-connection",
        type=_json_file,
        help="a JSON file of the target's JDBC properties",
    )
    return sub


def _add_year_options(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
    sub.add_argument(
        "--years",
        nargs="+",
        required=True,
        help="what the case numbers begin with, such as 21 22",
    )
    return sub


def _add_inbox_options(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
    sub.add_argument(
        "--inbox",
        required=True,
        metavar="FOLDER",
        help="where Parquet files of audits arrive",
    )
    sub.add_argument(
        "--checkpoint",
        required=True,
        metavar="FOLDER",
        help="where the stream saves its progress",
    )
    sub.add_argument(
        "--interval",
        help="such as '1 minute'; without it, take what has arrived and stop",
    )
    sub.add_argument(
        "--batch-bytes",
        type=int,
        help="work off a backlog in batches of about this size",
    )
    return _add_compaction_options(sub)


def _add_compaction_options(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
    sub.add_argument(
        "--max-folders",
        type=int,
        default=MAX_FOLDERS,
        help="fold a table that lies in more folders",
    )
    return sub


def _add_replication_options(sub: argparse.ArgumentParser) -> None:
    limits = Thresholds()
    _add_compaction_options(_add_target_options(sub, required=False))
    sub.add_argument(
        "--schemas",
        nargs="+",
        default=[defaults.AUDITED_SCHEMA],
        help="the source schemas to copy",
    )
    sub.add_argument(
        "--only", nargs="+", metavar="TABLE", help="copy only these source tables"
    )
    sub.add_argument("--tables-at-once", type=int, default=Replication.tables_at_once)
    sub.add_argument(
        "--layout",
        type=_json_file,
        default={},
        help="a JSON file of the source's own column names",
    )
    sub.add_argument(
        "--now", type=datetime.fromisoformat, help="a fixed time instead of the clock"
    )
    sub.add_argument(
        "--small-table-hours",
        type=float,
        default=limits.small_table_age / timedelta(hours=1),
    )
    sub.add_argument(
        "--any-table-days", type=float, default=limits.any_table_age / timedelta(days=1)
    )
    sub.add_argument("--lookback-hours", type=int, default=limits.lookback_hours)


def _add_query_options(sub: argparse.ArgumentParser) -> None:
    queries = find_queries()
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}: {function.__doc__}" for name, function in queries.items()
    )
    sub.add_argument("name", choices=queries, metavar="NAME")
    sub.add_argument("folder", help="a folder of NAME.parquet tables")
    sub.add_argument("--output", metavar="FOLDER", help="a new folder for the result")
    sub.add_argument("--format", choices=("parquet", "csv", "json"), default="parquet")
