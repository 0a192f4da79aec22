"""An isolated store in the shared folder, initialised from a folder of source tables.

The store is seeded with the folder's manifest, copy log and existing laboratory results replica, without
modifying their files. Jobs can therefore be run repeatedly against the same initial state.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from casemirror.defaults import AUDITED_SCHEMA, CASE_TABLES, REFERENCE_TIME
from casemirror.plans.watermarks import get_change_cutoff
from casemirror.replication.control import ControlTables
from casemirror.replication.job import Replication
from casemirror.scratch import new_work_folder
from casemirror.session import run_concurrently
from casemirror.sources.store import StoredTable, TableStore
from casemirror.sources.tables import FolderTables

RESULTS = "tox_results"
RESULTS_COPY = "tox_results_copy"


class Workspace:
    """Holds the source tables, the target store and its control tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.tables = FolderTables(spark, data_dir)
        self.store = TableStore(spark, new_work_folder(spark, "store"))
        self.control = ControlTables(self.store)

    def adopt(
        self, seed_names: Mapping[StoredTable, str], merge_column: str | None = None
    ) -> None:
        """Seed each stored table from the named table in the folder. `merge_column` applies only to the results."""

        def seed_table(table: StoredTable) -> None:
            name = seed_names[table]
            table.adopt(
                self.tables.path_of(name),
                merge_column=merge_column if name == RESULTS_COPY else None,
            )

        run_concurrently(self.store.spark, seed_table, seed_names)

    def control_tables(self) -> dict[StoredTable, str]:
        """Map the manifest and log tables to their names in the source folder."""
        return {self.control.manifest: "table_list", self.control.log.table: "copy_log"}

    def results_copy(self, merge_column: str | None = None) -> StoredTable:
        """Seed the laboratory results replica and the control tables, and return the replica ready for merges."""
        target = self.store.table(RESULTS)
        self.adopt({target: RESULTS_COPY, **self.control_tables()}, merge_column)
        return target

    def replication(self) -> Replication:
        """Seed the store and return a replication job for the case tables."""
        self.adopt(self.control_tables())
        sources = {AUDITED_SCHEMA: self.tables}
        job = Replication(
            sources,
            self.store,
            self.control,
            clock=lambda: REFERENCE_TIME,
            only=CASE_TABLES,
        )
        self.adopt(
            {
                job.target(entry): RESULTS_COPY
                for entry in job.entries()
                if entry.from_table.lower() == RESULTS
            }
        )
        return job

    def cutoff(self) -> datetime | None:
        """Return the timestamp from which changes to the laboratory results must be reloaded."""
        return get_change_cutoff(self.control.log.read(), RESULTS)

    def record(self, source: DataFrame, target: StoredTable) -> DataFrame:
        """Record the changes to the results replica in the log and manifest, and return its contents."""
        self.control.record(
            {RESULTS: target}, {RESULTS: source.count()}, REFERENCE_TIME
        )
        return target.read()
