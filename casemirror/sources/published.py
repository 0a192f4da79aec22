"""Outputs for external consumers, stored as plain folders that are fully replaced on each publish."""

import re
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casemirror.files import Folder
from casemirror.sources.formats import read_files, write_files

SUCCESS_MARKER = "_SUCCESS"

# Folder names in the archive: the suffix of a staged output and the suffix pattern of an archived one.
READY = ".ready"
ARCHIVED = r"-[0-9]{8}T[0-9]{6}-[0-9a-f]{8}$"


class PublishedFolder:
    """A folder of named outputs, each a subfolder containing only its most recently published files.

    Outputs are never deleted. Replaced versions are moved to `archive`, which defaults to the sibling folder
    `<path>.archive`. The archive must be on the same file system, but consumers do not need access to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        archive: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._file_format = file_format
        self._archive = Folder(spark, archive or f"{self.folder.path}.archive")

    def has(self, name: str) -> bool:
        """Return whether the named output exists and has a success marker."""
        return self.folder.has(f"{name}/{SUCCESS_MARKER}")

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read all data files of an output. Text formats require `schema`."""
        return read_files(
            self.spark, [self.folder.path_of(name)], self._file_format, schema
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace an output with `df`, preserving row order, and read it back. A failed write keeps the old output."""
        self.recover(name)
        with self._archive.temporary_folder() as path:
            staging = Folder(self.spark, path)
            write_files(df, staging.path_of(name), self._file_format)
            if not staging.has(f"{name}/{SUCCESS_MARKER}"):
                staging.create_text(f"{name}/{SUCCESS_MARKER}", "")
            staging.move(name, name + READY, self._archive)
        self.recover(name)
        return self.read(name, df.schema)

    def recover(self, name: str | None = None) -> None:
        """Promote the named staged output to the published folder, or all staged outputs if `name` is None.

        Promotion takes two moves, so the output is missing if a job stops between them. The staged files remain
        in the archive until recovery runs, which happens automatically the next time the output is published.
        """
        candidates = (
            [entry.removesuffix(READY) for entry in self._archive.names()]
            if name is None
            else [name]
        )
        for entry in filter(lambda entry: self._archive.has(entry + READY), candidates):
            self._file_away(entry)
            self._archive.move(entry + READY, entry, self.folder)

    def withdraw(self, name: str) -> None:
        """Move the named output, if it exists, to the archive."""
        self.recover(name)
        self._file_away(name)

    def archived(self) -> list[str]:
        """Return the paths of replaced and withdrawn outputs, for a retention policy to expire."""
        return [
            self._archive.path_of(name)
            for name in self._archive.names()
            if re.search(ARCHIVED, name)
        ]

    def _file_away(self, name: str) -> None:
        if self.folder.has(name):
            self.folder.move(
                name,
                f"{name}-{datetime.now():%Y%m%dT%H%M%S}-{uuid4().hex[:8]}",
                self._archive,
            )
