"""Exactly-once micro-batch writes to stored tables.

Spark replays a batch if the query stopped before checkpointing it. Each table therefore commits
the latest batch ID together with that batch's rows, and skips batches it has already applied.
"""

from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from casemirror.files import escape_glob
from casemirror.sources.store import StoredTable
from casemirror.sources.targets import CommitMetadata
from casemirror.sources.upkeep import MAX_FOLDERS, compact_if_needed


def read_inbox(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files arriving in `path` or its subfolders, about `batch_bytes` per micro-batch."""
    reader = spark.readStream.schema(schema)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(escape_glob(path), recursiveFileLookup=True)


@dataclass(frozen=True)
class Batch:
    """The rows of one micro-batch, with its stream ID and batch ID."""

    rows: DataFrame
    stream: str
    number: int

    def is_new_to(self, table: StoredTable) -> bool:
        """Return True if this batch has not yet been committed to `table`."""
        return table.latest().progress.get(self.stream, -1) < self.number

    def stamp(
        self, timestamp: datetime | None = None, **counters: int
    ) -> CommitMetadata:
        """Build commit metadata recording this batch's ID and any additional progress counters."""
        return CommitMetadata(timestamp, {self.stream: self.number, **counters})


@dataclass(frozen=True)
class Schedule:
    """A stream's checkpoint location and trigger interval, such as '1 minute'.

    Without an interval, the query processes the available input and stops. With an empty `checkpoint` folder,
    tables treat it as a new stream, even if the path was used before. After each batch, tables that exceed
    `max_folders` or need bucketing are compacted; setting it to None leaves compaction to `upkeep.compact`.
    """

    checkpoint: str
    interval: str | None = None
    max_folders: int | None = MAX_FOLDERS

    def start(
        self,
        stream_df: DataFrame,
        handler: Callable[[Batch], None],
        tables: Sequence[StoredTable] = (),
    ) -> StreamingQuery:
        """Start or resume the stream, passing each micro-batch to `handler`, which writes to `tables`."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # The first batch can begin before `start` returns and the stream ID is available.
        stream_id: Future[str] = Future()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(Batch(batch_df, stream_id.result(), batch_id))
            for table in tables:
                compact_if_needed(table, self.max_folders)

        query = (
            stream_df.writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
            .start(checkpointLocation=self.checkpoint)
        )
        stream_id.set_result(str(query.id))
        return query
