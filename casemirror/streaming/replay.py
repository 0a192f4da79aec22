"""Replay a table through a streaming job to backfill the job's tables from historical data.

Data already split across many Parquet files needs no copy: `read_inbox` with `batch_bytes` reads it in place.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from casemirror.files import Folder
from casemirror.scratch import scratch_folder
from casemirror.streaming.batches import Schedule, read_inbox


def replay(
    table: DataFrame,
    start_job: Callable[[DataFrame, Schedule], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay all rows of `table`, unchanged, in `num_batches` batches through a temporary inbox folder.

    The job resumes from its checkpoint for each batch and stops after processing it. Rows are distributed
    round-robin, so late and duplicate rows arrive in different batches, as they would in a live feed.
    """
    spark = table.sparkSession
    with scratch_folder(spark) as scratch_path:
        work_folder = Folder(spark, scratch_path)
        batched_df = table.withColumn(
            "delivery", monotonically_increasing_id() % num_batches
        )
        batched_df.write.partitionBy("delivery").parquet(work_folder.path_of("waiting"))

        work_folder.create("inbox")
        stream_df = read_inbox(spark, work_folder.path_of("inbox"), table.schema)
        for batch_index in range(num_batches):
            if work_folder.has(f"waiting/delivery={batch_index}"):
                work_folder.move(
                    f"waiting/delivery={batch_index}", f"inbox/{batch_index}"
                )
            start_job(
                stream_df, Schedule(work_folder.path_of("progress"))
            ).awaitTermination()
