"""Merge-on-read table storage: directories of appended rows and deleted keys, joined at read time."""

import json
from collections import Counter, defaultdict
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64
from pyspark.sql.types import StructType

from casemirror.functions.columns import is_true, named
from casemirror.operators.hot_keys import HotKeys
from casemirror.operators.joins import join_on_keys, skew_join
from casemirror.operators.stacking import union_by_name
from casemirror.session import fits_broadcast
from casemirror.sources.buckets import CROWDED, drop_keys_by_bucket, read_buckets
from casemirror.sources.formats import read_files


class Layer(NamedTuple):
    """A directory of data rows or, if `key_columns` (a DDL string) is set, of keys to delete from earlier layers.

    A table's base layer may be split into `buckets` buckets on the `bucketed_by` column.
    """

    path: str
    key_columns: str | None = None
    bucketed_by: str | None = None
    buckets: int = 0


@dataclass(frozen=True)
class Contents:
    """A table's layers, oldest first, and the metadata needed to read them."""

    layers: tuple[Layer, ...]
    schema_json: str
    rows: int
    file_format: str = "parquet"

    @property
    def schema(self) -> StructType:
        """The table schema."""
        return StructType.fromJson(json.loads(self.schema_json))

    @property
    def paths(self) -> list[str]:
        """The path of each layer."""
        return [layer.path for layer in self.layers]

    @property
    def deletions(self) -> list[Layer]:
        """The layers that contain deleted keys."""
        return [layer for layer in self.layers if layer.key_columns]

    @property
    def merge_column(self) -> str | None:
        """The column to bucket by: the most frequent merge key (latest on ties), or else the current bucket column."""
        merge_keys = [
            name
            for layer in reversed(self.deletions)
            for name in StructType.fromDDL(layer.key_columns).names
        ]
        return max(
            merge_keys,
            key=merge_keys.count,
            default=self.layers[0].bucketed_by if self.layers else None,
        )

    def needs_buckets(self, spark: SparkSession) -> bool:
        """Check if reads shuffle the base layer because deleted keys are too large to broadcast and lack its bucket column.

        Return False if a bucketed write found only null or hot keys, since bucketing cannot help. No data is read.
        """
        if not self.deletions or self.layers[0].path.endswith(CROWDED):
            return False
        scan_groups = replace(self, layers=tuple(self.deletions))._runs(spark)
        key_dfs = [
            union_by_name(keys_df for _, keys_df in scans)
            for scans in scan_groups.values()
        ]
        return any(
            self.layers[0].bucketed_by not in keys_df.columns
            and not fits_broadcast(keys_df)
            for keys_df in key_dfs
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the rows that have not been deleted by a later layer.

        Bucketed rows are never shuffled for deletions whose keys include the bucket column. Other rows are shuffled
        only if the keys deleted after them are too large to broadcast.
        """
        scan_groups = self._runs(spark)
        data_scans = scan_groups.pop(None, [])
        merge_counts = Counter(layer.key_columns for layer in self.deletions)
        deletion_dfs = [
            _get_latest_deletions(scans, merge_counts[key_columns])
            for key_columns, scans in scan_groups.items()
        ]
        last_deletion_seq = max(
            (seq for scans in scan_groups.values() for seq, _ in scans), default=0
        )
        result_dfs = [
            self._bucketed_rows(spark, layer, deletion_dfs)
            for layer in self.layers[:1]
            if layer.buckets
        ]
        if earlier_scans := [
            (seq, df) for seq, df in data_scans if seq < last_deletion_seq
        ]:
            result_dfs.append(_apply_deletions(earlier_scans, deletion_dfs))
        result_dfs += [df for seq, df in data_scans if seq >= last_deletion_seq]
        return (
            union_by_name(result_dfs)
            if result_dfs
            else read_files(spark, [], self.file_format, self.schema)
        )

    def _bucketed_rows(
        self, spark: SparkSession, base: Layer, deletion_dfs: list[DataFrame]
    ) -> DataFrame:
        df = read_buckets(spark, base.path, self.schema, base.bucketed_by, base.buckets)
        key_dfs = [keys_df.drop("_deleted") for keys_df in deletion_dfs]
        unaligned_dfs = [
            keys_df for keys_df in key_dfs if base.bucketed_by not in keys_df.columns
        ]
        hot_keys = HotKeys(df, *[keys_df.columns for keys_df in unaligned_dfs])
        for keys_df in key_dfs:
            if base.bucketed_by in keys_df.columns:
                df = drop_keys_by_bucket(
                    df,
                    self._without_crowded(keys_df, base.bucketed_by),
                    base.bucketed_by,
                )
        for keys_df in unaligned_dfs:
            df = skew_join(
                df,
                keys_df,
                keys_df.columns,
                "left_anti",
                nullable=keys_df.columns,
                hot=hot_keys,
            )
        return df

    def _without_crowded(self, keys_df: DataFrame, column: str) -> DataFrame:
        """Drop composite keys with a hot value in `column`, which would skew a bucket that holds none of their rows.

        A bucketed write excludes at most two values per bucket, plus null, which bounds the broadcast size.
        """
        skewed_paths = [
            layer.path for layer in self.layers[1:2] if layer.path.endswith(CROWDED)
        ]
        if not skewed_paths or len(keys_df.columns) == 1 or fits_broadcast(keys_df):
            return keys_df
        hot_keys_df = (
            read_files(
                keys_df.sparkSession, skewed_paths, self.file_format, self.schema
            )
            .select(named(column))
            .distinct()
        )
        return join_on_keys(
            keys_df, broadcast(hot_keys_df), [column], "left_anti", nullable=()
        )

    def _runs(
        self, spark: SparkSession
    ) -> dict[str | None, list[tuple[int, DataFrame]]]:
        """Map key columns to (sequence number, scan) pairs, combining consecutive layers and skipping a bucketed base."""
        unbucketed_layers = [
            layer
            for index, layer in enumerate(self.layers)
            if index or not layer.buckets
        ]
        scan_groups = defaultdict(list)
        for seq, (key_columns, layers) in enumerate(
            groupby(unbucketed_layers, lambda layer: layer.key_columns)
        ):
            schema = StructType.fromDDL(key_columns) if key_columns else self.schema
            paths = [layer.path for layer in layers]
            scan_groups[key_columns].append(
                (seq, read_files(spark, paths, self.file_format, schema))
            )
        return scan_groups


def _get_latest_deletions(
    scans: list[tuple[int, DataFrame]], num_layers: int
) -> DataFrame:
    """Return each distinct key with the sequence number of its latest deletion in a trailing `_deleted` column.

    The scans cover `num_layers` layers. Keys are only unique within a layer, so multiple layers need deduplication.
    """
    keys_df = union_by_name(
        scan_df.withColumn("_deleted", lit(seq)) for seq, scan_df in scans
    )
    if num_layers == 1:
        return keys_df
    return keys_df.groupBy(*map(named, keys_df.columns[:-1])).agg(
        F.max("_deleted").alias("_deleted")
    )


def _apply_deletions(
    scans: list[tuple[int, DataFrame]], deletion_dfs: list[DataFrame]
) -> DataFrame:
    position_hash = xxhash64("_metadata.file_name", "_metadata.row_index").alias(
        "_place"
    )
    df = union_by_name(
        scan_df.select("*", position_hash, lit(seq).alias("_added"))
        for seq, scan_df in scans
    )
    hot_keys = HotKeys(df, *[keys_df.columns[:-1] for keys_df in deletion_dfs])
    for keys_df in deletion_dfs:
        join_keys = keys_df.columns[:-1]
        df = skew_join(
            df,
            keys_df,
            join_keys,
            "left",
            by="_place",
            nullable=join_keys,
            hot=hot_keys,
        )
        df = df.filter(~is_true(col("_deleted") > col("_added"))).drop("_deleted")
    return df.drop("_place", "_added")
