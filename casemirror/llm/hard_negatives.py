"""Hard negative mining for contrastive training: find rows with a different label that score just below a positive.

Rows that score close to or above the positive are likely to be mislabelled and are skipped. Scores are inner products
of quantised vectors, so results are exact and reproducible across machines.

Each vector is materialized once with its segment summaries (see `segment_bounds`). A search partitions the vectors
into shards and the anchors into blocks, both of bounded size, and each (block, shard) tile emits only its top-k
results per anchor. The positive search scans only the shards for the anchor's label; the negative search scans all.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from casemirror.llm.batches import to_list_array
from casemirror.llm.segment_bounds import (
    HIGHEST,
    LOWEST,
    WindowedTopK,
    SegmentLevels,
    Summarised,
    pair_products,
)
from casemirror.operators.hot_keys import HotKeys
from casemirror.operators.joins import skew_join
from casemirror.scratch import materialize, scratch_folder

# Batch sizes for comparing anchors with vectors in a task. Score windows are tightened between batches.
ANCHORS_AT_ONCE, VECTORS_AT_ONCE = 128, 512

RESULT_COLUMNS = ("anchor_id", "window", "vec_id", "score")


@dataclass(frozen=True)
class MiningSettings:
    """Mine up to `positives` per anchor, each with up to `negatives` within the given percentage range of its score.

    A component x is quantised to floor(`scale` * x). The other settings affect only performance, never the result.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256
    segment_widths: tuple[int, ...] = (32, 8, 2)
    shard_components: int = 4_000_000


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Return triplets: `anchor_id`, `positive_id`, 1-based `rank`, `negative_id`, `positive_score`, `negative_score`.

    `embeddings` has `vec_id`, `embedding` and an integer `label`; other columns are used only to evaluate `is_anchor`.
    Positives are the highest-scoring other rows with the anchor's label. Negatives are the highest-scoring rows with a
    different label within the percentage range, so a positive that scores below zero has none. Ties go to the smaller id.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. So are vectors whose quantised
    norm reaches 2**31, as their scores could overflow. Only vectors of the same dimension are compared. Rows are
    deduplicated by id, keeping the minimum (label, vector). Empty input returns no rows.
    """
    with scratch_folder(embeddings.sparkSession) as scratch:
        index = materialize(
            _with_segment_stats(
                _quantise_embeddings(embeddings, is_anchor, settings.scale), settings
            ),
            scratch,
        )
        anchors = index.filter("is_anchor")
        unbounded_anchors = anchors.withColumns(
            {"lows": array(lit(LOWEST)), "highs": array(lit(HIGHEST))}
        )
        positives = materialize(
            _search(
                unbounded_anchors, index, True, settings.positives, settings, scratch
            ),
            scratch,
        )

        sorted_windows = sort_array(
            collect_list(struct("rank", *_negative_score_bounds(settings)))
        )
        windows = positives.groupBy(col("anchor_id").alias("id")).agg(
            sorted_windows.alias("windows")
        )
        bounded_anchors = anchors.join(
            windows.select("id", "windows.lows", "windows.highs"), "id"
        )
        negatives = _search(
            bounded_anchors, index, False, settings.negatives, settings, scratch
        )

        positives = positives.select("anchor_id", col("rank") - 1, "vec_id", "score")
        triplets = negatives.withColumnsRenamed(
            {"vec_id": "negative_id", "score": "negative_score"}
        ).join(
            positives.toDF("anchor_id", "window", "positive_id", "positive_score"),
            ["anchor_id", "window"],
        )
        columns = (
            "anchor_id",
            "positive_id",
            "rank",
            "negative_id",
            "positive_score",
            "negative_score",
        )
        return materialize(triplets.select(*columns))


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return one row of `id`, `label`, quantised `vector`, `is_anchor` and `dimensions` per valid id."""

    def quantise(x: Column) -> Column:
        return when(F.abs(x) < float("inf"), floor(scale * x.cast("double")))

    quantised = embeddings.select(
        col("vec_id").cast("long").alias("id"),
        col("label").cast("long"),
        transform("embedding", quantise).alias("vector"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid = quantised.dropna(subset=["id", "label"]).filter(
        squared_norm < float(HIGHEST)
    )
    min_record = F.min(
        struct("label", col("vector").cast("array<int>").alias("vector"), "is_anchor")
    )
    deduplicated = (
        valid.groupBy("id").agg(min_record.alias("least")).select("id", "least.*")
    )
    return deduplicated.withColumn("dimensions", size("vector"))


def _with_segment_stats(vectors: DataFrame, settings: MiningSettings) -> DataFrame:
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimensions in batch["dimensions"].unique().to_pylist():
                rows = batch.filter(pc.equal(batch["dimensions"], dimensions))
                stats = SegmentLevels(dimensions, settings.segment_widths).summarise(
                    _to_matrix(rows["vector"])
                )
                for name, matrix in (
                    ("means", stats.means),
                    ("deviations", stats.deviations),
                ):
                    offsets = np.arange(len(rows) + 1) * matrix.shape[1]
                    rows = rows.append_column(
                        name, to_list_array(matrix.ravel(), offsets)
                    )
                yield rows

    return vectors.mapInArrow(
        summarise,
        f"{vectors.schema.toDDL()}, means array<float>, deviations array<float>",
    )


def _negative_score_bounds(settings: MiningSettings) -> tuple[Column, Column]:
    """Return the minimum and maximum score for a positive's negatives, using exact decimal arithmetic."""
    one_percent = col("score").cast("decimal(19, 0)") / 100
    low = ceil(one_percent * settings.least_percent)
    high = floor(one_percent * settings.most_percent)
    return low.cast("long").alias("lows"), high.cast("long").alias("highs")


def _search(
    anchors: DataFrame,
    index: DataFrame,
    same_label: bool,
    k: int,
    settings: MiningSettings,
    scratch: str,
) -> DataFrame:
    """Return `RESULT_COLUMNS` and `rank` for the top `k` in each of an anchor's score windows (`lows` to `highs`).

    Comparable vectors form a pool. Each pool, however large, is partitioned into shards and blocks of bounded size,
    with enough shards to keep the cluster busy. Labels with few rows share pools.
    """
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    n_components = index.agg(F.sum(col("dimensions") + 1)).first()[0] or 0
    shard_size = min(settings.shard_components, n_components // (4 * parallelism) + 1)
    pool = pmod(
        xxhash64("label"), lit(n_components // shard_size + 1 if same_label else 1)
    )
    anchors, index = (df.withColumn("pool", pool) for df in (anchors, index))

    row_size = col("dimensions") + 1
    pool_keys = ["dimensions", "pool"]
    n_shards = ceil(F.sum(row_size) / shard_size).alias("shards")
    n_blocks = ceil(
        F.sum(when(col("is_anchor"), row_size)) / settings.shard_components
    ).alias("blocks")
    pools = materialize(
        index.groupBy(*pool_keys).agg(n_shards, n_blocks).filter("blocks > 0"), scratch
    )
    hot_keys = HotKeys(index, pool_keys)

    def group_by_tile(df: DataFrame, shard: Column, block: Column) -> GroupedData:
        tiled = skew_join(df, pools, pool_keys, by="id", hot=hot_keys).withColumns(
            {"shard": shard, "block": block}
        )
        # Both sides derive from the index, so re-alias the columns to avoid ambiguous references in the cogroup.
        return tiled.toDF(*tiled.columns).groupBy(*pool_keys, "shard", "block")

    tiles = group_by_tile(
        anchors, _explode_partition_ids("shards"), _hash_partition_id("blocks")
    ).cogroup(
        group_by_tile(
            index, _hash_partition_id("shards"), _explode_partition_ids("blocks")
        )
    )
    search = partial(
        _search_tile, widths=settings.segment_widths, same_label=same_label, k=k
    )
    candidates = tiles.applyInArrow(
        lambda block, shard: search(block, shard),
        ", ".join(f"{name} long" for name in RESULT_COLUMNS),
    )
    rank = row_number().over(
        Window.partitionBy("anchor_id", "window").orderBy(desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)


def _hash_partition_id(count_column: str) -> Column:
    return pmod(xxhash64("id"), col(count_column))


def _explode_partition_ids(count_column: str) -> Column:
    return explode(sequence(lit(0), col(count_column) - 1))


def _search_tile(
    block: pa.Table, shard: pa.Table, widths: tuple[int, ...], same_label: bool, k: int
) -> pa.Table:
    results = [np.empty((len(RESULT_COLUMNS), 0), np.int64)]
    if len(block) and len(shard):
        shard, levels = shard.sort_by("id"), SegmentLevels(
            shard["dimensions"][0].as_py(), widths
        )
        ids = shard["id"].to_numpy()
        labels = shard["label"].to_numpy()
        vectors = _unpack_summaries(shard)
        for batch in block.to_batches(ANCHORS_AT_ONCE):
            anchors = _unpack_summaries(batch)
            top_k = WindowedTopK(
                _to_padded_matrix(batch["lows"], HIGHEST),
                _to_padded_matrix(batch["highs"], LOWEST),
                k,
            )
            anchor_ids = batch["id"].to_numpy()[:, None]
            anchor_labels = batch["label"].to_numpy()[:, None]
            for start in range(0, len(shard), VECTORS_AT_ONCE):
                chunk = slice(start, start + VECTORS_AT_ONCE)
                allowed = ((anchor_labels == labels[chunk]) == same_label) & (
                    anchor_ids != ids[chunk]
                )
                rows, columns = levels.possible_pairs(
                    anchors, vectors.rows(chunk), allowed, *top_k.reach()
                )
                scores = pair_products(
                    anchors.vectors, vectors.vectors[chunk], rows, columns
                )
                top_k.offer(rows, ids[chunk][columns], scores)
            rows, *other_columns = top_k.found()
            results.append(np.stack([anchor_ids[rows, 0], *other_columns]))
    return pa.table(list(np.hstack(results)), RESULT_COLUMNS)


def _unpack_summaries(rows: pa.Table | pa.RecordBatch) -> Summarised:
    return Summarised(
        _to_matrix(rows["vector"]).astype(np.int64),
        _to_matrix(rows["means"]),
        _to_matrix(rows["deviations"]),
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _to_padded_matrix(lists: pa.Array, fill_value: int) -> np.ndarray:
    """Convert variable-length lists to matrix rows, right-padded with `fill_value`."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.full((len(lists), lengths.max()), fill_value)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix
