"""Detect near-duplicate embeddings with sorted random-projection passes (based on Charikar, STOC 2002).

Each pass packs the signs of random projections into a sort key and compares each vector with a bounded window of
its successors. Verified pairs from all passes are merged into connected components. Identical vectors are first
deduplicated and counted, so exact duplicates neither fill the windows nor get compared with each other.

Passes shuffle a 32-byte sign sketch instead of each vector. Full vectors are joined in only where the sketches
indicate a candidate link to another component. Two initial passes connect most near-duplicates, so the many
remaining passes fetch few vectors even when the table is heavily duplicated.

Windows miss links when more vectors share a key prefix than fit in a window, so dense regions are compared in tiles.
A component larger than the window is compared with every outside vector not ruled out by its angle to the centroid,
so it loses no links. The remaining vectors of a prefix bucket larger than the window are compared pairwise. Each
pair is therefore found with probability at least `PassSettings.recall`, regardless of local density.

A window cannot cover all links of a group larger than itself, so the links within each component are then counted
exactly, without materialising them. Core vectors, those within half the threshold angle of the centroid, are all
mutually linked and only need counting. Only non-core vectors are compared with the whole component, in tiles.
The cost is therefore O(distinct vectors) for a tight cluster and O(non-core * distinct vectors) for a loose one.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    floor,
    lit,
    nanvl,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from casemirror.llm.graph import find_local_components, find_connected_components
from casemirror.llm.vectors import (
    random_directions,
    select_valid_vectors,
    vector_matrix,
)
from casemirror.operators.joins import skew_join
from casemirror.operators.running import with_running_totals
from casemirror.scratch import materialize, scratch_folder

KEY_BITS = 62
INITIAL_PASSES = 2

SKETCH_COLUMNS = [f"sketch_{word}" for word in range(4)]
SKETCH_BITS = 64 * len(SKETCH_COLUMNS)

# False-negative rate of the sketch filter for a pair exactly at the threshold.
SKETCH_MISS_PROBABILITY = 1e-5

# Prevents rounding errors from placing a vector in a component's core.
CORE_MARGIN = 1e-9

# Prevents rounding errors from pruning a vector that could link to a component. In radians.
ANGLE_TOLERANCE = 1e-5

# Vectors with equal values in these columns form a bucket and are contiguous in a pass's sort order.
BUCKET_KEYS = ["dimensions", "pass", "prefix"]


@dataclass(frozen=True)
class PassSettings:
    """Each pass compares a vector with the next `window` vectors. A task handles `block_rows` rows, or one tile.

    The number of passes is chosen so that a pair exactly at the threshold is found with probability `recall`.
    """

    window: int = 256
    recall: float = 0.995
    block_rows: int = 2_048
    seed: int = 0

    def prefix_bits(self, n_vectors: int) -> float:
        """Return the key prefix length at which a bucket of uniformly distributed vectors fills a quarter window."""
        return math.log2(max(1, n_vectors / self.window)) + 2

    def passes(self, n_vectors: int, threshold: float) -> int:
        """Return the pass count for `recall`. Pairs in a bucket are compared by window or, on overflow, by tile."""
        collision_prob = min(
            0.99, (1 - math.acos(threshold) / math.pi) ** self.prefix_bits(n_vectors)
        )
        return math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))


def link_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    settings: PassSettings = PassSettings(),
) -> DataFrame:
    """Link vectors whose cosine similarity is at least `threshold`, with no false positives.

    Reads `vec_id` and `embedding` and ignores other columns. For each row, returns `vec_id`, `n_links` (number of
    direct neighbours), `component_id` (minimum id in the component) and `kept` (whether the row has that id).
    Rows dropped by `select_valid_vectors` have no links and are kept. Vectors of different dimensions never link.
    Identical vectors with different ids, detected by a 128-bit hash, are always linked. Rows with a duplicate id
    count as one vector and get the same result. An empty DataFrame produces no rows.
    """
    with scratch_folder(embeddings.sparkSession) as scratch:
        fingerprint = array(*[xxhash64(lit(seed), "vector") for seed in range(2)])
        vectors = materialize(
            select_valid_vectors(embeddings).withColumn("fingerprint", fingerprint),
            scratch,
        )
        linked = _cluster_and_count_links(vectors, threshold, settings, scratch)
        link_counts = skew_join(vectors, linked, ["fingerprint"], by="id").select(
            "id", "class_id", "n_links"
        )
        rows = embeddings.select(col("vec_id").cast("long").alias("id")).join(
            link_counts, "id", "left"
        )
        component_id = coalesce("class_id", "id")
        return materialize(
            rows.select(
                col("id").alias("vec_id"),
                coalesce("n_links", lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("id")).alias("kept"),
            )
        )


def _cluster_and_count_links(
    vectors: DataFrame, threshold: float, settings: PassSettings, folder: str
) -> DataFrame:
    """Return the `fingerprint`, `class_id` and per-copy `n_links` of each vector with duplicates or other links."""
    grouped = vectors.groupBy("fingerprint", "vector", "dimensions")
    distinct = materialize(
        grouped.agg(F.min("id").alias("id"), count("*").alias("copies")), folder
    )
    clusters = _cluster_vectors(
        distinct.select("id", "vector", "dimensions"), threshold, settings, folder
    )
    members = materialize(distinct.drop("fingerprint").join(clusters, "id"), folder)
    counts = distinct.join(
        _count_links(members, threshold, settings.block_rows, folder), "id", "left"
    )
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    linked = counts.select(
        "fingerprint",
        coalesce("class_id", "id").alias("class_id"),
        n_links.alias("n_links"),
    )
    return materialize(linked.filter("n_links > 0"), folder)


def _cluster_vectors(
    vectors: DataFrame, threshold: float, settings: PassSettings, folder: str
) -> DataFrame:
    """Return the `id` and `class_id` of vectors linked by window comparisons, or by tiles in dense regions."""
    ranked = _ranks(vectors, threshold, settings, folder)
    clusters = _cluster_by_windows(vectors, ranked, threshold, settings, folder)
    large_clusters = (
        clusters.groupBy("class_id")
        .agg((count("*") > settings.window).alias("large"))
        .filter("large")
    )
    flagged = materialize(
        skew_join(
            clusters, materialize(large_clusters, folder), ["class_id"], "left", by="id"
        ),
        folder,
    )
    clustered = vectors.join(flagged, "id", "left").withColumn(
        "class_id", coalesce("class_id", "id")
    )
    clustered = clustered.fillna(False, ["large"])

    large_buckets = (
        ranked.groupBy(*BUCKET_KEYS)
        .count()
        .filter(col("count") > settings.window)
        .select(*BUCKET_KEYS)
    )
    candidates = skew_join(
        ranked.select("id", *BUCKET_KEYS),
        materialize(large_buckets, folder),
        BUCKET_KEYS,
        by="id",
    )
    candidates = materialize(
        candidates.join(flagged.filter("large"), "id", "left_anti"), folder
    )
    bucket_links = _find_links_in_buckets(
        candidates, clustered, threshold, settings.block_rows
    )
    large_cluster_links = _find_links_to_large_clusters(
        clustered, threshold, settings.block_rows, folder
    )
    missed_links = materialize(bucket_links.unionByName(large_cluster_links), folder)
    if missed_links.isEmpty():
        return clusters
    return find_connected_components(
        missed_links.unionByName(clusters.selectExpr("id AS a", "class_id AS b")),
        folder,
    )


def _cluster_by_windows(
    vectors: DataFrame,
    ranked: DataFrame,
    threshold: float,
    settings: PassSettings,
    folder: str,
) -> DataFrame:
    """Return the `id` and `class_id` of vectors connected by verified pairs from any pass."""
    window, seed = settings.window, settings.seed
    assignments = _places(ranked, settings)
    sketch_schema = ", ".join(f"{name} long" for name in ["id", *SKETCH_COLUMNS])
    sketches = materialize(
        vectors.mapInArrow(
            lambda batches: _compute_sketches(batches, seed), sketch_schema
        ),
        folder,
    )
    max_distance = _max_hamming_distance(threshold)

    def find_links(
        pass_assignments: DataFrame, clustered_sketches: DataFrame
    ) -> DataFrame:
        grouped = (
            pass_assignments.drop("pass")
            .join(clustered_sketches, "id")
            .groupBy("block")
        )
        candidates = grouped.applyInArrow(
            lambda rows: _filter_candidates(rows, window, max_distance),
            "id long, rank long, block long",
        )
        blocks = (
            materialize(candidates, folder)
            .join(vectors, "id")
            .groupBy("block", "dimensions")
        )
        return blocks.applyInArrow(
            lambda block: _compare_windows(block, window, threshold), "a long, b long"
        )

    is_initial_pass = col("pass") < INITIAL_PASSES
    unclustered = sketches.withColumn("class_id", lit(None).cast("long"))
    clusters = find_connected_components(
        find_links(assignments.filter(is_initial_pass), unclustered), folder
    )
    new_links = find_links(
        assignments.filter(~is_initial_pass), sketches.join(clusters, "id", "left")
    )
    return find_connected_components(
        new_links.unionByName(clusters.selectExpr("id AS a", "class_id AS b")), folder
    )


def _ranks(
    vectors: DataFrame, threshold: float, settings: PassSettings, folder: str
) -> DataFrame:
    """Return the `rank` and `BUCKET_KEYS` of each `id` in each pass. Only the keys are sorted, not the vectors."""
    n_vectors = vectors.count()
    n_passes = settings.passes(n_vectors, threshold)
    keys = vectors.mapInArrow(
        lambda batches: _compute_sort_keys(batches, n_passes, settings.seed),
        "dimensions int, pass int, key long, id long",
    )
    ranked = with_running_totals(
        keys.withColumn("one", lit(1)), keys.columns, folder, rank="one"
    )
    return ranked.withColumn(
        "prefix", shiftright("key", KEY_BITS - int(settings.prefix_bits(n_vectors)))
    )


def _places(ranked: DataFrame, settings: PassSettings) -> DataFrame:
    """Assign each (`id`, `pass`, `rank`) row to every `block` that needs it."""
    # Replicate a block's leading rows to the previous block, whose trailing windows overlap them.
    own_block, first_block = (
        floor((col("rank") - lag) / settings.block_rows) for lag in (0, settings.window)
    )
    block = explode(sequence(first_block, own_block)).alias("block")
    return ranked.select("id", "pass", "rank", block).filter("block >= 0")


def _split_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split each batch by vector dimension and yield each group with its matrix."""
    for batch in batches:
        for dimensions in batch["dimensions"].unique():
            group = batch.filter(pc.equal(batch["dimensions"], dimensions))
            yield group, vector_matrix(group["vector"])[0]


def _compute_sort_keys(
    batches: Iterator[pa.RecordBatch], n_passes: int, seed: int
) -> Iterator[pa.RecordBatch]:
    bit_values = 1 << np.arange(KEY_BITS)[::-1]
    for batch, rows in _split_by_dimension(batches):
        for pass_id in range(n_passes):
            keys = (
                rows @ random_directions(rows.shape[1], KEY_BITS, (seed, pass_id)) > 0
            ) @ bit_values
            pass_ids = np.full(len(batch), pass_id, np.int32)
            yield pa.record_batch(
                {
                    "dimensions": batch["dimensions"],
                    "pass": pass_ids,
                    "key": keys,
                    "id": batch["id"],
                }
            )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Compute sign sketches from projections no sort key uses, so sort neighbours do not match by construction."""
    for batch, rows in _split_by_dimension(batches):
        signs = rows @ random_directions(rows.shape[1], SKETCH_BITS, (seed, 0, 1)) > 0
        words = np.packbits(signs, axis=1).view(np.int64)
        yield pa.record_batch(
            {"id": batch["id"], **dict(zip(SKETCH_COLUMNS, words.T, strict=True))}
        )


def _max_hamming_distance(threshold: float) -> int:
    """Return the sketch distance cutoff: a binomial quantile, since each bit differs with probability angle / pi."""
    p = math.acos(threshold) / math.pi
    pmf = [
        math.comb(SKETCH_BITS, n) * p**n * (1 - p) ** (SKETCH_BITS - n)
        for n in range(SKETCH_BITS + 1)
    ]
    return int(np.searchsorted(np.cumsum(pmf), 1 - SKETCH_MISS_PROBABILITY))


def _filter_candidates(block: pa.Table, window: int, max_distance: int) -> pa.Table:
    """Keep the rows with a similar sketch from another cluster within `window` rows in either direction."""
    block = block.sort_by("rank")
    distances = np.zeros((len(block), window), np.uint16)
    for word in (block[name].to_numpy().view(np.uint64) for name in SKETCH_COLUMNS):
        distances += np.bitwise_count(
            word[:, None] ^ sliding_window_view(np.pad(word[1:], (0, window)), window)
        )
    left_idx, gap = np.nonzero(distances <= max_distance)
    pairs = np.column_stack([left_idx, left_idx + gap + 1])
    pairs = pairs[pairs[:, 1] < len(block)]
    cluster_ids = pc.coalesce(block["class_id"], block["id"]).to_numpy()[pairs]
    return block.select(["id", "rank", "block"]).take(
        np.unique(pairs[cluster_ids[:, 0] != cluster_ids[:, 1]])
    )


def _compare_windows(block: pa.Table, window: int, threshold: float) -> pa.Table:
    """Compare each vector with the next `window` vectors, and reduce the matches to one link per vector."""
    block = block.sort_by("rank")
    ids = block["id"].to_numpy()
    rows, norms = vector_matrix(block["vector"])
    pairs = []
    for start in range(0, len(ids), window):
        left = slice(start, start + window)
        right = slice(start, start + 2 * window)
        cosines = rows[left] @ rows[right].T / np.outer(norms[left], norms[right])
        matches = np.argwhere(cosines >= threshold) + start
        gap = matches[:, 1] - matches[:, 0]
        pairs.append(matches[(gap > 0) & (gap <= window)])
    roots = ids[find_local_components(len(ids), *np.concatenate(pairs).T)]
    return pa.table({"a": ids, "b": roots}).filter(ids != roots)


def _find_links_in_buckets(
    candidates: DataFrame, clustered: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Find links (`a`, `b`) between clusters by comparing all pairs of `candidates` within each bucket."""
    size = col("count")
    with_sizes = skew_join(
        candidates,
        candidates.groupBy(*BUCKET_KEYS).count().filter(size > 1),
        BUCKET_KEYS,
        by="id",
    )
    members = with_sizes.join(clustered.select("id", "class_id", "vector"), "id")
    tiles = _build_tiles(members, size, members, size, tile_rows).filter(
        col("row") <= col("column")
    )
    return tiles.groupBy(*BUCKET_KEYS, "row", "column").applyInArrow(
        lambda tile: _link_tile(tile, threshold), "a long, b long"
    )


def _find_links_to_large_clusters(
    clustered: DataFrame, threshold: float, tile_rows: int, folder: str
) -> DataFrame:
    """Find links (`a`, `b`) connecting each `large` cluster to every cluster linked to one of its members.

    Two linked vectors' angles to any centroid differ by at most the threshold angle, so other pairs are pruned.
    """
    radius = math.acos(threshold) + ANGLE_TOLERANCE
    members = materialize(clustered.filter("large"), folder)
    # Fall back to an arbitrary centroid if the members' directions cancel out or their norms are out of range.
    centroid = when(exists("centre", lambda x: x != 0), col("centre"))
    centroids = _compute_centroids(members).withColumn(
        "centre", centroid.otherwise(array_repeat(lit(1.0), F.size("centre")))
    )
    centroids = materialize(centroids, folder)
    with_centroids = skew_join(members, centroids, ["class_id"], by="id")
    inside = materialize(
        with_centroids.mapInArrow(
            _compute_centroid_angles, "id long, target long, angle double"
        ),
        folder,
    )

    limits = inside.groupBy(col("target").alias("class_id")).agg(
        (F.max("angle") + radius).alias("limit")
    )
    targets = centroids.join(limits, "class_id")
    targets = targets.selectExpr(
        "class_id AS id", "centre AS vector", "size(centre) AS dimensions", "limit"
    )
    centroid_tiles = _build_tiles(
        clustered, lit(clustered.count()), targets, lit(centroids.count()), tile_rows
    )
    outside = centroid_tiles.groupBy("dimensions", "row", "column").applyInArrow(
        _filter_near_centroids, inside.schema
    )
    outside = materialize(outside, folder)

    nearest = outside.groupBy("target").agg(
        F.min("angle").alias("nearest"), count("*").alias("n_outside")
    )
    inside = skew_join(inside, nearest, ["target"], by="id").filter(
        col("angle") >= col("nearest") - radius
    )
    sizes = materialize(
        inside.groupBy("target", "n_outside").agg(count("*").alias("n_inside")), folder
    )
    rows, columns = (
        skew_join(side.select("id", "target"), sizes, ["target"], by="id").join(
            source, "id"
        )
        for side, source in ((outside, clustered), (inside, members))
    )
    tiles = _build_tiles(
        rows, col("n_outside"), columns, col("n_inside"), tile_rows
    ).groupBy("target", "row", "column")
    return tiles.applyInArrow(
        lambda tile: _link_tile(tile, threshold), "a long, b long"
    )


def _compute_centroid_angles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, rows in _split_by_dimension(batches):
        centroids, norms = vector_matrix(batch["centre"])
        cosines = (rows * centroids).sum(axis=1) / (
            np.linalg.norm(rows, axis=1) * norms
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "target": batch["class_id"],
                "angle": np.arccos(cosines.clip(-1, 1)),
            }
        )


def _filter_near_centroids(tile: pa.Table) -> pa.Table:
    """Keep rows within the `limit` of another cluster's centroid. Of two large clusters, the lower id is `target`."""
    rows, centroids, cosines = _compute_tile_cosines(tile)
    angles = np.arccos(cosines.clip(-1, 1))
    targets = centroids["id"].to_numpy()
    is_eligible = ~rows["large"].to_numpy()[:, None] | (
        rows["class_id"].to_numpy()[:, None] > targets
    )
    row_idx, col_idx = np.nonzero(
        is_eligible & (angles <= centroids["limit"].to_numpy())
    )
    return pa.table(
        {
            "id": rows["id"].take(row_idx),
            "target": targets[col_idx],
            "angle": angles[row_idx, col_idx],
        }
    )


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare the tile's rows with its columns, and reduce the matches to one link per cluster."""
    rows, columns, cosines = _compute_tile_cosines(tile)
    cluster_ids, nodes = np.unique(
        pa.concat_tables([rows, columns])["class_id"].to_numpy(), return_inverse=True
    )
    row_idx, col_idx = np.nonzero(cosines >= threshold)
    roots = cluster_ids[
        find_local_components(
            len(cluster_ids), nodes[row_idx], nodes[len(rows) + col_idx]
        )
    ]
    return pa.table({"a": cluster_ids, "b": roots}).filter(cluster_ids != roots)


def _build_tiles(
    rows: DataFrame,
    n_rows: Column,
    columns: DataFrame,
    n_columns: Column,
    tile_rows: int,
) -> DataFrame:
    """Replicate and union both sides, tagged by `is_row`, so each cross pair shares one (`row`, `column`) tile."""

    def assign_tile(size: Column) -> Column:
        return pmod(xxhash64("id"), ceil(size / tile_rows))

    def explode_tiles(size: Column) -> Column:
        return explode(sequence(lit(0), ceil(size / tile_rows) - 1))

    rows = rows.filter(n_columns > 0).select(
        "*", assign_tile(n_rows).alias("row"), explode_tiles(n_columns).alias("column")
    )
    columns = columns.filter(n_rows > 0).select(
        "*", explode_tiles(n_rows).alias("row"), assign_tile(n_columns).alias("column")
    )
    rows = rows.withColumn("is_row", lit(True))
    columns = columns.withColumn("is_row", lit(False))
    return rows.unionByName(columns, allowMissingColumns=True)


def _compute_tile_cosines(tile: pa.Table) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """Return the tile's rows, its columns, and their cosine similarity matrix."""
    rows = tile.filter(tile["is_row"])
    columns = tile.filter(pc.invert(tile["is_row"]))
    if not (len(rows) and len(columns)):
        return rows, columns, np.zeros((len(rows), len(columns)))
    (left, left_norms), (right, right_norms) = vector_matrix(
        rows["vector"]
    ), vector_matrix(columns["vector"])
    return rows, columns, left @ right.T / np.outer(left_norms, right_norms)


def _count_links(
    members: DataFrame, threshold: float, tile_rows: int, folder: str
) -> DataFrame:
    """Return each component member's `id`, `class_id` and exact `n_links`, weighting neighbours by their `copies`."""
    half_angle_cosine = math.sqrt((1 + threshold) / 2)
    is_core = coalesce(
        _cosine("vector", "centre") >= half_angle_cosine + CORE_MARGIN, lit(False)
    )
    with_centroids = skew_join(
        members, _compute_centroids(members), ["class_id"], by="id"
    )
    members = materialize(
        with_centroids.select(
            "id", "class_id", "vector", "copies", is_core.alias("core")
        ),
        folder,
    )
    sizes = members.groupBy("class_id").agg(
        count("*").alias("n_all"),
        count_if("core").alias("n_core"),
        F.sum(when(col("core"), col("copies"))).alias("core_copies"),
    )
    members = skew_join(members, sizes, ["class_id"], by="id")
    n_all = col("n_all")
    n_non_core = col("n_all") - col("n_core")
    tiles = _build_tiles(
        members.filter(~col("core")), n_non_core, members, n_all, tile_rows
    )
    tile_counts = tiles.groupBy("class_id", "row", "column").applyInArrow(
        lambda rows: _count_links_in_tile(rows, threshold),
        "id long, class_id long, n_links long",
    )
    core_counts = members.filter("core").selectExpr(
        "id", "class_id", "core_copies - copies AS n_links"
    )
    return (
        tile_counts.unionByName(core_counts)
        .groupBy("id", "class_id")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Sum each component's unit vectors. The choice of centroid affects only performance, not the link counts."""
    with_norms = members.withColumn("norm", sqrt(_dot("vector", "vector")))
    elements = with_norms.select(
        "class_id", "norm", posexplode("vector").alias("axis", "value")
    )
    sums = elements.groupBy("class_id", "axis").agg(
        F.sum(try_divide("value", "norm")).alias("value")
    )
    sorted_by_axis = array_sort(collect_list(struct("axis", "value")))
    return sums.groupBy("class_id").agg(sorted_by_axis["value"].alias("centre"))


def _dot(left: str, right: str) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x.cast("double") * y),
        lit(0.0),
        lambda acc, x: acc + x,
    )


def _cosine(left: str, right: str) -> Column:
    """Return the cosine similarity, or null where it is undefined or out of range for doubles."""
    return nanvl(
        try_divide(_dot(left, right), sqrt(_dot(left, left) * _dot(right, right))),
        lit(None),
    )


def _count_links_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Count links for the tile's non-core rows and for its core columns, which never appear as rows."""
    rows, columns, cosines = _compute_tile_cosines(tile)
    adjacency = (rows["id"].to_numpy()[:, None] != columns["id"].to_numpy()) & (
        cosines >= threshold
    )
    row_counts = np.einsum("rc,c->r", adjacency, columns["copies"].to_numpy())
    column_counts = np.einsum("rc,r->c", adjacency, rows["copies"].to_numpy())
    counts = np.concatenate([row_counts, column_counts * columns["core"].to_numpy()])
    return (
        pa.concat_tables([rows, columns])
        .select(["id", "class_id"])
        .append_column("n_links", [counts])
    )
