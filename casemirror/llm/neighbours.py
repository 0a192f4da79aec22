"""Approximate nearest neighbour search by collision counting (query-aware LSH; Huang et al., VLDB 2015).

The index holds one sorted array per random projection of the unit vectors. A search centres a window on the query in
every array and widens all windows incrementally, which emulates rehashing with wider buckets (virtual rehashing). A
vector that falls in enough windows becomes a candidate and is scored by exact cosine similarity. The search stops
once the k-th best candidate is within the current search radius.

Spark partitions the vectors by region (see `regions`) into shards of bounded size, then indexes and materializes each
shard once. A query first probes one shard of its own region. The distance to its k-th neighbour there is used to prune
more distant regions and to bound the search radius in the other shards. Unclustered data gets no benefit from pruning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    xxhash64,
    zeroifnull,
)

from casemirror.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from casemirror.llm.regions import ROWS_PER_BATCH, Regions
from casemirror.llm.shingles import mix_hashes
from casemirror.llm.vectors import (
    random_directions,
    select_valid_vectors,
    vector_matrix,
)
from casemirror.operators.joins import skew_join
from casemirror.scratch import materialize, scratch_folder

SHARD_KEYS = ["dimensions", "shard"]

# Approximate number of sampled vectors used to fit each region.
SAMPLES_PER_REGION = 16

# Upper bound on the floating-point underestimate of a distance derived from cosine similarity.
ROUNDING_TOLERANCE = 1e-6

# When a step adds more than this fraction of the sorted arrays, range-checking each vector's positions is faster
# than counting the new entries.
WIDE_STEP = 1 / 20


@dataclass(frozen=True)
class SearchSettings:
    """Settings for building and searching the index.

    Each window spans `window_width` times the search radius, which starts at `first_radius` and grows by a factor
    of `growth`. `recall` is the minimum probability that a vector within the radius reaches the collision threshold.
    Most neighbours are closer than the final radius, so actual recall is higher. Regions are fitted on a sample capped
    at roughly `sample_components` vector components and `sample_rows` vectors, but every vector is indexed.
    """

    projections: int = 128
    window_width: float = 2.719
    first_radius: float = 0.25
    growth: float = 1.15
    recall: float = 0.9
    shard_rows: int = 16_384
    block_queries: int = 16_384
    sample_rows: int = 65_536
    sample_components: int = 2**22
    seed: int = 0

    def collision_threshold(self) -> int:
        """Return the number of windows a vector must fall in to become a candidate."""
        prob = 2 * NormalDist().cdf(self.window_width / 2) - 1
        collision_dist = NormalDist(
            self.projections * prob, math.sqrt(self.projections * prob * (1 - prob))
        )
        return max(1, math.floor(collision_dist.inv_cdf(1 - self.recall)))


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each query.

    The output has `query_id`, a 1-based `rank`, `vec_id` and the exact cosine similarity `score`. Both inputs need
    `vec_id` and `embedding`; other columns are ignored. A query never matches its own id, gets all candidates if there
    are fewer than `k`, and is compared only with vectors of the same dimensionality. Ties go to the smaller id. Rows
    dropped by `select_valid_vectors` are excluded from both inputs, ids are deduplicated, and empty input returns no
    rows.
    """
    with scratch_folder(embeddings.sparkSession) as scratch:
        # Among identical vectors only the k smallest ids can be returned. Keep one more in case the query is one of them.
        dup_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
        vectors = (
            select_valid_vectors(embeddings)
            .withColumn("copy", dup_rank)
            .where(col("copy") <= k + 1)
            .drop("copy")
        )
        vectors, query_vectors = materialize(vectors, scratch), materialize(
            select_valid_vectors(queries), scratch
        )
        layout = _ShardLayout(vectors, settings)
        sharded = layout.at_home(vectors)
        index = sharded.groupBy(SHARD_KEYS).applyInArrow(
            lambda shard: _index_shard(shard, settings),
            f"{sharded.schema.toDDL()}, members binary",
        )
        index = materialize(index, scratch)

        initial_hits = _search(
            index,
            layout.at_home(query_vectors).withColumn("within", lit(math.inf)),
            k,
            settings,
            scratch,
        )
        initial_hits = materialize(_select_top_k(initial_hits, k), scratch)
        distance = sqrt(greatest(2 - 2 * col("score"), lit(0))) + ROUNDING_TOLERANCE
        bounds = initial_hits.where(col("rank") == k).select(
            col("query_id").alias("id"), distance.alias("within")
        )
        bounded_queries = query_vectors.join(bounds, "id", "left").fillna(
            math.inf, ["within"]
        )
        extra_hits = _search(
            index, layout.elsewhere(bounded_queries), k, settings, scratch
        )
        return materialize(
            _select_top_k(initial_hits.drop("rank").unionByName(extra_hits), k)
        )


class _ShardLayout:
    """Region-to-shard mapping for each dimensionality. Small regions share a shard and large ones span several.

    Vectors whose dimensionality is missing from the sample form a single region.
    """

    def __init__(self, vectors: DataFrame, settings: SearchSettings):
        n_rows, n_components = vectors.agg(
            count("*"), zeroifnull(F.sum("dimensions"))
        ).first()
        sample_modulus = (
            max(
                n_rows // settings.sample_rows,
                n_components // settings.sample_components,
            )
            + 1
        )
        id_hash = xxhash64("id", lit(settings.seed))
        sample = (
            vectors.withColumn("draw", id_hash)
            .where(id_hash % sample_modulus == 0)
            .toArrow()
            .sort_by("draw")
        )
        self._regions = {
            unit_vecs.shape[1]: Regions.fit(
                unit_vecs,
                min(len(unit_vecs) // SAMPLES_PER_REGION, 2 * math.isqrt(n_rows)) + 1,
            )
            for _, unit_vecs in _split_by_dimensions(sample)
        }
        self._shards = {}
        assigned = vectors.mapInArrow(self._homes, "dimensions int, region long")
        for dimensions, counts in (
            assigned.groupBy(assigned.columns)
            .count()
            .toArrow()
            .to_pandas()
            .groupby("dimensions")
        ):
            sizes = np.bincount(
                counts["region"],
                counts["count"],
                len(self._regions_of(dimensions).centres),
            )
            first_shard, n_shards = (
                rows.astype(np.int64) // settings.shard_rows
                for rows in (lengths_to_offsets(sizes)[:-1], sizes)
            )
            self._shards[dimensions] = first_shard, n_shards.clip(1)

    def at_home(self, vectors: DataFrame) -> DataFrame:
        """Assign each vector a primary `shard` in its own region."""
        return vectors.mapInArrow(
            lambda batches: self._deal(batches, True),
            f"{vectors.schema.toDDL()}, shard long",
        )

    def elsewhere(self, vectors: DataFrame) -> DataFrame:
        """Replicate each vector to every non-primary `shard` that may hold a neighbour inside its `within` radius."""
        return vectors.mapInArrow(
            lambda batches: self._deal(batches, False),
            f"{vectors.schema.toDDL()}, shard long",
        )

    def _deal(
        self, batches: Iterator[pa.RecordBatch], to_primary: bool
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, ROWS_PER_BATCH)
            for batch in batches
            for start in range(0, len(batch), ROWS_PER_BATCH)
        )
        for rows, unit_vecs in (
            group for chunk in chunks for group in _split_by_dimensions(chunk)
        ):
            if unit_vecs.shape[1] not in self._shards:
                continue
            regions, (first_shard, n_shards) = (
                self._regions_of(unit_vecs.shape[1]),
                self._shards[unit_vecs.shape[1]],
            )
            region_ids = regions.homes(unit_vecs)
            hashes = mix_hashes(rows["id"].to_numpy().view(np.uint64)).view(np.int64)
            primary_shards = first_shard[region_ids] + hashes % n_shards[region_ids]
            if to_primary:
                yield rows.append_column("shard", pa.array(primary_shards))
                continue
            for row, nearby in enumerate(
                regions.within(unit_vecs, rows["within"].to_numpy())
            ):
                other_shards = np.setdiff1d(
                    concat_ranges(first_shard[nearby], n_shards[nearby]),
                    primary_shards[row],
                )
                yield rows.take(np.full(len(other_shards), row)).append_column(
                    "shard", pa.array(other_shards)
                )

    def _homes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, unit_vecs in (
            group for batch in batches for group in _split_by_dimensions(batch)
        ):
            region_ids = self._regions_of(unit_vecs.shape[1]).homes(unit_vecs)
            yield pa.record_batch(
                {"dimensions": rows["dimensions"], "region": region_ids}
            )

    def _regions_of(self, dimensions: int) -> Regions:
        return self._regions.get(dimensions) or Regions(np.eye(1, dimensions))


def _split_by_dimensions(
    vectors: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[pa.Table | pa.RecordBatch, np.ndarray]]:
    """Group rows by dimensionality and yield each group with its unit vectors."""
    for dimensions in vectors["dimensions"].unique():
        rows = vectors.filter(pc.equal(vectors["dimensions"], dimensions))
        matrix, norms = vector_matrix(rows["vector"])
        yield rows, matrix / norms[:, None]


def _search(
    index: DataFrame, visits: DataFrame, k: int, settings: SearchSettings, folder: str
) -> DataFrame:
    """Return the top `k` per query-shard pair in `visits`, splitting a shard's queries into blocks of bounded size."""
    visits = materialize(visits, folder)
    block_counts = visits.groupBy(SHARD_KEYS).agg(
        ceil(count("*") / settings.block_queries).alias("blocks")
    )
    block_counts = materialize(block_counts, folder)
    shards, blocks = (
        skew_join(df, block_counts, SHARD_KEYS, by="id") for df in (index, visits)
    )
    shards = shards.withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    ).drop("blocks")
    blocks = blocks.withColumn("block", pmod(xxhash64("id"), "blocks")).drop("blocks")
    cogrouped = shards.groupBy(*SHARD_KEYS, "block").cogroup(
        blocks.groupBy(*SHARD_KEYS, "block")
    )
    return cogrouped.applyInArrow(
        lambda shard, block: _search_shard(shard, block, k, settings),
        "query_id long, vec_id long, score double",
    )


def _select_top_k(found: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


class CollisionIndex:
    """Sorted random projections of one shard. Pass a precomputed `order` (one row per projection) to skip sorting."""

    def __init__(
        self,
        ids: np.ndarray,
        rows: np.ndarray,
        norms: np.ndarray,
        settings: SearchSettings,
        order: np.ndarray | None = None,
    ):
        self._ids = ids
        self._rows = rows
        self._norms = norms
        self._settings = settings
        self._threshold = settings.collision_threshold()
        self._directions = random_directions(
            rows.shape[1], settings.projections, settings.seed
        )
        projected = self._directions.T @ (rows.T / norms)
        self.order = (
            np.argsort(projected, axis=1).astype(np.min_scalar_type(len(ids)))
            if order is None
            else order
        )

        # Shift the arrays into disjoint value ranges and concatenate them, so one binary search covers all windows.
        self._widest = 2 * np.linalg.norm(self._directions, axis=0).max() + 1
        self._shifts = np.arange(settings.projections) * 3 * self._widest
        self._sorted = (
            np.take_along_axis(projected, self.order, axis=1) + self._shifts[:, None]
        ).ravel()
        self._members = self.order.ravel()
        self._places = np.empty(self.order.shape, self.order.dtype)
        np.put_along_axis(
            self._places,
            self.order,
            np.arange(len(ids), dtype=self.order.dtype),
            axis=1,
        )

    def verified(
        self,
        query: np.ndarray,
        norm: float,
        query_id: int,
        k: int,
        max_distance: float = math.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search for the `k` nearest within `max_distance` and return every candidate's id and cosine similarity."""
        centres = query @ self._directions / norm + self._shifts
        low = high = np.searchsorted(self._sorted, centres)
        collisions = np.zeros(len(self._ids), np.int64)
        unscored = self._ids != query_id
        ids, scores = self._ids[:0], np.empty(0)
        radius = (
            self._settings.first_radius if max_distance == math.inf else max_distance
        )
        while unscored.any():
            half_width = min(radius * self._settings.window_width / 2, self._widest)
            new_low, new_high = np.searchsorted(
                self._sorted, [centres - half_width, centres + half_width]
            )
            starts = np.concatenate([new_low, high])
            ends = np.concatenate([low, new_high])
            if (ends - starts).sum() > WIDE_STEP * len(self._members):
                collisions = self._count_by_places(new_low, new_high)
            else:
                collisions = collisions + self._count(starts, ends)
            low, high = new_low, new_high

            candidates = np.flatnonzero(unscored & (collisions >= self._threshold))
            unscored[candidates] = False
            ids = np.append(ids, self._ids[candidates])
            scores = np.append(
                scores,
                (self._rows[candidates] * query).sum(axis=1)
                / (self._norms[candidates] * norm),
            )

            kth_distance = (
                math.sqrt(max(0, 2 - 2 * np.partition(scores, -k)[-k]))
                if len(scores) >= k
                else math.inf
            )
            max_distance = min(max_distance, kth_distance)
            if max_distance <= radius:
                break

            # Collision counts grow at most in proportion to the radius, so skip radii that cannot add a candidate.
            required_growth = self._threshold / collisions.max(
                initial=self._threshold // 2 + 1, where=unscored
            )
            radius = min(
                radius * max(self._settings.growth, required_growth), max_distance
            )
        return ids, scores

    def _count(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count each vector's occurrences in the given ranges of the sorted arrays."""
        slices = [
            self._members[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]
        return np.bincount(np.concatenate(slices), minlength=len(self._ids))

    def _count_by_places(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count collisions by checking each vector's position against one range per sorted array.

        Positions are unsigned, so the offset of a position before the range wraps around and falls past its end.
        """
        local_starts = starts - np.arange(len(starts)) * len(self._ids)
        local_starts, widths = (
            column.astype(self._places.dtype)[:, None]
            for column in (local_starts, ends - starts)
        )
        in_window = self._places - local_starts < widths
        return in_window.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(len(starts))
        )


def _index_shard(shard: pa.Table, settings: SearchSettings) -> pa.Table:
    """Sort the shard by id and add `members`, where row `i` holds the `i`-th vector index of every sorted array."""
    shard = shard.sort_by("id")
    members = CollisionIndex(
        shard["id"].to_numpy(), *vector_matrix(shard["vector"]), settings
    ).order.T
    return shard.append_column(
        "members",
        to_binary_array(members, np.arange(len(shard) + 1) * members[0].nbytes),
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, settings: SearchSettings
) -> pa.Table:
    query_ids = []
    neighbour_ids = []
    neighbour_scores = []
    if len(shard) and len(block):
        shard = shard.sort_by("id")
        order = (
            flatten_bytes(shard["members"])[0]
            .view(np.min_scalar_type(len(shard)))
            .reshape(len(shard), -1)
            .T
        )
        index = CollisionIndex(
            shard["id"].to_numpy(), *vector_matrix(shard["vector"]), settings, order
        )
        queries = (
            block["id"].to_pylist(),
            *vector_matrix(block["vector"]),
            block["within"].to_pylist(),
        )
        for query_id, query, norm, max_distance in zip(*queries, strict=True):
            ids, scores = index.verified(query, norm, query_id, k, max_distance)
            top_k = np.lexsort([ids, -scores])[:k]
            query_ids += [query_id] * len(top_k)
            neighbour_ids += ids[top_k].tolist()
            neighbour_scores += scores[top_k].tolist()
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.table([query_ids, neighbour_ids, neighbour_scores], schema=schema)
