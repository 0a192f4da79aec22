"""Near-duplicate text detection using weighted MinHash.

Texts are TF-IDF weighted sets of word shingles (see `shingles`). Two texts are a candidate pair if their consistent
weighted samples match in a whole LSH band, and are linked if their exact weighted Jaccard similarity meets the
threshold. Shingles unique to one text can never match, so they are sampled as a single element, which does not affect
similarity. A text with too much weight in unique shingles cannot meet the threshold and is not sampled at all.

Candidate pairs are never materialized, and buckets are not capped. Texts are partitioned into cells of bounded size,
and candidates are verified within or between cells, unless they are already connected:

1. Texts are assigned to cells by anchor, a shingle that similar texts tend to share. Each cell is verified on its own,
   together with the anchor's representative text. Texts connected to the representative are marked `settled` and need
   no further comparison with each other.
2. Unsettled texts are reassigned to separate cells. Each text is then compared only against cells that contain one of
   its unresolved candidates.

A cluster of close duplicates therefore takes linear time. Only unlinked outliers are compared with the whole cluster.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from casemirror.llm.batches import flatten_lists, lengths_to_offsets, concat_ranges
from casemirror.llm.graph import find_connected_components
from casemirror.llm.shingles import TOLERANCE, mix_hashes, weighted_shingles
from casemirror.llm.weighted_minhash import WeightedSampler
from casemirror.operators.hot_keys import HotKeys
from casemirror.operators.joins import skew_join
from casemirror.scratch import materialize, scratch_folder

# A text's load on a cell is its shingle count, floored at this value to also bound the number of texts per cell.
MIN_LOAD = 400


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH settings. With 20 bands of 5 rows, a pair of similarity 0.8 is a candidate with probability 0.9996."""

    shingle_words: int = 5
    bands: int = 20
    band_rows: int = 5
    cell_shingles: int = 400_000
    seed: int = 0


def near_duplicate_classes(
    documents: DataFrame,
    threshold: float = 0.8,
    settings: MinHashSettings = MinHashSettings(),
) -> DataFrame:
    """Cluster exact and near duplicates transitively, returning `doc_id`, `class_id` and `kept` for each row.

    `class_id` is the minimum id in the cluster. Texts are compared in full. Identical texts always share a class and
    count once towards document frequencies. Null is treated as empty text, and a text without words has no near
    duplicates. Rows with the same id get the same class, which merges the duplicates of all their texts. Rows with a
    null id are excluded from matching: they have no class and are kept. The threshold is inclusive. Other columns are
    ignored, and an empty DataFrame yields no rows.
    """
    text = coalesce("text", lit(""))
    rows = documents.select(
        col("doc_id").cast("long").alias("id"),
        text.alias("text"),
        unhex(sha2(text, 256)).alias("fingerprint"),
    )
    with scratch_folder(documents.sparkSession) as scratch_dir:
        members = materialize(
            rows.select("id", "fingerprint", octet_length("text").alias("bytes")),
            scratch_dir,
        )
        distinct = (
            members.dropna()
            .groupBy("fingerprint", "bytes")
            .agg(F.min("id").alias("b"), count("*").alias("n"))
        )
        distinct = materialize(distinct, scratch_dir)
        n_texts, text_bytes = distinct.agg(count("*"), F.sum("bytes")).fillna(0).first()
        duplicated = distinct.filter("n > 1").select("fingerprint", "b")
        exact_edges = skew_join(
            members.dropna(), duplicated, ["fingerprint"], by="id"
        ).select(col("id").alias("a"), "b")

        sampled = weighted_shingles(
            rows.dropna(subset="id"),
            n_texts,
            text_bytes,
            settings.shingle_words,
            least_shared=threshold,
            extend=partial(
                _add_band_keys,
                sampler=WeightedSampler(
                    settings.bands, settings.band_rows, settings.seed
                ),
            ),
            extension="bands array<long>",
        )
        sampled = materialize(
            sampled.withColumn("load", greatest(size("shingles"), lit(MIN_LOAD))),
            scratch_dir,
        )
        near_edges = _build_verified_edges(
            sampled, threshold, settings.cell_shingles, scratch_dir
        )

        classes = members.join(
            find_connected_components(exact_edges.unionByName(near_edges), scratch_dir),
            "id",
            "left",
        )
        class_id = coalesce("class_id", "id")
        is_canonical = class_id.eqNullSafe(col("id"))
        return materialize(
            classes.select(
                col("id").alias("doc_id"),
                class_id.alias("class_id"),
                is_canonical.alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    settings: MinHashSettings = MinHashSettings(),
) -> DataFrame:
    """Return the rows kept by `near_duplicate_classes`, with all columns. For duplicate ids, keep the maximum row."""
    classes = near_duplicate_classes(documents, threshold, settings).filter(
        col("doc_id").isNotNull()
    )
    id_counts = classes.groupBy("doc_id", "kept").count()
    affected_ids = materialize(
        id_counts.filter(~col("kept") | (col("count") > 1)).drop("count")
    )
    rows = documents.select("doc_id", struct("*").alias("row"))
    duplicate_id_rows = rows.join(materialize(affected_ids.filter("kept")), "doc_id")
    deduplicated = duplicate_id_rows.groupBy("doc_id").agg(F.max("row").alias("row"))
    return (
        rows.join(affected_ids, "doc_id", "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def _add_band_keys(sets: pa.Table, sampler: WeightedSampler) -> pa.Table:
    """Append a `bands` column with each text's LSH band keys."""
    (shingles, offsets), (weights, _) = flatten_lists(sets["shingles"]), flatten_lists(
        sets["weights"]
    )
    unique_elements = mix_hashes(
        sets["id"].to_numpy().view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    )
    unique_weights = sets["total"].to_numpy() - sets["shared"].to_numpy()
    bands = []
    for (start, end), unique_element, unique_weight in zip(
        pairwise(offsets), unique_elements, unique_weights, strict=True
    ):
        elements = shingles[start:end].view(np.uint64)
        element_weights = weights[start:end]
        if unique_weight > 0:
            elements = np.append(elements, unique_element)
            element_weights = np.append(element_weights, unique_weight)
        bands.append(sampler.band_keys(elements, element_weights))
    return sets.append_column("bands", pa.array(bands, pa.list_(pa.int64())))


def _build_verified_edges(
    sets: DataFrame, threshold: float, cell_capacity: int, scratch_dir: str
) -> DataFrame:
    """Build edges (`a`, `b`) with the same connected components as the full set of verified candidate pairs."""

    def assign_cells(
        texts: DataFrame, group_cols: list[str], *extra_aggs: Column
    ) -> DataFrame:
        groups = texts.groupBy(*group_cols).agg(
            ceil(F.sum("load") / cell_capacity).alias("cells"), *extra_aggs
        )
        cell = xxhash64(*group_cols, pmod(xxhash64("id"), col("cells")))
        return materialize(
            skew_join(texts, groups, group_cols, by="id").withColumn("cell", cell),
            scratch_dir,
        )

    def verify_groups(assignments: DataFrame) -> DataFrame:
        groups = assignments.join(sets.drop("anchor", "load"), "id").groupBy("meeting")
        return groups.applyInArrow(
            lambda texts: _verify_candidates(texts, threshold), "id long, clan long"
        )

    representative = min_by("id", struct(-col("shared") / col("total"), "id")).alias(
        "typical"
    )
    assigned = assign_cells(
        sets.select("id", "anchor", "load", "shared", "total"),
        ["anchor"],
        representative,
        count("*").alias("n"),
    )
    member_ids = explode(array("id", "typical")).alias("id")
    assignments = (
        assigned.filter("n > 1")
        .select(col("cell").alias("meeting"), member_ids)
        .distinct()
    )
    clusters = materialize(
        verify_groups(
            assignments.withColumns({"side": col("id"), "clan": col("id")})
        ).distinct(),
        scratch_dir,
    )

    clustered = assigned.join(clusters, "id", "left").withColumn(
        "clan", coalesce("clan", "id")
    )
    is_settled = (col("cells") == 1) | (col("clan") == col("typical"))
    reassigned = assign_cells(
        clustered.select("id", "anchor", "load", "clan", is_settled.alias("settled")),
        ["anchor", "settled"],
    )
    remaining_edges = verify_groups(
        _assign_to_cell_pairs(
            reassigned.join(sets.select("id", "bands"), "id"), scratch_dir
        )
    )
    return clusters.unionByName(remaining_edges).toDF("a", "b")


def _assign_to_cell_pairs(assigned: DataFrame, scratch_dir: str) -> DataFrame:
    """Assign each text to the pairs of its own cell and every cell of another `party` sharing one of its band keys.

    An anchor's settled texts form one `party`. Each unsettled cell is its own `party` and is also paired with itself.
    Most of a text's band keys map to the same cells, so cells are shuffled as arrays and deduplicated before exploding.
    """
    party_col = (
        when(col("settled"), col("anchor")).otherwise(col("cell")).alias("party")
    )
    assigned = materialize(
        assigned.select("id", "clan", "cell", "settled", party_col, "bands"),
        scratch_dir,
    )
    band_keys = assigned.withColumn("key", explode("bands"))
    key_cells = band_keys.select("key", "party", "cell").distinct()
    hot_keys = HotKeys(band_keys, "key", ["key", "party"])
    key_parties = key_cells.drop("cell").distinct()
    targets = skew_join(
        key_cells.toDF("key", "host_party", "host"),
        key_parties,
        ["key"],
        by="host",
        hot=hot_keys,
    )
    targets = (
        targets.filter("party != host_party")
        .groupBy("key", "party")
        .agg(collect_list("host").alias("hosts"))
    )
    cross_cell = skew_join(
        band_keys, targets, ["key", "party"], by="id", hot=hot_keys
    ).groupBy("id", "clan", "cell")
    cross_cell = cross_cell.agg(
        array_distinct(flatten(collect_list("hosts"))).alias("hosts")
    )
    cross_cell = cross_cell.withColumns({"host": explode("hosts"), "side": col("cell")})
    within_cell = assigned.filter(~col("settled")).withColumns(
        {"host": col("cell"), "side": col("id")}
    )
    output_cols = [
        "id",
        "clan",
        "side",
        xxhash64(least("cell", "host"), greatest("cell", "host")).alias("meeting"),
    ]
    return (
        cross_cell.select(*output_cols)
        .unionByName(within_cell.select(*output_cols))
        .distinct()
    )


def _verify_candidates(texts: pa.Table, threshold: float) -> pa.Table:
    """Verify candidate pairs from different sides and clusters, and map each text to its cluster's representative.

    The representative, returned as `clan`, is the connected text with the highest fraction of shared weight.
    """
    texts = texts.take(
        np.lexsort(
            [
                texts["id"].to_numpy(),
                -texts["shared"].to_numpy() / texts["total"].to_numpy(),
            ]
        )
    )
    ids, sides, shared, total = (
        texts[name].to_numpy() for name in ("id", "side", "shared", "total")
    )
    bands = flatten_lists(texts["bands"])[0].reshape(len(ids), -1)
    (shingles, offsets), (weights, _) = flatten_lists(texts["shingles"]), flatten_lists(
        texts["weights"]
    )
    vocabulary, codes = np.unique(shingles, return_inverse=True)
    _, first_indices, cluster_codes = np.unique(
        texts["clan"].to_numpy(), return_index=True, return_inverse=True
    )
    roots = first_indices[cluster_codes]
    sizes = np.diff(offsets)
    dense_weights = np.zeros(len(vocabulary))

    def meets_threshold(
        overlap: np.ndarray, i: int, candidates: np.ndarray
    ) -> np.ndarray:
        return overlap >= (threshold - TOLERANCE) * (
            total[i] + total[candidates] - overlap
        )

    for i in range(len(ids) - 1):
        remaining = slice(i + 1, None)
        candidates = (
            i
            + 1
            + np.flatnonzero(
                (roots[remaining] != roots[i]) & (sides[remaining] != sides[i])
            )
        )
        candidates = candidates[
            meets_threshold(np.minimum(shared[i], shared[candidates]), i, candidates)
        ]
        candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
        if not len(candidates):
            continue
        text_slice = slice(offsets[i], offsets[i + 1])
        candidate_pos = concat_ranges(offsets[candidates], sizes[candidates])
        dense_weights[codes[text_slice]] = weights[text_slice]
        min_weights = np.minimum(
            dense_weights[codes[candidate_pos]], weights[candidate_pos]
        )
        dense_weights[codes[text_slice]] = 0
        matches = candidates[
            meets_threshold(
                np.add.reduceat(
                    min_weights, lengths_to_offsets(sizes[candidates])[:-1]
                ),
                i,
                candidates,
            )
        ]
        merged_roots = np.append(roots[matches], roots[i])
        roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return pa.table({"id": ids, "clan": ids[roots]})
