"""An exact edit-distance self-join that avoids comparing all pairs of strings within a block.

Each string is split into segments. Two edits affect at most two segments, so a string and its near match are
equal once those two are removed. Each such remainder is a signature, and only strings that share a signature are
compared. This extends the partition filter of Pass-Join (Li, Deng, Wang and Feng, VLDB 2012).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    levenshtein,
    lit,
    log10,
    pmod,
    sequence,
    xxhash64,
)

from casemirror.operators.joins import join_on_keys

MAX_EDITS = 2

# Possible length differences of the two removed segments in the longer string of a pair.
LENGTH_DELTAS = ((0, 0), (1, -1), (-1, 1), (1, 0), (0, 1), (2, 0), (1, 1), (0, 2))

# Bounds on the segment count, which is log10 of the block size. More segments yield more, but rarer, signatures.
MIN_PIECES, MAX_PIECES = 3, 8


def find_near_matches(records: DataFrame, rows_per_tile: int = 500) -> DataFrame:
    """Find all pairs of records (`id`, `block`, `text`) in the same block with an edit distance of at most two.

    Returns `id`, the greater `other_id` and `edits`. Strings are deduplicated before matching, and pairs for
    a frequent string are generated in hash buckets (tiles) of about `rows_per_tile` records.
    """
    texts = records.groupBy("block", "text").agg(
        ceil(count("*") / rows_per_tile).alias("tiles")
    )
    exact_pairs = texts.select(
        "block", "text", col("text").alias("other_text"), lit(0).alias("edits"), "tiles"
    )
    text_pairs = exact_pairs.unionByName(_find_similar_text_pairs(texts))

    right_df = join_on_keys(records, texts, ["block", "text"]).select(
        "block",
        col("text").alias("other_text"),
        pmod(xxhash64("id"), "tiles").alias("tile"),
        col("id").alias("other_id"),
    )
    left_df = join_on_keys(records, text_pairs, ["block", "text"]).withColumn(
        "tile", explode(sequence(lit(0), col("tiles") - 1))
    )
    return (
        join_on_keys(left_df, right_df, ["block", "other_text", "tile"])
        .filter((col("edits") > 0) | (col("id") < col("other_id")))
        .select(
            least("id", "other_id").alias("id"),
            greatest("id", "other_id").alias("other_id"),
            "edits",
        )
    )


def _find_similar_text_pairs(texts: DataFrame) -> DataFrame:
    """Return each pair of similar but unequal strings once: the longer `text`, and `other_text` with its `tiles`."""
    num_segments = least(
        lit(MAX_PIECES), greatest(lit(MIN_PIECES), ceil(log10("texts")))
    ).cast("int")
    block_sizes = (
        texts.groupBy("block").agg(count("*").alias("texts")).filter(col("texts") > 1)
    )
    candidates = join_on_keys(
        texts, block_sizes.select("block", num_segments.alias("pieces")), ["block"]
    )

    longer_signatures = _generate_signatures(candidates, LENGTH_DELTAS).drop("tiles")
    shorter_signatures = _generate_signatures(
        candidates, LENGTH_DELTAS[:1]
    ).withColumnRenamed("text", "other_text")
    length = F.length("text")
    other_length = F.length("other_text")
    return (
        longer_signatures.join(shorter_signatures, ["block", "signature"])
        .filter(
            (length > other_length)
            | ((length == other_length) & (col("text") > col("other_text")))
        )
        .select(
            "block",
            "text",
            "other_text",
            levenshtein("text", "other_text", MAX_EDITS).alias("edits"),
            "tiles",
        )
        .filter(col("edits") > 0)
        .distinct()
    )


def _generate_signatures(
    texts: DataFrame, length_deltas: tuple[tuple[int, int], ...]
) -> DataFrame:
    """Generate one signature per pair of removed segments and length delta, using the shorter string's boundaries.

    Two adjacent segments act as one, so only their total length delta is varied.
    """
    first_segment = col("first")
    second_segment = col("second")
    num_segments = col("pieces")
    first_delta = col("growth")[0]
    total_delta = col("growth")[0] + col("growth")[1]
    base_length = F.length("text") - total_delta

    def segment_start(segment: Column) -> Column:
        return (segment * base_length / num_segments).cast("int")

    def slice_text(start: Column, end: Column) -> Column:
        return col("text").substr(start + 1, end - start)

    remainder = (
        slice_text(lit(0), segment_start(first_segment)),
        slice_text(
            segment_start(first_segment + 1) + first_delta,
            segment_start(second_segment) + first_delta,
        ),
        slice_text(segment_start(second_segment + 1) + total_delta, F.length("text")),
    )
    return (
        texts.withColumn("first", explode(sequence(lit(0), num_segments - 2)))
        .withColumn("second", explode(sequence(first_segment + 1, num_segments - 1)))
        .withColumn("growth", explode(lit([list(pair) for pair in length_deltas])))
        .filter((second_segment > first_segment + 1) | (first_delta == 0))
        .select(
            "block",
            "text",
            "tiles",
            xxhash64(base_length, first_segment, second_segment, *remainder).alias(
                "signature"
            ),
        )
    )
