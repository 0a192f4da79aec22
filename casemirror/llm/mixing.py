"""Mix sources to target weights by weighted sampling (Efraimidis and Spirakis, 2006), using only built-in functions.

Each source is first repeated for as many full epochs as fit in its target size. To fill the remaining budget, each
document gets an exponentially distributed sampling key divided by its quality. Documents are selected in key order
until their cumulative size is closest to that budget, so higher-quality documents are more likely to get an extra copy.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from casemirror.operators.joins import join_on_keys, skew_join
from casemirror.operators.running import with_running_totals
from casemirror.scratch import materialize, scratch_folder

# Null, zero and negative quality scores are clamped to this value.
MIN_QUALITY = 1e-6


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def prose_quality(text: Column | str) -> Column:
    """Return a quality weight: 1 for plain prose, falling to 0.5 at one run of markup symbols per 20 characters."""
    symbol_runs = regexp_count(text, lit(r"[!#$%&*<=>\\^_{|}~]+"))
    return 1 / (1 + 20 * coalesce(try_divide(symbol_runs, length(text)), lit(0)))


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `weights`, with sources in code point order, nulls last."""
    sources = documents.select(
        col("source").isNull().alias("last"), "source", lit(1).alias("one")
    ).distinct()
    with scratch_folder(documents.sparkSession) as scratch:
        ranked = with_running_totals(sources, ["last", "source"], scratch, rank="one")
        weight = get(
            array(*map(lit, weights)), (col("rank") % len(weights)).cast("int")
        )
        return materialize(ranked.select("source", weight.alias("weight")))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    quality: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size`, its source's `source_size` and `target`, and the number of `copies` sampled.

    The budget, `share` of the total corpus size, is split across sources by `weights` (`source`, `weight`). Each
    target is capped at `max_epochs` times the source size, and the excess is redistributed by weight. A source
    deviates from its target by at most half the size of one document. `size` and `quality` default to `word_count`
    and `prose_quality` of `text`. Sampling keys depend only on `seed`, `doc_id` and quality, so the result is
    deterministic regardless of partitioning.

    A null source is treated as a regular source. Sources with no positive weight or no words get zero copies. Rows
    with the same id (including null) and quality share a key and are sampled together as one document. Other columns
    pass through unless an added column overwrites them. Long texts are counted in full and never split. Empty input
    returns no rows.
    """
    size = word_count("text") if size is None else size
    quality = prose_quality("text") if quality is None else quality
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / 2.0**52
    keyed = documents.select(
        struct("*").alias("row"),
        "source",
        coalesce(size, lit(0)).cast("long").alias("size"),
        (-log(uniform) / greatest(quality, lit(MIN_QUALITY))).alias("key"),
    )
    with scratch_folder(documents.sparkSession) as scratch:
        key_sizes = materialize(
            keyed.groupBy("source", "key").agg(F.sum("size").alias("size")), scratch
        )
        targets = _targets(key_sizes, weights, share, max_epochs, scratch)
        quotas = materialize(
            join_on_keys(
                targets,
                _compute_cutoff_keys(key_sizes, targets, scratch),
                ["source"],
                "left",
            )
        )

    # A single cutoff key per source avoids sorting the document texts or joining them by id.
    extra_copy = when(col("key") <= col("last_key"), 1).otherwise(0)
    row = col("row")
    for name in ("size", "source_size", "target"):
        row = row.withField(name, col(name))
    joined = skew_join(keyed, quotas, ["source"], by="row.doc_id", nullable=["source"])
    return joined.select(
        row.withField("copies", col("epochs") + extra_copy).alias("row")
    ).select("row.*")


def _targets(
    key_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int, folder: str
) -> DataFrame:
    """Compute each source's `source_size`, `target` and number of full `epochs`.

    The computation is distributed because the sources may not fit on one machine. Each uncapped target is the
    source's weight times a shared scale factor, so sources reach their caps in order of cap / weight. Each source
    gives a candidate scale by assuming that all preceding sources are capped. Candidates never overestimate, and the
    one for the first uncapped source is exact, so the maximum is the true scale.
    """
    sizes = key_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    valid_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = join_on_keys(sizes, valid_weights, ["source"], "left").withColumn(
        "cap", col("source_size") * max_epochs
    )
    sources = materialize(sources, folder)
    total_size, total_weight = (
        sources.agg(F.sum("source_size"), F.sum("weight")).fillna(0).first()
    )

    weighted = sources.filter(col("weight").isNotNull()).withColumn(
        "capped_at", col("cap") / col("weight")
    )
    ordered = with_running_totals(
        weighted,
        ["capped_at", "source"],
        folder,
        caps_before="cap",
        weights_before="weight",
    )
    candidate_scale = try_divide(
        share * total_size - col("caps_before"), total_weight - col("weights_before")
    )
    scale = ordered.agg(F.max(candidate_scale)).first()[0] or 0.0

    target = least(col("cap").cast("double"), coalesce("weight", lit(0.0)) * scale)
    epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
    return sources.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )


def _compute_cutoff_keys(
    key_sizes: DataFrame, targets: DataFrame, folder: str
) -> DataFrame:
    """Return the largest sampling key per source that gets an extra copy beyond the full epochs."""
    cumulative = with_running_totals(
        key_sizes, ["key"], folder, ["source"], before="size"
    )
    budgets = targets.select(
        "source", (col("target") - col("epochs") * col("source_size")).alias("budget")
    )
    candidates = skew_join(
        cumulative, budgets, ["source"], by="key", nullable=["source"]
    )
    selected = candidates.filter(col("before") + col("size") / 2 < col("budget"))
    return selected.groupBy("source").agg(F.max("key").alias("last_key"))
