"""Training corpus pipeline: language filtering, line and near-duplicate removal, source mixing and tokenisation.

Each stage takes a session, the previous stage's output and the table directory. All but the last return only the
columns of `documents`. Texts are processed in full, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    length,
    lit,
    size,
)

from casemirror.llm import defaults
from casemirror.llm.bpe import BytePairCodec
from casemirror.llm.language import fit_language_model
from casemirror.llm.line_dedup import drop_repeated_lines
from casemirror.llm.mixing import assign_cyclic_weights, mix_sources
from casemirror.llm.text_dedup import drop_near_duplicates
from casemirror.llm.vocabulary import resolve_tokenizer_file
from casemirror.scratch import materialize, scratch_folder
from casemirror.sources.tables import FolderTables

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Keep a document if its top language is at least as likely as all others combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has no identifiable language.

    The model is trained on documents with a `lang` label, so the result is empty if there are none. Unlabelled
    documents are scored on their text like any other, and duplicate rows get the same outcome. The threshold is
    inclusive; a text tied between two languages scores just below it.
    """
    model = fit_language_model(docs, resolve_tokenizer_file(defaults.LANGUAGE_PIECES))
    return docs.select(COLUMNS).filter(
        model.predict("text")["score"] >= MIN_LANGUAGE_SCORE
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long lines shared by five or more documents, and recompute `n_chars`.

    Every row is kept, even if all its lines are removed. Null text stays null. A shared line is retained in the
    document with the largest id, including all rows tied on that id.
    """
    cleaned = drop_repeated_lines(docs.select(COLUMNS))
    return cleaned.withColumn("n_chars", length("text").cast("long")).select(COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the smallest id, from each cluster of exact and near duplicates.

    Null and empty texts are duplicates of each other. Rows with a null id are kept, and ties on id resolve to the
    greatest row. The similarity threshold is inclusive.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each document zero to three times under the same id.

    Null is treated as a separate source, and null text counts as zero words. Duplicate rows, and any other rows
    with equal keys, are sampled the same number of times.
    """
    mix = mix_sources(
        docs.select(COLUMNS), assign_cyclic_weights(docs, defaults.SOURCE_WEIGHTS)
    )
    return mix.withColumn(
        "copy", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select(COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with `token_ids` and `n_tokens`. `round_trips` is true if the ids decode to the text.

    Null or empty text yields no tokens, and duplicate rows are kept. BPE merges of equal rank apply leftmost first.
    """
    round_trip_col = BytePairCodec(resolve_tokenizer_file(defaults.RANKS)).round_trip(
        "text"
    )
    encoded = docs.select(*COLUMNS, round_trip_col.alias("both"))
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        col("both.ids").alias("token_ids"),
        size("both.ids").cast("long").alias("n_tokens"),
        (col("both.decoded") == coalesce("text", lit("")).cast("binary")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    *cleaning_stages, (_, last_stage) = STAGES
    docs = FolderTables(spark, sf_dir)["documents"]
    with scratch_folder(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch)
        return materialize(last_stage(spark, docs, sf_dir))
