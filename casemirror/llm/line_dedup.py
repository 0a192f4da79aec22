"""Removing lines that many documents share, such as menus and licence notices. Built-in functions only."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from casemirror.operators.joins import join_on_keys, skew_join
from casemirror.scratch import materialize, scratch_folder

WHITE_SPACE = " \t\n\x0b\x0c\r"


def drop_repeated_lines(
    documents: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """The documents with repeated lines taken out of `text`, and with `n_lines` (before that) and `n_dropped`.

    Texts are split at line feeds. A line's key is the line without ASCII white space at its ends and with A to Z
    in lower case. A key of at least `min_length` characters that occurs in at least `min_documents` documents
    loses all its lines, except in the document with the largest `doc_id`. Keys are compared by a 128-bit hash.

    A null or empty text is one empty line and stays as it is. Rows with the same id count as one document, and each
    is cleaned by its own text. A row with a null id counts as no document and keeps no repeated line. Other columns
    pass through, unless they have the name of a new one. Very long texts and lines are taken whole. An empty frame
    gives no rows.
    """
    rows = documents.select(
        struct("*").alias("row"), "doc_id", xxhash64("text").alias("text_hash")
    )
    lines = split(coalesce("row.text", lit("")), "\n")
    with scratch_folder(documents.sparkSession) as scratch:
        exploded = rows.select(
            "doc_id", "text_hash", posexplode(lines).alias("position", "line")
        )
        stripped = btrim("line", lit(WHITE_SPACE))
        long_lines = exploded.filter(length(stripped) >= min_length)
        keyed = materialize(
            long_lines.withColumn("key", unhex(md5(_lower_ascii(stripped)))).drop(
                "line"
            ),
            scratch,
        )
        holders = keyed.groupBy("key").agg(
            count_distinct("doc_id").alias("holders"), F.max("doc_id").alias("owner")
        )
        repeated = materialize(
            holders.filter(col("holders") >= min_documents).drop("holders"), scratch
        )
        lost = skew_join(keyed, repeated, ["key"], by=struct("doc_id", "position"))
        lost = lost.filter(~col("doc_id").eqNullSafe(col("owner")))
        dropped = materialize(
            lost.groupBy("doc_id", "text_hash").agg(
                collect_set("position").alias("dropped")
            )
        )

    # Only positions come back to a document, so no line's text is ever shuffled on its own.
    marked = join_on_keys(
        rows, dropped, ["doc_id", "text_hash"], "left", ["doc_id"]
    ).withColumn("lines", lines)
    kept = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    reassembled = array_join(
        transform(kept, lambda position: get("lines", position)), "\n"
    )
    row = (
        col("row")
        .withField(
            "text",
            when(col("dropped").isNull(), col("row.text")).otherwise(reassembled),
        )
        .withField("n_lines", size("lines").cast("long"))
        .withField("n_dropped", coalesce(array_size("dropped"), lit(0)).cast("long"))
    )
    return marked.select(row.alias("row")).select("row.*")


def _lower_ascii(text: Column) -> Column:
    """Lower only A to Z. For text that is all ASCII, the much faster `lower` does the same."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)
