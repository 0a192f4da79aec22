"""Predefined queries that run each operator on a full table in a folder, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from casemirror.llm import defaults
from casemirror.llm.bpe import BytePairCodec
from casemirror.llm.defaults import held_out
from casemirror.llm.importance import importance_ranks
from casemirror.llm.language import fit_language_model
from casemirror.llm.line_dedup import drop_repeated_lines
from casemirror.llm.mixing import assign_cyclic_weights, mix_sources
from casemirror.llm.neighbours import nearest_neighbours
from casemirror.llm.packing import PackingSettings, tokenize_and_chunk, place_pieces
from casemirror.llm.personal_data import BASE_RECOGNIZERS, detect_pii
from casemirror.llm.text_dedup import near_duplicate_classes
from casemirror.llm.token_shards import write_token_shards
from casemirror.llm.toxicity import fit_toxicity_model
from casemirror.llm.vector_dedup import link_similar_vectors
from casemirror.llm.vocabulary import resolve_tokenizer_file
from casemirror.scratch import materialize, scratch_folder
from casemirror.sources.tables import FolderTables


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of every 50th id, by cosine similarity."""
    embeddings = FolderTables(spark, folder)["embeddings"]
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's links at cosine similarity >= 0.95, its connected component, and whether to keep it."""
    return link_similar_vectors(
        FolderTables(spark, folder)["embeddings"], threshold=0.95
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted source mix the size of the corpus."""
    documents = FolderTables(spark, folder)["documents"].select(
        "doc_id", "source", "text"
    )
    mix = mix_sources(
        documents, assign_cyclic_weights(documents, defaults.SOURCE_WEIGHTS)
    )
    sampled_words = col("size") * col("copies")
    return mix.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels that are not held out."""
    tables = FolderTables(spark, folder)
    documents = tables["documents"]
    model = fit_toxicity_model(documents, tables["labels"].filter(~held_out()))
    matched = documents.select("doc_id", model.matches("text").alias("matches"))
    score = model.score(col("matches"))
    return matched.select(
        "doc_id",
        held_out().alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        col("matches.clauses").alias("matched_clauses"),
    )


def token_shard_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token shards and read back each document's offset, token count and checksum."""
    documents = FolderTables(spark, folder)["documents"]
    with scratch_folder(spark) as scratch:
        stored = write_token_shards(
            documents, scratch, resolve_tokenizer_file(defaults.TOKENIZER)
        ).documents()
        return materialize(
            stored.select(
                "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
            )
        )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    documents = FolderTables(spark, folder)["documents"]
    model = fit_language_model(
        documents.filter(~held_out()), resolve_tokenizer_file(defaults.LANGUAGE_PIECES)
    )
    predictions = documents.select(
        "doc_id", held_out().alias("held_out"), model.predict("text").alias("found")
    )
    return predictions.select(
        "doc_id", "held_out", col("found.language").alias("lang_pred"), "found.score"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    codec = BytePairCodec(resolve_tokenizer_file(defaults.RANKS))
    encoded = FolderTables(spark, folder)["documents"].select(
        "doc_id", codec.round_trip("text").alias("both")
    )
    return encoded.select("doc_id", "both.*").select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's PII: counts and a digest for the four base kinds, plus a list of all spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    detections = FolderTables(spark, folder)["documents"].select(
        "doc_id", detect_pii("text").alias("found")
    )
    return detections.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines repeated across documents and return total and dropped line counts and a cleaned-text digest."""
    cleaned = drop_repeated_lines(
        FolderTables(spark, folder)["documents"].select("doc_id", "text")
    )
    digest = sha2(coalesce("text", lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return near_duplicate_classes(
        FolderTables(spark, folder)["documents"], threshold=0.8
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk with a token id checksum and its position in a sequence of at most 1,024 tokens."""
    documents = FolderTables(spark, folder)["documents"]
    settings = PackingSettings(capacity=1024)
    chunks = tokenize_and_chunk(
        documents,
        resolve_tokenizer_file(defaults.TOKENIZER),
        end_id=2,
        capacity=settings.capacity,
    )
    with scratch_folder(spark) as scratch:
        return materialize(
            place_pieces(
                chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"),
                settings,
                scratch,
            )
        )


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's similarity to the benchmark texts and rank the 25% of documents that are sampled."""
    tables = FolderTables(spark, folder)
    return importance_ranks(tables["documents"], tables["benchmark"])
