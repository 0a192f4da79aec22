"""Small test corpora and shared reference implementations. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from casemirror.sources.tables import literal_rows

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "id row key size score lines dropped n_lines copies target count kept class_id rank block found ids".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "  two  spaces \n tab\tand\r\nreturn  ",
    "it's they'll 12345 ...!!! <|endoftext|>",
    "no  break  em　\nwide \x1c \x85 \x00 end",
    "naïve café à été ß 日本語 の 文章 👍🏽 é",
]


def write_documents(folder, records, labels=()):
    """Write the `documents` table, with extra conflicting columns, and `labels`. Records may omit trailing fields."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, record)) for record in records],
        DOCUMENT_SCHEMA,
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    pq.write_table(table, folder / "documents.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    labels = pa.Table.from_pylist(
        [dict(zip(schema.names, label)) for label in labels], schema
    )
    pq.write_table(labels, folder / "labels.parquet")
    return str(folder)


def documents(spark, folder, records):
    """Write the records with `write_documents` and read them back as a DataFrame."""
    return spark.read.parquet(f"{write_documents(folder, records)}/documents.parquet")


def create_embeddings_df(spark, records):
    """Create a DataFrame from (id, vector) pairs, with extra columns to test name collisions."""
    rows = [
        (vec_id, None if vector is None else list(vector), 7, 7, 7)
        for vec_id, vector in records
    ]
    return literal_rows(
        spark,
        rows,
        "vec_id long, embedding array<double>, id int, vector int, score int",
    )


def compute_pairwise_cosines(vectors):
    """Return the cosine similarity matrix, with -inf on the diagonal to exclude self-matches."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.where(
        np.eye(len(vectors), dtype=bool), -np.inf, unit_vectors @ unit_vectors.T
    )


def least_of_class(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def generate_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "ren", "sul", "ba", "or", "fi", "gan", "pe"),
):
    """Generate `n_words` synthetic words of two to four syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )
