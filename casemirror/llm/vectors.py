"""Shared helpers for embedding operators: vector validation, cosine similarity and random projections."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, size


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one row of `id`, `vector` and `dimensions` for each `vec_id` with a valid `embedding`.

    Drops null ids, and vectors that are null, empty or all zeros or contain a null or non-finite element.
    Duplicate ids are resolved by keeping the lexicographically smallest vector.
    """
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid = embeddings.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    vectors = valid.groupBy(col("vec_id").cast("long").alias("id")).agg(
        F.min("embedding").alias("vector")
    )
    return vectors.withColumn("dimensions", size("vector"))


def vector_matrix(vectors: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Stack equal-length vectors into a float64 matrix and return it with its row norms.

    Each row is scaled by a power of two. This leaves cosines bit-identical and keeps squared values within range.
    """
    rows = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows, np.sqrt((rows * rows).sum(axis=1))


def random_directions(
    dimensions: int, count: int, seed: int | tuple[int, ...]
) -> np.ndarray:
    """Return `count` Gaussian column vectors, orthogonalised in blocks of `dimensions` to reduce redundancy."""
    gaussian = np.random.default_rng(seed).standard_normal((dimensions, count))
    bases = [
        np.linalg.qr(gaussian[:, start : start + dimensions])[0]
        for start in range(0, count, dimensions)
    ]
    return np.hstack(bases) * np.linalg.norm(gaussian, axis=0)
