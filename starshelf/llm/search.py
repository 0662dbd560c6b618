"""Exact top-k inner-product search by exhaustive term-at-a-time accumulation.

Vectors are partitioned into segments and queries into blocks, both of bounded size. Each task
builds an inverted index of one segment, with a posting list per dimension. For each query in one
block, it accumulates the weighted postings of the query's non-zero terms into a dense score array
and selects the top k with a partial sort. Spark then merges the per-segment results.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from starshelf.llm.arrays import lengths_to_offsets
from starshelf.llm.corpus import read_table
from starshelf.llm.tasks import map_groups
from starshelf.operators.ranking import top_per_group
from starshelf.sources.scratch import materialize_measuring

SCALE = 1024
QUERY_EVERY = 100
# Target number of components per vector segment and per query block.
SEGMENT_POSTINGS = 1 << 18
BLOCK_TERMS = 1 << 19


def quantize(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing ``embedding`` values to ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < float("inf"))
    return embeddings.filter(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("long"),
        transform(components, lambda x: floor(x * scale)).alias("vector"),
    )


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs use the output schema of ``quantize``; other columns are ignored. Ties are broken by
    ascending id, and vectors with the query's own id are excluded. Shorter vectors are treated as
    zero-padded. Duplicate vectors are separate candidates, identical queries are deduplicated, and
    distinct queries sharing an id are ranked separately. Scores overflowing 64 bits raise an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    vectors, num_segments = _partition_vectors(vectors, SEGMENT_POSTINGS)
    queries, num_blocks = _partition_vectors(
        queries.select("vec_id", "vector").distinct(), BLOCK_TERMS
    )

    def explode_range(count: int):
        return explode(sequence(lit(0), lit(count - 1).cast("long")))

    replicated = vectors.select("*", explode_range(num_blocks), lit(False)).union(
        queries.select(
            "vec_id", "vector", explode_range(num_segments), "part", lit(True)
        )
    )
    tiles = replicated.toDF(
        "vec_id", "vector", "segment", "block", "is_query"
    ).withColumns(
        {"tile": col("segment") * num_blocks + col("block"), "twin": xxhash64("vector")}
    )
    candidates = map_groups(
        tiles,
        "tile",
        partial(_search_tile, k=k),
        "query_id long, twin long, vec_id long, score long",
    )
    merged = top_per_group(
        candidates, ["query_id", "twin"], [desc("score"), asc("vec_id")], k
    )
    return merged.select("query_id", col("place").alias("rank"), "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches across all embeddings, using every 100th ``vec_id`` as a query."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors)


def _partition_vectors(vectors: DataFrame, target_size: int) -> tuple[DataFrame, int]:
    """Materialize rows and assign partitions of about ``target_size`` components each.

    Rows are hashed by a unique row id, so duplicates do not cause skew.
    """
    row_hash = xxhash64(monotonically_increasing_id()).alias("part")
    materialized, total_size = materialize_measuring(
        vectors.select("vec_id", "vector", row_hash), F.sum(size("vector") + 1)
    )
    num_partitions = ceil((total_size or 1) / target_size)
    return (
        materialized.withColumn("part", pmod("part", lit(num_partitions))),
        num_partitions,
    )


def _to_sparse(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, term and weight of every non-zero component (COO format), ordered by row."""
    weights = vectors.flatten().to_numpy()
    offsets = lengths_to_offsets(vectors.value_lengths())
    nonzero_indices = np.flatnonzero(weights)
    rows = np.searchsorted(offsets, nonzero_indices, "right") - 1
    return rows, nonzero_indices - offsets[rows], weights[nonzero_indices]


def _max_norm(rows: np.ndarray, weights: np.ndarray) -> float:
    return np.sqrt(np.bincount(rows, weights.astype(float) ** 2).max(initial=0))


def _search_tile(tile: pa.RecordBatch, k: int) -> pa.RecordBatch | None:
    is_query = tile["is_query"].to_numpy(zero_copy_only=False)
    queries = tile.filter(is_query)
    segment = tile.filter(~is_query).sort_by("vec_id")
    if not queries.num_rows or not segment.num_rows:
        return None
    ids = segment["vec_id"].to_numpy()
    rows, terms, weights = _to_sparse(segment["vector"])
    query_rows, query_terms, query_weights = _to_sparse(queries["vector"])
    if _max_norm(rows, weights) * _max_norm(query_rows, query_weights) >= 2**63:
        raise OverflowError(
            "Scores may not fit 64 bits; quantize with a smaller scale."
        )

    term_order = np.argsort(terms, kind="stable")
    ends = np.cumsum(np.bincount(terms, minlength=query_terms.max(initial=0) + 1))
    postings = list(
        zip(np.split(rows[term_order], ends), np.split(weights[term_order], ends))
    )
    bounds = np.searchsorted(query_rows, np.arange(queries.num_rows + 1))

    match_ids, match_scores = [], []
    for query_id, start, end in zip(queries["vec_id"].to_pylist(), bounds, bounds[1:]):
        scores = np.zeros(len(ids), np.int64)
        for term, weight in zip(
            query_terms[start:end].tolist(), query_weights[start:end].tolist()
        ):
            posting_rows, posting_weights = postings[term]
            np.add.at(scores, posting_rows, posting_weights * weight)
        top_indices = _select_top_k(scores, np.flatnonzero(ids != query_id), k)
        match_ids.append(ids[top_indices])
        match_scores.append(scores[top_indices])
    query_indices = np.repeat(np.arange(queries.num_rows), list(map(len, match_ids)))
    return pa.record_batch(
        {
            "query_id": queries["vec_id"].take(query_indices),
            "twin": queries["twin"].take(query_indices),
            "vec_id": np.concatenate(match_ids),
            "score": np.concatenate(match_scores),
        }
    )


def _select_top_k(scores: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` highest-scoring candidates, breaking ties by input order."""
    if len(candidates) <= k:
        return candidates
    scores = scores[candidates]
    threshold = np.partition(scores, -k)[-k]
    return np.append(candidates[scores > threshold], candidates[scores == threshold])[
        :k
    ]
