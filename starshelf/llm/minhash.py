"""Cluster near-duplicate documents with b-bit MinHash and keep one document per cluster.

Documents with identical shingle sets are collapsed into one *node*. Nodes whose MinHash values
match in a band share an LSH *bucket*. Candidate pairs from a bucket are filtered by a popcount on
their packed signatures, then verified on their full shingle sets. Two passes avoid both capping
bucket sizes and enumerating every pair in a bucket:

1. Each node is compared with one *pivot*, the most similar of its buckets' lowest-id nodes. This
   connects nearly all of a cluster of any size with one comparison per member. The pivot of a
   large cluster is salted to spread the joins for its signature and text across many tasks.
2. In buckets that still contain multiple components, cross-component pairs are filtered in tiles
   of bounded size. Each pair is processed only in its first matching band.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from starshelf.llm.arrays import binary_array, flat_values, lengths_to_offsets
from starshelf.llm.corpus import (
    IDENTITY_COLUMNS,
    NULL_ID,
    identity_columns,
    read_table,
    text_or_empty,
)
from starshelf.llm.signatures import SimilarityRule
from starshelf.llm.tasks import (
    Batches,
    limit_batch_size,
    map_batches,
    map_groups,
    text_bytes,
)
from starshelf.operators.components import connected_components, relabel
from starshelf.operators.skew import KeySummary, salted_join
from starshelf.sources.scratch import materialize, passing_storage

# Approximate limits on the number of shingles and nodes in a block (one side of a tile).
BLOCK_SHINGLES = 500_000
BLOCK_NODES = 1_000


def find_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Text
    that is null or has no words matches nothing. There is no text length limit. A null id is chosen
    only if the component has no other id. If different texts in a component share an id, only one
    is kept; duplicate rows get identical results. Other columns are ignored.
    """
    return _find_duplicate_components(docs, rule).drop(*IDENTITY_COLUMNS)


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return one row, with all its columns, per cluster found by ``find_near_duplicates``."""
    canonical_keys = (
        _find_duplicate_components(docs, rule).filter("kept").select(*IDENTITY_COLUMNS)
    )
    keyed_docs = docs.select(struct("*").alias("document"), *identity_columns())
    is_first = (
        row_number().over(
            Window.partitionBy(*IDENTITY_COLUMNS).orderBy(*IDENTITY_COLUMNS)
        )
        == 1
    )
    keyed_docs = keyed_docs.withColumn("is_first", is_first).filter("is_first")
    return keyed_docs.join(canonical_keys, IDENTITY_COLUMNS, "left_semi").select(
        "document.*"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster, using an 80% Jaccard threshold on word bigrams."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityRule(shingle_words=2))


def _find_duplicate_components(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    texts = docs.select(
        *identity_columns(), col("doc_id").cast("long"), text_or_empty().alias("text")
    )

    with passing_storage(docs.sparkSession) as retain:
        sketches = materialize(
            map_batches(
                texts,
                partial(_compute_sketches, rule=rule),
                "id long, twin long, doc_id long, n_shingles long, digest binary, "
                "signature binary, bands array<long>",
            )
        )
        first_doc = F.min(
            struct(*IDENTITY_COLUMNS, "n_shingles", "signature", "bands")
        ).alias("first")
        distinct_sets = sketches.filter("n_shingles > 0").groupBy("digest")
        distinct_sets = distinct_sets.agg(first_doc, count("*").alias("copies")).select(
            "digest", "copies", "first.*", monotonically_increasing_id().alias("node")
        )
        nodes = KeySummary(distinct_sets, ["digest"], "copies")

        doc_key = struct(*IDENTITY_COLUMNS)
        labeled = nodes.rows.select("node", "digest", doc_key.alias("own"))
        labeled = labeled.join(_cluster_nodes(nodes.rows, texts, rule), "node", "left")
        labeled = materialize(
            labeled.withColumn("component", coalesce("component", "node"))
        )
        canonical_keys = labeled.groupBy("component").agg(
            F.min("own").alias("least"), count("*").alias("size")
        )
        canonical_keys = (
            KeySummary(canonical_keys, ["component"], "size")
            .attach(labeled)
            .select("digest", "least")
        )

        clustered = nodes.join(
            sketches.filter("n_shingles > 0").drop("signature", "bands"), canonical_keys
        )
        empty_docs = (
            sketches.filter("n_shingles = 0")
            .withColumn("least", doc_key)
            .select(*clustered.columns)
        )
        is_canonical = col("least") == doc_key
        component_id = when(is_canonical, col("doc_id")).otherwise(
            nullif("least.id", lit(NULL_ID))
        )
        result_columns = [
            component_id.alias("component_id"),
            is_canonical.alias("kept"),
        ]
        return retain(
            clustered.union(empty_docs).select(
                *IDENTITY_COLUMNS, "doc_id", "n_shingles", *result_columns
            )
        )


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Assign a ``component`` to every ``node`` that shares a bucket with another node."""
    entries = nodes.select("node", explode("bands").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("size")
    )
    buckets = KeySummary(sizes.filter("size > 1"), ["bucket"], "size")
    members = materialize(buckets.attach(entries).drop("size"))
    candidate_nodes = nodes.join(members, "node", "left_semi").join(
        texts, IDENTITY_COLUMNS
    )
    candidate_nodes = materialize(
        candidate_nodes.dropDuplicates(IDENTITY_COLUMNS).select(
            "node", "n_shingles", "signature", "bands", "text"
        )
    )

    def verify_and_cluster(candidates: DataFrame) -> DataFrame:
        jobs = salted_join(
            materialize(candidates), candidate_nodes.select("node", "text"), ["node"]
        )
        edges = map_groups(
            jobs, "job", partial(_verify_candidates, rule=rule), "node long, other long"
        )
        return connected_components(edges)

    pivot_components = verify_and_cluster(
        _pivot_candidates(members, candidate_nodes, rule)
    )
    labels = candidate_nodes.drop("text").join(pivot_components, "node", "left")
    labels = materialize(labels.withColumn("component", coalesce("component", "node")))
    merged_components = verify_and_cluster(_tile_candidates(members, labels, rule))
    return relabel(labels.select("node", "component"), merged_components)


def _pivot_candidates(
    members: DataFrame, nodes: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Build a verification job for each node and its pivot with the highest estimated similarity."""

    @arrow_udf("double")
    def estimate_similarity(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(rule.estimate(_unpack_signatures(a), _unpack_signatures(b)))

    signatures = nodes.select("node", "signature")
    pairs = materialize(
        members.filter("node != pivot").select("node", "pivot").distinct()
    )
    pairs = salted_join(pairs, signatures.toDF("pivot", "of_pivot"), ["pivot"])
    pairs = pairs.join(signatures, "node")
    scored = pairs.withColumn("estimate", estimate_similarity("signature", "of_pivot"))
    best_pivots = scored.groupBy("node").agg(
        max_by("pivot", "estimate").alias("pivot"), F.max("estimate").alias("estimate")
    )
    endpoints = best_pivots.filter(col("estimate") >= rule.least_estimate).select(
        col("node").alias("job"),
        array("pivot").alias("partners"),
        explode(array("node", "pivot")).alias("node"),
    )
    return endpoints.withColumn("component", col("node"))


def _tile_candidates(
    members: DataFrame, labels: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Build a verification job per tile from the nodes that may match another component in it."""
    weight = greatest(col("n_shingles") / BLOCK_SHINGLES, lit(1 / BLOCK_NODES))
    members = members.select("bucket", "node").join(labels, "node")
    component_stats = members.groupBy("bucket", "component").agg(
        F.sum(weight).alias("weight"), count("*").alias("size")
    )
    # Pairs within a bucket's largest component need no comparison, so it gets separate blocks.
    bucket_stats = component_stats.groupBy("bucket").agg(
        max_by("component", "weight").alias("main"),
        ceil(F.max("weight")).alias("main_blocks"),
        ceil(F.sum("weight") - F.max("weight")).alias("other_blocks"),
        F.sum("size").alias("size"),
    )
    members = KeySummary(
        bucket_stats.filter("other_blocks > 0"), ["bucket"], "size"
    ).attach(members)

    def assign_block(count_column: str) -> Column:
        return pmod(xxhash64("node"), col(count_column))

    in_main = col("component") == col("main")
    other_blocks = col("other_blocks")
    block = when(in_main, other_blocks + assign_block("main_blocks")).otherwise(
        assign_block("other_blocks")
    )
    n_paired_blocks = when(in_main, other_blocks).otherwise(
        other_blocks + col("main_blocks")
    )
    tiled = members.withColumn("block", block).withColumn(
        "facing", explode(sequence(lit(0).cast("long"), n_paired_blocks - 1))
    )
    job = xxhash64("bucket", least("block", "facing"), greatest("block", "facing"))
    return map_groups(
        tiled.select(job.alias("job"), "bucket", "block", "facing", *labels.columns),
        "job",
        partial(_filter_candidates, rule=rule),
        "job long, node long, component long, partners array<long>",
    )


def _compute_sketches(batches: Batches, rule: SimilarityRule) -> Batches:
    for batch in limit_batch_size(batches, text_bytes):
        shingle_sets = rule.hashed_sets(batch["text"])
        signatures, bands = rule.sketch(shingle_sets)
        row_offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in (*IDENTITY_COLUMNS, "doc_id")},
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
                "signature": binary_array(
                    signatures.ravel(), row_offsets * signatures.shape[1]
                ),
                "bands": pa.ListArray.from_arrays(
                    row_offsets * bands.shape[1], bands.ravel()
                ),
            }
        )


def _unpack_signatures(packed: pa.Array) -> np.ndarray:
    return flat_values(packed, np.int64)[0].reshape(len(packed), -1)


def _filter_candidates(
    tile: pa.RecordBatch, rule: SimilarityRule
) -> pa.RecordBatch | None:
    node, component, size, bucket, block, paired_block = (
        tile[name].to_numpy()
        for name in ("node", "component", "n_shingles", "bucket", "block", "facing")
    )
    signatures = _unpack_signatures(tile["signature"])
    left = np.flatnonzero(block <= paired_block)
    right = np.flatnonzero(block >= paired_block)
    estimates = rule.estimate(signatures[left, None], signatures[right])
    a, b = np.nonzero(estimates >= rule.least_estimate)
    a, b = left[a], right[b]
    is_candidate = (component[a] != component[b]) & ((block[a] != block[b]) | (a < b))
    is_candidate &= 100 * np.minimum(size[a], size[b]) >= rule.percent * np.maximum(
        size[a], size[b]
    )
    a, b = a[is_candidate], b[is_candidate]

    for band_keys in tile["bands"].flatten().to_numpy().reshape(len(node), -1).T:
        if not len(a) or (band_keys == bucket).all():
            break
        band_differs = band_keys[a] != band_keys[b]
        a, b = a[band_differs], b[band_differs]
    if not len(a):
        return None
    offsets = lengths_to_offsets(np.bincount(a, minlength=len(node)))
    partners = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), node[b])
    candidates = tile.select(["job", "node", "component"]).append_column(
        "partners", partners
    )
    return candidates.take(np.union1d(a, b))


def _verify_candidates(
    job: pa.RecordBatch, rule: SimilarityRule
) -> pa.RecordBatch | None:
    """Verify candidate pairs by exact Jaccard similarity and emit one edge per component merge."""
    shingle_sets = rule.exact_sets(job["text"])
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    node = job["node"].to_numpy()
    component = job["component"].to_numpy()
    node_order = np.argsort(node)
    labels = component.copy()
    edges = []
    shingle_mask = np.zeros(max(shingles[-1] for shingles in shingle_sets) + 1, bool)

    for i, partners in enumerate(job["partners"]):
        candidates = node_order[
            np.searchsorted(node, partners.values, sorter=node_order)
        ]
        candidates = candidates[labels[candidates] != labels[i]]
        if not len(candidates):
            continue
        shingle_mask[shingle_sets[i]] = True
        hits = shingle_mask[np.concatenate([shingle_sets[j] for j in candidates])]
        shingle_mask[shingle_sets[i]] = False
        overlap = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        for j in candidates[
            100 * overlap >= rule.percent * (sizes[i] + sizes[candidates] - overlap)
        ]:
            if labels[j] != labels[i]:
                edges.append((component[i], component[j]))
                labels[labels == labels[j]] = labels[i]
    return (
        pa.record_batch(list(map(list, zip(*edges))), names=["node", "other"])
        if edges
        else None
    )
