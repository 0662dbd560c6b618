"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each step merges every node into the neighbour with the lowest hash. This removes a constant
fraction of the nodes in any topology, so even long chains take a logarithmic number of steps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from starshelf.operators.skew import KeySummary
from starshelf.sources.scratch import materialize, materialize_measuring

# A star graph contracts in two steps under a fixed hash order, but only halves with each new seed.
STEPS_PER_ORDER = 4


def star_edges(df: DataFrame, keys: Sequence[str], node_col: str) -> DataFrame:
    """Connect nodes with equal ``keys`` by an edge from each node to its group's minimum node."""
    groups = df.groupBy(*keys).agg(
        F.min(node_col).alias("other"), count("*").alias("size")
    )
    joined = KeySummary(groups.filter(col("size") > 1), keys, "size").attach(df)
    return joined.select(col(node_col).alias("node"), "other")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected (``node``, ``other``) edges with its ``component``.

    The label is one of the component's nodes. Nodes with only self-loops are omitted.
    """
    edges, edge_count = materialize_measuring(_canonicalize_edges(edges), count("*"))
    mappings = []
    while edge_count:
        leaders = _select_leaders(edges, seed=len(mappings) // STEPS_PER_ORDER)
        mappings.append(leaders.rows.select("node", col("leader").alias("component")))
        edges, edge_count = materialize_measuring(
            _contract_edges(edges, leaders), count("*")
        )
    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = relabel(mapping, labels)
    return labels


def relabel(labels: DataFrame, mapping: DataFrame) -> DataFrame:
    """Remap each ``component`` via ``mapping`` (``node`` to ``component``), keeping unmatched ones."""
    sizes = labels.groupBy("component").agg(count("*").alias("_size"))
    renamed = mapping.select(
        col("node").alias("component"), col("component").alias("_into")
    )
    lookup = KeySummary(sizes.join(renamed, "component"), ["component"], "_size")
    relabelled = lookup.attach(labels, "left").withColumn(
        "component", coalesce("_into", "component")
    )
    return relabelled.select(*labels.columns)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    )
    return ordered.filter(col("node") != col("other")).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> KeySummary:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_hash_node = when(hash_node("node") < hash_node("other"), col("node")).otherwise(
        col("other")
    )
    endpoints = edges.select(
        min_hash_node.alias("lower"), explode(array("node", "other")).alias("node")
    )
    leaders = endpoints.groupBy("node").agg(
        min_by("lower", hash_node("lower")).alias("leader"), count("*").alias("degree")
    )
    return KeySummary(leaders, ["node"], "degree")


def _contract_edges(edges: DataFrame, leaders: KeySummary) -> DataFrame:
    # Replace one endpoint with its leader and swap the endpoints; two passes replace both.
    for _ in range(2):
        edges = leaders.attach(edges).select(
            col("other").alias("node"), col("leader").alias("other")
        )
    return _canonicalize_edges(edges)
