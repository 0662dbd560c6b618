"""Message passing on the bipartite user-book graph without reshuffling ratings each iteration."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starshelf.operators.skew import KeySummary, task_count

_OTHER_SIDE = {"user_id": "book_id", "book_id": "user_id"}


class RatingGraph:
    """A graph of rating edges, cached twice: partitioned and sorted by user, and by book.

    Each iteration shuffles only node values and their partial sums. The edges of high-degree
    nodes are salted. Lost cached partitions are recomputed from the source table.
    """

    def __init__(self, edges: DataFrame):
        self._tasks = task_count(edges)
        self._sides = {side: self._lay_out(edges, side) for side in _OTHER_SIDE}

    def nodes(self, side: str) -> DataFrame:
        """Return the nodes of ``side`` (``user_id`` or ``book_id``) with their ``degree``."""
        _, nodes = self._sides[side]
        return nodes.rows

    def send(self, side: str, values: DataFrame, message: Column) -> DataFrame:
        """Send ``message`` along every edge from the nodes of ``side``.

        ``values`` has one row per source node, and ``message`` may use its columns and the edge's.
        Return one row per destination node with the ``total`` of its messages and its ``degree``.
        """
        edges, nodes = self._sides[side]
        copartitioned = nodes.replicate(values).repartition(
            self._tasks, *nodes.join_keys
        )
        return (
            edges.join(copartitioned.hint("merge"), nodes.join_keys)
            .groupBy(_OTHER_SIDE[side])
            .agg(F.sum(message).alias("total"), count("*").alias("degree"))
        )

    def release(self) -> None:
        """Unpersist the cached edges."""
        for edges, _ in self._sides.values():
            edges.unpersist()

    def _lay_out(self, edges: DataFrame, side: str) -> tuple[DataFrame, KeySummary]:
        nodes = KeySummary(
            edges.groupBy(side).agg(count("*").alias("degree")), [side], "degree"
        )
        partitioned = nodes.split(edges).repartition(self._tasks, *nodes.join_keys)
        return partitioned.sortWithinPartitions(*nodes.join_keys).persist(), nodes


@contextmanager
def rating_graph(edges: DataFrame) -> Iterator[RatingGraph]:
    """Yield a ``RatingGraph`` and unpersist it on exit. Materialize results inside the block."""
    graph = RatingGraph(edges)
    try:
        yield graph
    finally:
        graph.release()
