"""A copy of the fact table clustered by one id column, serving as a secondary index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from starshelf.schemas import FACT_RATING, RATING_KEY
from starshelf.sources.bucketed import (
    BucketedTable,
    compute_bucket_count,
    use_bucket_partitioning,
    write_buckets,
)


class ClusteredFacts:
    """Ratings bucketed and sorted by ``key``, with a bucket count that grows with the data.

    A point lookup scans one bucket, and grouping or joining on the key needs no shuffle. Writes
    are range-partitioned on both ids, which spreads a hot key across several tasks.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        if key not in RATING_KEY:
            raise ValueError(
                f"Facts can be clustered by one of {RATING_KEY}, not by {key!r}."
            )
        self._table = BucketedTable(spark, path, FACT_RATING, [key])
        self._key = key

    def version(self) -> int:
        """Return the fact table version held by this copy, or -1 if it was never written."""
        return self._table.versions.last()

    def write(self, facts: DataFrame, version: int = 0) -> None:
        """Write a newer version of the fact table."""
        buckets = compute_bucket_count(facts)
        range_columns = [self._key, *(name for name in RATING_KEY if name != self._key)]
        bucket_id = pmod(F.hash(self._key), lit(buckets))
        partitioned_facts = facts.to(FACT_RATING).repartitionByRange(
            bucket_id, *range_columns
        )
        previous_version = self.version()
        with self._table.versions.publishing(version) as folder:
            with use_bucket_partitioning(facts.sparkSession, buckets):
                write_buckets(
                    partitioned_facts, folder, [self._key], buckets, sort=True
                )
        self._table.versions.retire_before(previous_version)

    def read(self) -> DataFrame:
        """Return all ratings."""
        return self._table.read()

    def lookup(self, ids: Sequence[int]) -> DataFrame:
        """Return the ratings whose clustering key is in ``ids``."""
        return self.read().filter(col(self._key).isin(list(ids)))
