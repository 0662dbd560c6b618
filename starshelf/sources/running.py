"""A large merge-on-read table that takes frequent small deltas without a rewrite or shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starshelf.sources.bucketed import compute_bucket_count, read_buckets, write_buckets
from starshelf.sources.folders import get_size_bytes
from starshelf.sources.versions import VersionStore

# Compact deltas into the base once they reach this fraction of its size, or this count.
FOLD_AT_SHARE = 0.25
FOLD_AT_COUNT = 500
# If the deltas total less than this size, defer compaction until there are this many.
TINY_BYTES = 2**18
TINY_COUNT = 10


class MergeOnReadTable:
    """A table that stores one delta per step and merges them with the base on read.

    ``combine`` performs the merge and must accept its own output as part of its input. Deltas are
    compacted into the base once they reach a fraction of its size, which bounds write amplification
    and never changes query results. A new table starts as a copy of ``initial``.

    Pass ``keys`` if ``combine`` only merges rows with equal, non-null keys: the base is then
    bucketed by them, and only base rows whose key appears in a delta are merged again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame],
        initial: DataFrame | None = None,
        keys: Sequence[str] = (),
    ):
        self._spark = spark
        # Step n is stored as version n + 1, reserving version 0 for the initial rows.
        self._bases = VersionStore(spark, f"{path}/base", schema)
        self._changes = VersionStore(spark, f"{path}/changes", self._bases.schema)
        self._combine = combine
        self._keys = list(keys)
        if initial is not None and self._bases.last() < 0:
            self._write_base(0, initial, compute_bucket_count(initial))

    def last_step(self) -> int:
        """Return the last committed step number, or -1 if there is none."""
        return max(self._bases.last(), self._changes.last(), 0) - 1

    def add(self, step: int, delta_df: DataFrame) -> bool:
        """Commit a step's delta atomically. Return False if the step was already committed."""
        if step <= self.last_step():
            return False
        self._changes.add(step + 1, delta_df)
        if self._fold_is_due():
            self._fold(step + 1)
        return True

    def changes_after(self, step: int) -> DataFrame:
        """Return the deltas committed after ``step``.

        A delta is retained at least until the second compaction after its commit.
        """
        deltas = self._changes.published()
        return self._changes.read(
            deltas[version] for version in deltas if version > step + 1
        )

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the unmerged base and pending delta rows whose key appears in ``keys_df``."""
        (base, deltas), unbucketed_base = self._parts(), self._bases.read(
            self._folders()[0]
        )
        # A bucketed join runs one task per bucket, too few if the keys far outnumber the base's.
        if compute_bucket_count(keys_df) > 2 * compute_bucket_count(unbucketed_base):
            base = unbucketed_base
        base, deltas = (
            df.join(keys_df, self._keys, "left_semi") for df in (base, deltas)
        )
        return base.unionByName(deltas)

    def read(self) -> DataFrame:
        """Return the base merged with any pending deltas."""
        base, deltas = self._parts()
        if not self._folders()[1]:
            return base
        if not self._keys:
            return self._combine(base.unionByName(deltas))
        delta_keys = deltas.select(*self._keys).distinct()
        merged = self._combine(
            base.join(delta_keys, self._keys, "left_semi").unionByName(deltas)
        )
        unchanged = base.join(delta_keys, self._keys, "left_anti")
        return unchanged.unionByName(merged, allowMissingColumns=True)

    def _parts(self) -> tuple[DataFrame, DataFrame]:
        base, deltas = self._folders()
        base_df = (
            read_buckets(self._bases, base[0], self._keys)
            if base
            else self._bases.read([])
        )
        return base_df, self._changes.read(deltas)

    def _folders(self) -> tuple[list[str], list[str]]:
        bases = self._bases.published()
        base_version = max(bases, default=-1)
        deltas = [
            path for v, path in self._changes.published().items() if v > base_version
        ]
        return ([bases[base_version]] if bases else []), deltas

    def _fold_is_due(self) -> bool:
        base_paths, delta_paths = self._folders()
        delta_bytes = sum(get_size_bytes(self._spark, path) for path in delta_paths)
        if len(delta_paths) < (TINY_COUNT if delta_bytes < TINY_BYTES else 2):
            return False
        base_bytes = sum(get_size_bytes(self._spark, path) for path in base_paths)
        return (
            len(delta_paths) >= FOLD_AT_COUNT
            or delta_bytes >= FOLD_AT_SHARE * base_bytes
        )

    def _fold(self, version: int) -> None:
        previous_version, (base, deltas) = self._bases.last(), self._folders()
        self._write_base(
            version, self.read(), compute_bucket_count(self._bases.read(base + deltas))
        )
        self._bases.retire_before(previous_version)
        self._changes.retire_before(previous_version + 1)

    def _write_base(self, version: int, rows: DataFrame, buckets: int) -> None:
        with self._bases.publishing(version) as folder:
            if self._keys:
                repartitioned = rows.to(self._bases.schema).repartition(
                    buckets, *self._keys
                )
                write_buckets(repartitioned, folder, self._keys, buckets)
            else:
                self._bases.write(rows, folder)
