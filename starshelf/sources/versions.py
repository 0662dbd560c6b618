"""Atomic, versioned writes to plain Parquet.

Every write goes to a new version folder, which becomes visible only once it contains a commit
marker. A failed or interrupted job therefore leaves readers on the previous version, and a table
can be rebuilt from its own contents. Assumes a single writer per table.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starshelf import sizing
from starshelf.sources.folders import ManagedFolder, glob_paths, touch

_MARKER = "_PUBLISHED"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already committed the same version."""


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).filter(lit(False))


class VersionStore:
    """Manages the numbered version folders under a path."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._own: dict[int, ManagedFolder] = {}

    def published(self) -> dict[int, str]:
        """Return a mapping of committed versions to their folders, in ascending version order."""
        markers = glob_paths(self.spark, f"{self.path}/[0-9]*-*/{_MARKER}")
        folders = [marker.removesuffix(f"/{_MARKER}") for marker in markers]
        versions = [
            int(folder.rpartition("/")[2].partition("-")[0]) for folder in folders
        ]
        return dict(sorted(zip(versions, folders)))

    def has(self, version: int) -> bool:
        """Return whether ``version`` is committed."""
        return bool(glob_paths(self.spark, f"{self.path}/{version:08d}-*/{_MARKER}"))

    def last(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(self.published(), default=-1)

    def read(self, folders: Iterable[str] | None = None) -> DataFrame:
        """Read the given folders, or all committed versions by default."""
        folders = list(self.published().values() if folders is None else folders)
        if not folders:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    @contextmanager
    def publishing(self, version: int) -> Iterator[str]:
        """Yield a new folder to write to, and commit it if the block exits without an exception."""
        folder = ManagedFolder(self.spark, self.path, f"{version:08d}")
        try:
            yield folder.path
            if self.has(version):
                raise ConcurrentWriteError(
                    f"{self.path} already has a version {version}."
                )
        except Exception:
            folder.remove()
            raise
        touch(self.spark, f"{folder.path}/{_MARKER}")
        self._own[version] = folder

    def write(
        self, df: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Append ``df`` to a folder, matching columns by name. Missing columns become null."""
        # Cap file size: readers cannot split a row group, which can hold millions of narrow rows.
        writer = df.to(self.schema).write.option(
            "maxRecordsPerFile", sizing.ROWS_PER_TASK
        )
        writer.mode("append").partitionBy(*partition_by).parquet(folder)

    def add(self, version: int, df: DataFrame) -> bool:
        """Commit ``df`` as ``version``. Return False if that version already exists."""
        if self.has(version):
            return False
        with self.publishing(version) as folder:
            self.write(df, folder)
        return True

    def retire_before(self, min_version: int) -> None:
        """Delete versions below ``min_version`` that this instance wrote. All others are kept."""
        for expired_version in [
            version for version in self._own if version < min_version
        ]:
            self._own.pop(expired_version).remove()


class SnapshotTable:
    """A table whose latest version is a full snapshot of its rows.

    Reads fall back to ``initial`` until the first version is written, so existing data can be used
    without copying it. ``on_change`` is called after every change to the contents.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        initial: DataFrame | None = None,
        on_change: Callable[[], None] = lambda: None,
    ):
        self.versions = VersionStore(spark, path, schema)
        self._initial = initial
        self._on_change = on_change

    def folder(self) -> str | None:
        """Return the latest snapshot's folder, or None if no version has been committed."""
        return next(reversed(self.versions.published().values()), None)

    def read(self) -> DataFrame:
        """Return the table's current contents."""
        if folder := self.folder():
            return self.read_version(folder)
        return self.versions.read([]) if self._initial is None else self._initial

    def read_version(self, folder: str) -> DataFrame:
        """Read the snapshot stored in ``folder``."""
        return self.versions.read([folder])

    def create(self) -> None:
        """Write the table's first version if none exists."""
        if self.folder() is None:
            self.replace(self._initial)

    @contextmanager
    def next_version(self) -> Iterator[str]:
        """Yield a folder to write to, and commit it as the next snapshot unless the block raises.

        The previous version is retained for queries that are still reading it.
        """
        version = self.versions.last() + 1
        with self.versions.publishing(version) as folder:
            yield folder
        self._on_change()
        self.versions.retire_before(version - 1)

    def replace(self, df: DataFrame | None, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the table with ``df``, or truncate it if ``df`` is None."""
        with self.next_version() as folder:
            if df is not None:
                self.versions.write(df, folder, partition_by)

    def append_few(self, df: DataFrame) -> None:
        """Append a small DataFrame without a rewrite, as a single file so the append is atomic."""
        self.create()
        self.versions.write(df.coalesce(1), self.folder())
        self._on_change()
