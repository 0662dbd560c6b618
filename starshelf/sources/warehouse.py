"""The warehouse: a catalogue, a fact table and a staging table for each, under one location."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import TypeVar
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, create_map, explode, lit
from pyspark.sql.types import LongType, StructField, StructType

from starshelf.schemas import (
    BOOK_ORIGINS,
    BOOKS,
    FACT_RATING,
    RATING_KEY,
    RATINGS_STAGING,
)
from starshelf.sources.bucketed import BucketedTable
from starshelf.sources.clustered import ClusteredFacts
from starshelf.sources.folders import qualify_path, sql_location
from starshelf.sources.scratch import new_scratch_path
from starshelf.sources.versions import SnapshotTable

NAMESPACE = "dwh"

Table = TypeVar("Table", bound=SnapshotTable)

_TABLE_SCHEMAS = {
    "books": BOOKS,
    "books_stg": BOOKS,
    "fact_rating": FACT_RATING,
    "ratings_stg": RATINGS_STAGING,
}


class Warehouse:
    """Manages the four warehouse tables under ``location``.

    All state is stored on the file system, so any session can open the warehouse. ``create`` also
    registers the tables in the Spark catalog as ``<namespace>.<table>``. ``books`` and ``facts``
    provide the contents of the core tables until their first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        namespace: str = NAMESPACE,
        books: DataFrame | None = None,
        facts: DataFrame | None = None,
    ):
        if not namespace.isidentifier():
            raise ValueError(f"{namespace!r} is not a valid namespace name.")
        self.spark = spark
        self.location = qualify_path(spark, location)
        self.namespace = namespace
        self._tables: dict[str, SnapshotTable] = {}
        bucketed_factory = partial(BucketedTable, keys=RATING_KEY)
        self.books = self._open("books", SnapshotTable, BOOKS, books)
        self.books_staging = self._open(
            "books_stg", SnapshotTable, _with_load_no(BOOKS)
        )
        self.facts = self._open("fact_rating", bucketed_factory, FACT_RATING, facts)
        self.ratings_staging = self._open(
            "ratings_stg", SnapshotTable, _with_load_no(RATINGS_STAGING)
        )
        self.holding = SnapshotTable(
            spark, f"{self.location}/ratings_held", FACT_RATING
        )
        # Same files as ``facts``, also exposing the typed delivery (if any) that set each rating.
        self.dated_facts = bucketed_factory(
            spark,
            self.facts.versions.path,
            _with_load_no(FACT_RATING),
            initial=None if facts is None else facts.to(_with_load_no(FACT_RATING)),
            on_change=partial(self._repoint, "fact_rating"),
        )
        # Same files as ``books``, also exposing the ``BOOK_ORIGINS`` lineage columns.
        self.dated_books = SnapshotTable(
            spark,
            self.books.versions.path,
            _with_load_no(BOOKS, BOOK_ORIGINS),
            initial=(
                None if books is None else books.to(_with_load_no(BOOKS, BOOK_ORIGINS))
            ),
            on_change=partial(self._repoint, "books"),
        )
        self._indexes = {
            key: ClusteredFacts(spark, f"{self.location}/indexes/{key}", key)
            for key in RATING_KEY
        }

    @classmethod
    def trial(
        cls,
        spark: SparkSession,
        books: DataFrame | None = None,
        facts: DataFrame | None = None,
    ) -> "Warehouse":
        """Return a warehouse in scratch storage, for runs that must not modify their input."""
        namespace = f"{NAMESPACE}_{uuid4().hex[:8]}"
        return cls(spark, new_scratch_path(spark, "warehouse"), namespace, books, facts)

    def create(self) -> None:
        """Create the namespace and any missing tables, preserving existing rows."""
        location_clause = sql_location(self.location)
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.namespace} {location_clause}"
        )
        if not self._owns_namespace():
            raise ValueError(
                f"The namespace {self.namespace} belongs to another location."
            )
        for name, table in self._tables.items():
            table.create()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.namespace}.{name} ({_TABLE_SCHEMAS[name].toDDL()}) "
                f"USING parquet {sql_location(table.folder())}"
            )
            self._repoint(name)

    def create_indexes(self) -> None:
        """Build copies of the fact table clustered by book and by user. Later loads update both."""
        for key in RATING_KEY:
            self._current_index(key)

    def update_indexes(self) -> None:
        """Refresh existing indexes from the fact table."""
        for key, index in self._indexes.items():
            if index.version() >= 0:
                self._current_index(key)

    def lookup(self, key: str, ids: Sequence[int]) -> DataFrame:
        """Look up ratings by ``book_id`` or ``user_id`` values using that key's index.

        The index is built first if it is missing, or stale after an interrupted load.
        """
        return self._current_index(key).lookup(ids)

    def describe(self) -> DataFrame:
        """Return each registered table's column names, data types and row count."""
        return reduce(DataFrame.unionByName, map(self._describe, self._tables))

    def save_result(self, name: str, df: DataFrame) -> DataFrame:
        """Save the latest result of a check or report in the warehouse and read it back."""
        table = SnapshotTable(self.spark, f"{self.location}/results/{name}", df.schema)
        table.replace(df)
        return table.read()

    def superseded_folders(self) -> list[str]:
        """List the four tables' old version folders. Runs never delete earlier runs' output."""
        versions = [
            list(table.versions.published().values()) for table in self._tables.values()
        ]
        return [folder for folders in versions for folder in folders[:-1]]

    def _open(
        self,
        name: str,
        table_factory: Callable[..., Table],
        schema: StructType,
        initial: DataFrame | None = None,
    ) -> Table:
        path = f"{self.location}/{name}"
        update_location = partial(self._repoint, name)
        table = table_factory(
            self.spark, path, schema, initial=initial, on_change=update_location
        )
        self._tables[name] = table
        return table

    def _current_index(self, key: str) -> ClusteredFacts:
        self.facts.create()
        index = self._indexes[key]
        facts_version = self.facts.versions.last()
        if index.version() < facts_version:
            index.write(self.facts.read(), facts_version)
        return index

    def _owns_namespace(self) -> bool:
        catalog = self.spark.catalog
        if not catalog.databaseExists(self.namespace):
            return False
        registered_location = unquote(catalog.getDatabase(self.namespace).locationUri)
        return qualify_path(self.spark, registered_location) == self.location

    def _repoint(self, name: str) -> None:
        qualified_name = f"{self.namespace}.{name}"
        if self._owns_namespace() and self.spark.catalog.tableExists(qualified_name):
            folder = self._tables[name].folder()
            self.spark.sql(f"ALTER TABLE {qualified_name} SET {sql_location(folder)}")

    def _describe(self, name: str) -> DataFrame:
        df = self.spark.table(f"{self.namespace}.{name}")
        column_types = create_map(
            *[lit(value) for column in df.dtypes for value in column]
        )
        return df.agg(count("*").alias("table_rows")).select(
            lit(name).alias("table_name"),
            explode(column_types).alias("column_name", "data_type"),
            "table_rows",
        )


def _with_load_no(
    schema: StructType, column_names: Sequence[str] = ("load_no",)
) -> StructType:
    """Add columns tracking each row's source delivery, so one merge can apply many deliveries."""
    return StructType(
        [*schema, *(StructField(name, LongType()) for name in column_names)]
    )
