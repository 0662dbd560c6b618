"""Read the tables in a data folder using their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starshelf import schemas
from starshelf.sources.bucketed import BucketedTable
from starshelf.sources.versions import SnapshotTable


@dataclass(frozen=True)
class DataFolder:
    """A folder that holds tables as ``<name>.parquet``, or the location of a warehouse."""

    spark: SparkSession
    path: str

    @property
    def books(self) -> DataFrame:
        """The stored catalogue, one row per ``book_id``."""
        return self._read("books", schemas.BOOKS)

    @property
    def facts(self) -> DataFrame:
        """The ratings fact table, one row per user and book."""
        path = f"{self.path}/fact_rating"
        schema = schemas.FACT_RATING
        table = BucketedTable(self.spark, path, schema, schemas.RATING_KEY)
        return table.read() if table.folder() else self._read("fact_rating", schema)

    @property
    def unchecked_facts(self) -> DataFrame:
        """The ratings fact table, read without assuming unique keys, bucketing or valid ratings."""
        return self._read("fact_rating", schemas.RATINGS_STAGING)

    @property
    def book_deliveries(self) -> DataFrame:
        """Typed but unvalidated catalogue rows, with ``load_no`` identifying the delivery."""
        return self._read("books_raw", schemas.BOOK_DELIVERIES)

    @property
    def rating_deliveries(self) -> DataFrame:
        """Typed but unvalidated ratings, with ``load_no`` identifying the delivery."""
        return self._read("ratings_raw", schemas.RATING_DELIVERIES)

    @property
    def book_records(self) -> DataFrame:
        """Catalogue CSV files, one row per record."""
        return self._read("books_csv", schemas.CSV_RECORDS)

    @property
    def rating_records(self) -> DataFrame:
        """Rating CSV files, one row per record."""
        return self._read("ratings_csv", schemas.CSV_RECORDS)

    @property
    def priors(self) -> DataFrame:
        """Prior parameters for the Bayesian score, one row per ``prior_id``."""
        return self._read("score_priors", schemas.SCORE_PRIORS)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        latest_path = SnapshotTable(self.spark, f"{self.path}/{name}", schema).folder()
        return self.spark.read.schema(schema).parquet(
            latest_path or f"{self.path}/{name}.parquet"
        )
