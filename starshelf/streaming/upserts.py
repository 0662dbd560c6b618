"""Streaming upserts into the fact table and the catalogue."""

from pyspark.sql import DataFrame

from starshelf.operators.upsert import OverwritePolicy
from starshelf.plans import book_loads, rating_loads
from starshelf.plans.deliveries import Deliveries, RunLog, is_merged
from starshelf.sources.warehouse import Warehouse
from starshelf.streaming.job import StreamJob


class RatingsUpsert(StreamJob):
    """Cleans incoming ratings and upserts them into the fact table, as a batch load does.

    Each stored rating records its source delivery, so the result is independent of arrival
    order, even when a delivery spans several micro-batches.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(
            warehouse.spark, f"{warehouse.location}/streams/ratings_upsert"
        )
        self._warehouse = warehouse

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        rating_loads.stage_ratings(self._warehouse, batch_df)
        rating_loads.merge_staged_ratings(self._warehouse, OverwritePolicy.IF_BETTER)

    def read(self) -> DataFrame:
        return self._warehouse.facts.read()


class BooksUpsert(StreamJob):
    """Runs the catalogue loader on each micro-batch; a rejected delivery does not stop the stream.

    Deliveries may arrive in any order, but each must arrive atomically: as a single file, or as a
    folder that is moved into place.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, f"{warehouse.location}/streams/books_upsert")
        self._warehouse = warehouse

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        book_loads.load_book_deliveries(self._warehouse, Deliveries(batch_df))

    def read(self) -> DataFrame:
        return self._warehouse.books.read()

    def refused(self) -> DataFrame:
        """Return the deliveries rejected so far, with their status."""
        return (
            RunLog(self._warehouse, book_loads.TABLE)
            .read()
            .filter(~is_merged())
            .distinct()
        )
