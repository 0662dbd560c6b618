"""Per-book rating aggregates, updated incrementally from each delivery without a full recompute."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from starshelf.functions.scores import cast_decimals_to_double
from starshelf.operators.totals import (
    TOTALS_SCHEMA,
    add_totals,
    compute_book_totals,
    mean_rating,
    compute_totals_delta,
)
from starshelf.operators.upsert import (
    UPDATES_SCHEMA,
    facts_to_updates,
    latest_offers,
    update_precedence,
    get_valid_updates,
)
from starshelf.schemas import RATING_KEY
from starshelf.sizing import use_tasks_for_rows
from starshelf.sources.running import MergeOnReadTable
from starshelf.sources.scratch import materialize, new_scratch_path
from starshelf.sources.tables import DataFolder


class BookStats:
    """Rating count, sum and mean per book, initialized from ``facts`` and stored in ``folder``.

    Applied ratings are stored alongside the aggregates, because a later update has to subtract
    the value that it replaces.
    """

    def __init__(
        self, spark: SparkSession, folder: str, facts: DataFrame | None = None
    ):
        self._ratings = MergeOnReadTable(
            spark,
            f"{folder}/ratings",
            f"{UPDATES_SCHEMA}, previous_rating smallint",
            latest_offers,
            None if facts is None else facts_to_updates(facts),
            RATING_KEY,
        )
        self._totals = MergeOnReadTable(
            spark, f"{folder}/totals", TOTALS_SCHEMA, add_totals
        )
        if facts is not None:
            self._totals.add(0, compute_book_totals(facts))
        self._catch_up()

    def apply(self, deliveries: DataFrame) -> None:
        """Apply one or more deliveries. Idempotent: previously applied rows have no effect."""
        self._catch_up()
        with use_tasks_for_rows(deliveries.sparkSession, deliveries.count()):
            updates = materialize(latest_offers(get_valid_updates(deliveries)))
            current = latest_offers(self._ratings.rows_for(updates)).select(
                *RATING_KEY,
                col("rating").alias("previous_rating"),
                update_precedence().alias("to_beat"),
            )
            upserts = updates.join(current, RATING_KEY, "left").filter(
                isnull("to_beat") | (update_precedence() > col("to_beat"))
            )
            self._ratings.add(self._totals.last_step() + 1, upserts)
            self._catch_up()

    def read(self) -> DataFrame:
        """Return the current aggregates, one row per rated ``book_id``."""
        return self._totals.read().withColumn("avg_rating", mean_rating())

    def _catch_up(self) -> None:
        # Totals derive from persisted changes, so a failure between the two writes loses no data.
        changes = self._ratings.changes_after(self._totals.last_step())
        self._totals.add(self._ratings.last_step(), compute_totals_delta(changes))


def book_stats_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored facts per book, then apply the pending deliveries incrementally."""
    data = DataFolder(spark, data_dir)
    stats = BookStats(spark, new_scratch_path(spark, "book_stats"), data.facts)
    stats.apply(data.rating_deliveries)
    return cast_decimals_to_double(stats.read())
