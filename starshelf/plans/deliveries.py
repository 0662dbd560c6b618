"""Shared loader components: input deliveries, per-delivery validation, and the run log."""

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from starshelf.functions.columns import alias_columns, coalesce_zero
from starshelf.operators.ranking import running_sum
from starshelf.operators.skew import broadcast_if_small
from starshelf.sources.csv_records import (
    CsvInput,
    Feed,
    materialize_layouts,
    parse_records,
)
from starshelf.sources.scratch import materialize
from starshelf.sources.versions import SnapshotTable, VersionStore
from starshelf.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

MERGED = "merged"
BAD_HEADER = "bad_header"
BAD_RECORD = "bad_record"
BAD_KEY = "bad_key"

_MAX_LOGGED_REJECTIONS = 20


@dataclass(frozen=True)
class Deliveries:
    """Pending batches of typed rows, identified by ``load_no``; higher numbers are more recent.

    Deliveries read from CSV also have ``headers``, with a ``header_ok`` flag per delivery, and
    a ``problem`` column in their rows.
    """

    rows: DataFrame
    headers: DataFrame | None = None

    @classmethod
    def from_csv(cls, csv: CsvInput, feed: Feed) -> "Deliveries":
        """Read each file as a separate delivery. Rows are materialized to avoid reparsing."""
        parsed = cls._parsed(csv, feed, col("file_id"))
        return cls(materialize(parsed.rows), parsed.headers)

    @classmethod
    def from_export(cls, csv: CsvInput, feed: Feed) -> "Deliveries":
        """Read all files as delivery 1. Rows are not materialized, so each action reparses them."""
        return cls._parsed(csv, feed, lit(1))

    @classmethod
    def _parsed(cls, csv: CsvInput, feed: Feed, load_no_expr: Column) -> "Deliveries":
        load_no = load_no_expr.alias("load_no")
        layouts = materialize_layouts(csv, feed)
        rows = parse_records(csv, feed, layouts).select(
            load_no, *feed.schema.names, "problem"
        )
        return cls(
            rows, layouts.groupBy(load_no).agg(bool_and("header_ok").alias("header_ok"))
        )

    @property
    def from_files(self) -> bool:
        """Whether the deliveries were read from CSV."""
        return self.headers is not None

    def summary(self, counters: Mapping[str, Column]) -> DataFrame:
        """Return each delivery's ``status`` and counters. Counters are null if parsing failed."""
        metrics = self.rows.groupBy("load_no").agg(*self.measures(counters))
        return self.verdicts(metrics, counters)

    def measures(self, counters: Mapping[str, Column]) -> list[Column]:
        """Return the aggregate expressions used to validate a delivery."""
        error_counters = {"problems": count("problem")} if self.from_files else {}
        return alias_columns({**counters, **error_counters})

    def verdicts(self, metrics: DataFrame, counters: Iterable[str]) -> DataFrame:
        """Build the ``summary`` from the precomputed ``measures`` of each non-empty delivery."""
        status = lit(MERGED)
        if self.from_files:
            metrics = self.headers.join(metrics, "load_no", "left")
            status = (
                when(~col("header_ok"), BAD_HEADER)
                .when(col("problems") > 0, BAD_RECORD)
                .otherwise(MERGED)
            )
        return metrics.select(
            col("load_no").cast("long"),
            status.alias("status"),
            *[
                when(status == MERGED, coalesce_zero(name)).alias(name)
                for name in counters
            ],
        )


@dataclass(frozen=True)
class LoadReport:
    """The result of a run: per-delivery statuses, counter totals and the table's row count."""

    table: str
    verdicts: DataFrame
    counters: dict[str, int]
    total_rows: int

    @property
    def refused(self) -> DataFrame:
        """The status rows of rejected deliveries, which left the table unchanged."""
        return self.verdicts.filter(col("status") != MERGED)

    def logged(self) -> "LoadReport":
        """Log the totals and the first few rejected deliveries, then return this report."""
        logger.info(
            "%s now has %d rows; %s", self.table, self.total_rows, self.counters
        )
        if self.counters["refused"]:
            for load_no, status, *_ in self.refused.orderBy("load_no").take(
                _MAX_LOGGED_REJECTIONS
            ):
                logger.warning(
                    "%s refused delivery %d: %s", self.table, load_no, status
                )
        return self


def is_merged() -> Column:
    """Return a predicate that matches accepted deliveries."""
    return col("status") == MERGED


def filter_by_deliveries(df: DataFrame, statuses: DataFrame) -> DataFrame:
    """Keep the rows whose ``load_no`` appears in the materialized ``statuses``."""
    return df.join(
        broadcast_if_small(statuses.select("load_no")), "load_no", "left_semi"
    )


class RunLog:
    """Delivery statuses of a table's completed runs. CSV and typed input are numbered separately."""

    def __init__(self, warehouse: Warehouse, table: str, from_files: bool = False):
        self._spark = warehouse.spark
        self._path = f"{warehouse.location}/logs/{table}/{'files' if from_files else 'deliveries'}"

    def read(self) -> DataFrame:
        """Return ``load_no``, ``status`` and ``staged_rows`` for each delivery in each run."""
        return self._runs("load_no bigint, status string, staged_rows bigint").read()

    @contextmanager
    def resuming(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield the rows of the earliest new or changed delivery and of all later deliveries.

        Changes are detected by row count and checksum, which are saved if the block succeeds.
        """
        checksum = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(20,0)"))
        incoming = materialize(
            df.groupBy(col("load_no").cast("long").alias("load_no")).agg(
                count("*").alias("rows"), checksum.alias("checksum")
            )
        )
        checkpoint = SnapshotTable(
            self._spark, f"{self._path}_finished", incoming.schema
        )
        (start_load_no,) = (
            incoming.subtract(checkpoint.read()).agg(F.min("load_no")).first()
        )
        yield df.filter(col("load_no") >= lit(start_load_no))
        if start_load_no is not None:
            checkpoint.replace(
                checkpoint.read().join(incoming, "load_no", "left_anti").union(incoming)
            )

    @contextmanager
    def recording(
        self, statuses: DataFrame
    ) -> Iterator[tuple[DataFrame, dict[str, int]]]:
        """Yield a run's persisted statuses and totals; commit to the log if the block succeeds."""
        totals = {"merged": count_if(is_merged()), "refused": count_if(~is_merged())}
        for counter in statuses.drop("load_no", "status").columns:
            totals[counter] = coalesce_zero(F.sum(counter))
        runs = self._runs(statuses.schema)
        observation = Observation()
        with runs.publishing(runs.last() + 1) as folder:
            runs.write(statuses.observe(observation, *alias_columns(totals)), folder)
            yield runs.read([folder]), observation.get

    def _runs(self, schema: StructType | str) -> VersionStore:
        return VersionStore(self._spark, self._path, schema)


def with_table_sizes(
    statuses: DataFrame, updates: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``total_rows``: the row count of ``target`` after each delivery is merged in order."""
    statuses = materialize(statuses)
    insert_counts = (
        filter_by_deliveries(updates, statuses.filter(is_merged()))
        .groupBy(*keys)
        .agg(F.min("load_no").alias("load_no"))
        .join(target, list(keys), "left_anti")
        .groupBy("load_no")
        .agg(count("*").alias("added"))
    )
    growth = statuses.join(insert_counts, "load_no", "left").withColumn(
        "added", coalesce_zero("added")
    )
    total_rows = col("added_so_far") + target.agg(count("*")).scalar()
    return running_sum(growth, ["load_no"], "added", "added_so_far").select(
        *statuses.columns, total_rows.alias("total_rows")
    )
