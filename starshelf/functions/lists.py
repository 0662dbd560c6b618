"""Per-row aggregation over array columns, without a shuffle or a hash table."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)


def make_entry(key: Column, value: Column) -> Column:
    """Build an entry for ``totals_by_key`` from a non-null key and an integer value."""
    return struct(key.alias("key"), value.cast("long").alias("value"))


def totals_by_key(entries: Column, min_count: Column | None = None) -> Column:
    """Return ``key``, ``count`` and ``total`` for each key with at least ``min_count`` entries."""
    lookahead = 0 if min_count is None else greatest(min_count - 1, lit(0))

    def aggregate_sorted(sorted_entries: Column) -> Column:
        def key_at(index: Column) -> Column:
            return get(sorted_entries, index)["key"]

        def find_boundaries(indexes: Column, offset: Column | int) -> Column:
            return F.filter(
                indexes, lambda i: ~key_at(i).eqNullSafe(key_at(i + offset))
            )

        def add_value(acc: Column, index: Column) -> Column:
            value = get(sorted_entries, index)["value"]
            return coalesce(acc + value, acc, value)

        def aggregate_run(first: Column, last_start: Column) -> Column:
            last = last_start + lookahead
            total = aggregate(sequence(first, last), lit(None).cast("long"), add_value)
            count = (last - first + 1).cast("long")
            return struct(
                key_at(first).alias("key"), count.alias("count"), total.alias("total")
            )

        def aggregate_runs(starts: Column) -> Column:
            return zip_with(
                find_boundaries(starts, -1),
                find_boundaries(starts, lookahead + 1),
                aggregate_run,
            )

        # Find the positions that start ``min_count`` consecutive entries with the same key.
        positions = F.slice(
            sequence(lit(0), size(sorted_entries)), 1, size(sorted_entries)
        )
        if min_count is None:
            return aggregate_runs(positions)
        return _evaluate_once(
            F.filter(positions, lambda i: key_at(i) == key_at(i + lookahead)),
            aggregate_runs,
        )

    return _evaluate_once(sort_array(entries), aggregate_sorted)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    # Bind the value to a lambda argument so it is not recomputed at every reference.
    return get(transform(array(value), func), 0)
