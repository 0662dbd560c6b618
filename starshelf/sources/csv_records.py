"""Parse CSV files with varying layouts into typed rows, mapping columns by each file's header."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    get,
    isnull,
    lit,
    size,
    sort_array,
    transform,
    trim,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from starshelf import schemas
from starshelf.functions.columns import alias_columns
from starshelf.functions.csv_text import count_non_missing, split_fields, cast_values
from starshelf.operators.skew import broadcast_if_small
from starshelf.sources.scratch import materialize


@dataclass(frozen=True)
class Feed:
    """The schema that a loader expects in its input files."""

    schema: StructType
    optional: tuple[str, ...] = ()
    allows_extra_columns: bool = True

    def without(self, *names: str) -> "Feed":
        """Return a copy with the given columns dropped from the schema and treated as extra."""
        pruned_schema = StructType(
            [field for field in self.schema if field.name not in names]
        )
        return Feed(pruned_schema, self.optional, self.allows_extra_columns)


BOOK_FEED = Feed(schemas.BOOK_DELIVERIES, ("site_book_id",)).without(
    "cover_url", "load_no"
)
RATING_FEED = Feed(
    StructType([StructField(name, LongType()) for name in schemas.RATING_COLUMNS]),
    allows_extra_columns=False,
)


@dataclass(frozen=True)
class CsvInput:
    """Unparsed headers and records from a set of CSV files.

    ``headers`` has one row per ``file_id`` with its ``header_text``, null if there is none.
    ``records`` has ``file_id``, ``record_no`` and ``record_text`` for each data record. The text
    is null if an unclosed quote makes the record boundary ambiguous.
    ``paths`` maps each ``file_id`` to its ``path`` if the files were read from disk.
    """

    headers: DataFrame
    records: DataFrame
    paths: DataFrame | None = None

    @classmethod
    def from_records(
        cls, records: DataFrame, paths: DataFrame | None = None
    ) -> "CsvInput":
        """Build a ``CsvInput`` from records in which ``record_no`` 0 is each file's header."""
        headers = records.filter(col("record_no") == 0).select(
            "file_id", col("record_text").alias("header_text")
        )
        file_id_source = records if paths is None else paths
        files = (
            file_id_source.select("file_id").distinct().join(headers, "file_id", "left")
        )
        return cls(
            files, records.filter((col("record_no") > 0) & is_non_blank_record()), paths
        )

    def head(self, num_records: int) -> "CsvInput":
        """Return the first ``num_records`` data records of the first file."""
        is_first_file = col("file_id") == self.headers.agg(F.min("file_id")).first()[0]
        records = (
            self.records.filter(is_first_file).orderBy("record_no").limit(num_records)
        )
        return CsvInput(self.headers.filter(is_first_file), records, self.paths)


def is_non_blank_record() -> Column:
    """Return a predicate excluding empty or space-only records, which are never counted."""
    return ~trim("record_text").eqNullSafe("")


def compute_file_layouts(csv: CsvInput, feed: Feed) -> DataFrame:
    """Map each file's header to the feed schema and validate it.

    ``positions`` holds the zero-based index of each feed column among the ``width`` fields, or -1
    if it is missing. ``header_ok`` indicates whether the feed's loader accepts the header.
    """
    feed_columns = feed.schema.names
    required_columns = [name for name in feed_columns if name not in feed.optional]
    header = col("header")
    layouts = csv.headers.select(
        "file_id", coalesce(split_fields(col("header_text")), array()).alias("header")
    ).select(
        "file_id",
        size(header).alias("width"),
        transform(lit(feed_columns), lambda name: array_position(header, name) - 1)
        .cast("array<int>")
        .alias("positions"),
        sort_array(array_except(lit(required_columns), header)).alias(
            "missing_columns"
        ),
        sort_array(array_except(header, lit(feed_columns))).alias("extra_columns"),
    )
    width_ok = lit(feed.allows_extra_columns) | (col("width") == len(feed_columns))
    return layouts.withColumn("header_ok", (size("missing_columns") == 0) & width_ok)


def materialize_layouts(csv: CsvInput, feed: Feed) -> DataFrame:
    """Materialize the fixed-width columns of ``compute_file_layouts`` for joining to records."""
    layouts = compute_file_layouts(csv, feed).select(
        "file_id", "width", "positions", "header_ok"
    )
    return materialize(layouts)


def parse_records(
    csv: CsvInput, feed: Feed, layouts: DataFrame | None = None
) -> DataFrame:
    """Parse each data record into the feed's columns, with any load-blocking error in ``problem``.

    Pass ``layouts`` to reuse the output of ``materialize_layouts``. Unless there are very many
    files, layouts are broadcast to avoid shuffling the records.
    """
    if layouts is None:
        layouts = materialize_layouts(csv, feed)
    split_records = csv.records.join(broadcast_if_small(layouts), "file_id").withColumn(
        "fields", split_fields(col("record_text"))
    )
    feed_columns = feed.schema.names
    raw_values = {
        name: get("fields", get("positions", index))
        for index, name in enumerate(feed_columns)
    }
    # Cast columns of the same type as one array. One expression per column would make the
    # generated method too large for the JVM to JIT-compile, and several times slower.
    typed_arrays, parsed_values = {}, {}
    for data_type in dict.fromkeys(field.dataType for field in feed.schema):
        same_type_columns = [
            field.name for field in feed.schema if field.dataType == data_type
        ]
        array_name = f"{data_type.typeName()}_values"
        typed_arrays[array_name] = cast_values(
            array(*[raw_values[name] for name in same_type_columns]), data_type
        )
        parsed_values |= {
            name: get(array_name, index) for index, name in enumerate(same_type_columns)
        }
    parsed_count = sum(
        value.isNotNull().cast("int") for value in parsed_values.values()
    )
    is_malformed = (parsed_count < len(feed_columns)) & (
        parsed_count < count_non_missing(array(*raw_values.values()))
    )
    problem = (
        when(isnull("record_text"), "unclosed_quote")
        .when(size("fields") > col("width"), "surplus_fields")
        .when(is_malformed, "malformed_number")
    )
    output_columns = {name: parsed_values[name] for name in feed_columns} | {
        "problem": problem
    }
    return split_records.withColumns(typed_arrays).select(
        "file_id", "record_no", *alias_columns(output_columns)
    )
