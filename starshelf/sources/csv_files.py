"""Extract headers and records from CSV files, reading each file's splits in parallel.

Spark's CSV source would apply the first file's column order to a whole folder, and reads each
multiline file in a single task. Files are numbered from 1 in path order, and a zero-byte file has
no header.

An unclosed quote would pull the following lines into its field. It is detected when the file ends
inside the quoted field, or when the next quote appears mid-field. The record's text is then set to
null, and loaders reject the file.
"""

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from starshelf.functions.csv_text import closes_mid_field, ends_inside_quotes
from starshelf.operators.skew import broadcast_if_small
from starshelf.schemas import CSV_RECORDS
from starshelf.sources.csv_records import CsvInput, is_non_blank_record
from starshelf.sources.scratch import materialize

# When sampling, a quote that is still open after this many lines is treated as unclosed.
SAMPLE_RECORD_LINES = 10_000


def read_single_line_csv(spark: SparkSession, path: str) -> CsvInput:
    """Read numeric CSV files with one record per line, such as ratings.

    ``record_no`` is null because numbering the records would require a shuffle. The first line is
    treated as a header only if it contains a letter.
    """
    lines = _read_lines(spark, path)
    # Numeric-only lines collapse into one group per file, which keeps this aggregation small.
    header_candidate = when(col("line").rlike("[A-Za-z]"), col("line")).alias(
        "header_line"
    )
    in_first_split = col("split") == 0
    first_lines = (
        lines.filter(in_first_split)
        .groupBy("path", header_candidate)
        .agg(F.min("position").alias("position"), count("*").alias("copies"))
        .groupBy("path")
        .agg(min_by(struct("header_line", "copies"), "position").alias("first"))
    )
    files = materialize(
        _build_file_listing(lines).join(
            first_lines.select("path", "first.*"), "path", "left"
        )
    )
    # Filtering the header by text also drops its duplicates, so add those back as data records.
    is_header = in_first_split & col("line").eqNullSafe(col("header_line"))
    data_lines = lines.join(broadcast_if_small(files), "path").filter(~is_header)
    duplicate_headers = files.filter(isnotnull("header_line")).withColumn(
        "line", explode(array_repeat("header_line", (col("copies") - 1).cast("int")))
    )
    record_columns = [
        "file_id",
        lit(None).cast("long").alias("record_no"),
        _strip_carriage_return("line").alias("record_text"),
    ]
    records = data_lines.select(*record_columns).unionByName(
        duplicate_headers.select(*record_columns)
    )
    headers = files.select(
        "file_id", _strip_carriage_return("header_line").alias("header_text")
    )
    return CsvInput(
        headers, records.filter(is_non_blank_record()), files.select("file_id", "path")
    )


def read_multi_line_csv(spark: SparkSession, path: str) -> CsvInput:
    """Read CSV files whose quoted fields may contain line breaks, such as the book catalogue.

    Whether a split starts inside a quoted field depends on all preceding splits. Each split is
    therefore evaluated for both start states, and one summary row per split resolves which applies.
    """
    split_window = Window.partitionBy("path", "split").orderBy("position")
    raw_lines = _read_lines(spark, path)
    files = _build_file_listing(raw_lines)
    lines = materialize(
        _with_quote_states(raw_lines).withColumns(
            {
                "if_outside": _ends_inside_quotes(split_window, starts_inside=False),
                "if_inside": _ends_inside_quotes(split_window, starts_inside=True),
            }
        )
    )
    ends_inside = _select_by_start_state("if_inside", "if_outside")
    ends_record = (~ends_inside).cast("long")
    lines = lines.join(
        materialize(_compute_split_start_states(lines).join(files, "path")),
        ["path", "split"],
    )
    lines = lines.withColumns(
        {
            "record_no": col("records_before")
            + F.sum(ends_record).over(split_window)
            - ends_record,
            "continues": coalesce(lag(ends_inside).over(split_window), "starts_inside"),
        }
    )
    record_key = ["file_id", "record_no"]
    is_unclosed = bool_or(closes_mid_field(col("line"))) | bool_and(ends_inside)
    unclosed_records = (
        lines.filter("continues")
        .groupBy(*record_key)
        .agg(is_unclosed.alias("is_unclosed"))
    )
    unclosed_records = materialize(
        unclosed_records.filter("is_unclosed").select(*record_key)
    )

    sorted_lines = sort_array(collect_list(struct("split", "position", "line")))
    records = (
        lines.join(unclosed_records, record_key, "left_anti")
        .groupBy(*record_key)
        .agg(array_join(sorted_lines["line"], "\n").alias("record_text"))
        .withColumn("record_text", _strip_carriage_return("record_text"))
        .unionByName(unclosed_records, allowMissingColumns=True)
    )
    return CsvInput.from_records(materialize(records), files)


def read_csv_head(spark: SparkSession, path: str, num_records: int) -> CsvInput:
    """Read the header and first ``num_records`` records of the first file without a full scan."""
    first_file = min(spark.read.text(path).inputFiles(), default=None)
    lines = _with_quote_states(
        _read_lines(spark, unquote(first_file) if first_file else path)
    )
    lines = lines.withColumn("closes_mid_field", closes_mid_field(col("line")))
    line_limit, records, reached_eof = num_records + 1, [], False
    while len(records) <= num_records and not reached_eof:
        line_limit *= 4
        head_lines = lines.take(line_limit)
        reached_eof = len(head_lines) < line_limit
        records = list(_iter_head_records(head_lines, reached_eof))
    rows = [
        (1, record_no, text)
        for record_no, text in enumerate(records[: num_records + 1] or [None])
    ]
    return CsvInput.from_records(spark.createDataFrame(rows, CSV_RECORDS))


def _iter_head_records(
    head_lines: list[Row], reached_eof: bool
) -> Iterator[str | None]:
    record_lines, is_header = [], True
    for line_no, row in enumerate(head_lines, start=1):
        in_quotes = row.if_inside if record_lines else row.if_outside
        must_end = (reached_eof and line_no == len(head_lines)) or len(
            record_lines
        ) == SAMPLE_RECORD_LINES
        is_unclosed = bool(record_lines) and (
            row.closes_mid_field or (in_quotes and must_end)
        )
        record_lines.append(row.line)
        if is_unclosed or must_end or not in_quotes:
            text = "\n".join(record_lines).removesuffix("\r")
            if is_header or text.strip(" "):
                yield None if is_unclosed else text
            record_lines, is_header = [], False


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line"),
    )


def _build_file_listing(lines: DataFrame) -> DataFrame:
    # URIs without a host have three slashes in inputFiles() but one in _metadata.file_path.
    paths = sorted(path.replace(":///", ":/", 1) for path in lines.inputFiles())
    file_ids = pa.array(range(1, len(paths) + 1), pa.int64())
    listing = pa.table({"path": pa.array(paths, pa.string()), "file_id": file_ids})
    return lines.sparkSession.createDataFrame(listing)


def _with_quote_states(lines: DataFrame) -> DataFrame:
    """Add flags for whether each line ends inside quotes, one per possible start state."""
    line = col("line")
    return lines.withColumns(
        {
            "if_outside": ends_inside_quotes(line),
            "if_inside": ends_inside_quotes(concat(lit('"'), line)),
        }
    )


def _compute_split_start_states(lines: DataFrame) -> DataFrame:
    """Compute whether each split starts inside quotes and how many records end before it."""
    file_window = Window.partitionBy("path").orderBy("split")
    record_count = _select_by_start_state("records_if_inside", "records_if_outside")
    return (
        lines.groupBy("path", "split")
        .agg(
            max_by("if_outside", "position").alias("if_outside"),
            max_by("if_inside", "position").alias("if_inside"),
            count_if(~col("if_outside")).alias("records_if_outside"),
            count_if(~col("if_inside")).alias("records_if_inside"),
        )
        .withColumn(
            "ends_inside", _ends_inside_quotes(file_window, starts_inside=False)
        )
        .withColumn(
            "starts_inside", lag("ends_inside", default=False).over(file_window)
        )
        .withColumn(
            "records_before", F.sum(record_count).over(file_window) - record_count
        )
        .select("path", "split", "starts_inside", "records_before")
    )


def _ends_inside_quotes(window: WindowSpec, starts_inside: bool) -> Column:
    """Return whether each row ends inside quotes by composing state transitions over ``window``.

    Each row holds its end state for both start states. If the two are equal, the row resets the
    state to that value; otherwise it preserves or toggles the incoming state.
    """
    if_outside = col("if_outside")
    if_inside = col("if_inside")
    toggle_count = count_if(if_outside & ~if_inside).over(window)
    reset_offset = when(if_outside == if_inside, if_outside.cast("int") + toggle_count)
    parity_offset = coalesce(
        last(reset_offset, ignorenulls=True).over(window), lit(int(starts_inside))
    )
    return (parity_offset + toggle_count) % 2 == 1


def _select_by_start_state(if_inside: str, if_outside: str) -> Column:
    return when(col("starts_inside"), col(if_inside)).otherwise(col(if_outside))


def _strip_carriage_return(column: str) -> Column:
    text = col(column)
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
