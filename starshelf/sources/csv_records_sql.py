"""DuckDB reference SQL for the CSV parsing rules, supporting up to 18 decimal places."""

from pyspark.sql.types import DecimalType, StringType, StructField

from starshelf.functions.csv_text import MISSING_VALUE_TOKENS
from starshelf.sources.csv_records import Feed

_NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
_FIELDS = """list_transform(
    regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"?|[^,]*)', 1),
    lambda field: CASE WHEN field LIKE '"%'
        THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE field END)"""


def headers(table: str) -> str:
    """Build a subquery that returns each file's ``header`` as a list of column names."""
    return f"""(
    SELECT file_id, coalesce(any_value({_FIELDS}) FILTER (record_no = 0), []) AS header
    FROM {table} GROUP BY file_id)"""


def required_columns_sql(feed: Feed) -> str:
    """Return the feed's required columns as a SQL list literal."""
    return str([name for name in feed.schema.names if name not in feed.optional])


def records(table: str, feed: Feed) -> str:
    """Build a subquery that returns each data record's typed values and ``problem``."""
    raw_columns = ", ".join(
        f"present[list_position(header, '{name}')] AS {name}_text"
        for name in feed.schema.names
    )
    typed_columns = ", ".join(
        f"{_cast_field_sql(field)} AS {field.name}" for field in feed.schema
    )
    is_malformed = " OR ".join(
        f"({name}_text IS NOT NULL AND {name} IS NULL)" for name in feed.schema.names
    )
    return f"""(
    SELECT file_id, record_no, {typed_columns},
           CASE WHEN len(fields) > len(header) THEN 'surplus_fields'
                WHEN {is_malformed} THEN 'malformed_number' END AS problem
    FROM (
        SELECT *, {raw_columns} FROM (
            SELECT *, list_transform(fields, lambda text:
                CASE WHEN text NOT IN {MISSING_VALUE_TOKENS} THEN text END) AS present
            FROM (
                SELECT *, {_FIELDS} AS fields FROM {table} JOIN {headers(table)} USING (file_id)
                WHERE record_no > 0 AND trim(record_text, ' ') <> ''
            )
        )
    ))"""


def _cast_field_sql(field: StructField) -> str:
    raw_column = f"{field.name}_text"
    sql_type = field.dataType.simpleString()
    if isinstance(field.dataType, StringType):
        return raw_column
    decimal_expr = f"CASE WHEN {raw_column} ~ '{_NUMBER_PATTERN}' THEN TRY_CAST(trim({raw_column}) AS DECIMAL(38, 18)) END"
    if isinstance(field.dataType, DecimalType):
        return f"TRY_CAST(round({decimal_expr}, 2) AS {sql_type})"
    return f"CASE WHEN {decimal_expr} = trunc({decimal_expr}) THEN TRY_CAST({decimal_expr} AS {sql_type}) END"
