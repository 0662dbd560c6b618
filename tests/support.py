"""Test helpers for building small tables and comparing job output with reference SQL."""

import os
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starshelf import schemas
from starshelf.sources.csv_records import CsvInput
from tests.awkward_data import make_edge_case_tables

DATA_SETS = ["sf0.001", "awkward", "empty"]
TABLES = {
    "books": schemas.BOOKS,
    "fact_rating": schemas.FACT_RATING,
    "books_raw": schemas.BOOK_DELIVERIES,
    "ratings_raw": schemas.RATING_DELIVERIES,
    "books_csv": schemas.CSV_RECORDS,
    "ratings_csv": schemas.CSV_RECORDS,
    "score_priors": schemas.SCORE_PRIORS,
}
# On small tables, query planning and compilation dominate the runtime.
SMALL_DATA_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


def start_session(checkpoint_dir: Path) -> SparkSession:
    """Get or create a local SparkSession, using a non-UTC time zone to expose time zone bugs."""
    # Reconfiguring an active session would change the storage directories its tables rely on.
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(checkpoint_dir))
        .config("spark.sql.warehouse.dir", str(checkpoint_dir / "catalog"))
        .config(map=SMALL_DATA_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def prepare_data_set(name: str, output_dir: Path) -> str:
    """Return the directory for one of ``DATA_SETS``, writing generated data to ``output_dir``."""
    if name == "awkward":
        return write_data_folder(output_dir, **make_edge_case_tables())
    return (
        write_data_folder(output_dir) if name == "empty" else get_sample_data_dir(name)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, this is the executed plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def make_arrow_table(rows: Iterable[tuple | dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame from tuples or dicts and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_csv_input(spark: SparkSession, *files: list[str]) -> CsvInput:
    """Build a CsvInput from files given as ``[header, *records]``. File IDs start at 1."""
    records = [
        (file_id, record_no, text)
        for file_id, file_records in enumerate(files, start=1)
        for record_no, text in enumerate(file_records)
    ]
    return CsvInput.from_records(make_df(spark, records, schemas.CSV_RECORDS))


def write_data_folder(output_dir: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write all ``TABLES`` to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving the DataFrame's order."""
    return [tuple(row) for row in df.select(*columns or ["*"]).collect()]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples."""
    return sort_rows(collect_rows(df, *columns))


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of an undirected graph as sets of nodes."""
    component_by_node = {}
    for a, b in edges:
        if b not in component_by_node.get(a, ()):
            merged = frozenset(
                {a, b, *component_by_node.get(a, ()), *component_by_node.get(b, ())}
            )
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the result of ``run_sql`` as a sorted list of tuples."""
    return sort_rows(zip(*run_sql(sql, data_dir).to_pydict().values()))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert columns, types and rows match the SQL result, in any row order, with float tolerance."""
    expected = run_sql(sql, data_dir)
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    expected = expected.sort_by(sort_keys)
    actual = actual.sort_by(sort_keys)
    for field in sort_fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-10, atol=1e-12, err_msg=field.name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name
