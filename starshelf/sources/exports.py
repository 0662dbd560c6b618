"""Export plain Parquet to a fixed path for consumers that do not support table versions.

An export overwrites the previous export's numbered files and empties any that are left over.
Unlike Spark's overwrite mode it deletes nothing, so a mistyped path cannot destroy unrelated data.
"""

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from starshelf.sources.folders import glob_paths, qualify_path, write_file

_FILE = "export-{:06d}.parquet"


def export_single_file(spark: SparkSession, table: pa.Table, folder: str) -> None:
    """Export a small Arrow table to ``folder`` as a single Parquet file."""
    write_file(spark, f"{folder}/{_FILE.format(0)}", _to_parquet_bytes(table))


def export_table(df: DataFrame, folder: str) -> None:
    """Export ``df`` to ``folder``, writing one file per partition through ``pyarrow.fs``.

    The export is not atomic: readers see a mix of old and new data while it runs, and after a
    failure until it is rerun.
    """
    spark = df.sparkSession
    schema = to_arrow_schema(df.schema.toNullable())
    uri = quote(qualify_path(spark, folder).replace("s3a://", "s3://", 1), safe="/:@")

    def write_part_file(part_id: int, batches: Iterator[pa.RecordBatch]) -> None:
        filesystem, path = FileSystem.from_uri(uri)
        filesystem.create_dir(path)
        with pq.ParquetWriter(
            f"{path}/{_FILE.format(part_id)}", schema, filesystem
        ) as writer:
            for batch in batches:
                writer.write_batch(batch.cast(schema))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write_part_file(TaskContext.get().partitionId(), batches)
        yield pa.record_batch({"done": [True]})

    num_files_written = df.mapInArrow(write_partition, "done boolean").count()
    existing_paths = glob_paths(spark, f"{folder}/export-{'[0-9]' * 6}.parquet")
    part_ids = {
        int(path.removesuffix(".parquet").rpartition("-")[2]) for path in existing_paths
    }
    for part_id in (part_ids | {0}).difference(range(num_files_written)):
        write_part_file(part_id, iter(()))


def _to_parquet_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink)
    return sink.getvalue().to_pybytes()
