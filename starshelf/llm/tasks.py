"""Run NumPy and Arrow code inside Spark tasks, on batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from io import BytesIO
from math import ceil
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import starshelf
from starshelf.llm.arrays import lengths_to_offsets, run_start_mask
from starshelf.sources.folders import write_file
from starshelf.sources.scratch import new_scratch_path

BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they don't need it installed."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(starshelf.__file__).parent
    buffer = BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.write(module_path, module_path.relative_to(package_dir.parent))
    path = f"{new_scratch_path(spark, 'starshelf')}.zip"
    write_file(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``.

    Unused Arrow memory is released afterwards so that idle workers do not retain it.
    """

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    ship_library(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key_column: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: StructType | str,
) -> DataFrame:
    """Group rows by the integer ``key_column`` and apply ``func`` to each group.

    The caller must keep group sizes bounded. Unlike ``applyInArrow``, this batches small groups
    into a single transfer to Python.
    """

    def apply_to_groups(batches: Batches) -> Batches:
        results = map(func, _iter_groups(batches, key_column))
        return (result for result in results if result is not None and result.num_rows)

    return map_batches(
        df.repartition(key_column).sortWithinPartitions(key_column),
        apply_to_groups,
        schema,
    )


def group_count(spark: SparkSession, num_items: int, items_per_group: int) -> int:
    """Return the number of groups needed for ``num_items``, at least one per shuffle partition."""
    return max(
        ceil(num_items / items_per_group),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def limit_batch_size(
    batches: Iterable[pa.RecordBatch],
    get_row_sizes: Callable[[pa.RecordBatch], pa.Array],
    limit: int = BATCH_BYTES,
) -> Batches:
    """Split batches into slices of total size at most ``limit``, yielding oversized rows alone."""
    for batch in batches:
        offsets = lengths_to_offsets(get_row_sizes(batch))
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1, np.searchsorted(offsets, offsets[start] + limit, "right") - 1
            )
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(batch: pa.RecordBatch) -> pa.Array:
    """Return the byte length of each row's ``text``, for use with ``limit_batch_size``."""
    return pc.binary_length(batch["text"])


def _iter_groups(batches: Batches, key_column: str) -> Batches:
    chunks, current_key = [], None
    for batch in batches:
        keys = batch[key_column].to_numpy()
        starts = np.flatnonzero(run_start_mask(keys)).tolist()
        for start, stop in zip(starts, [*starts[1:], len(keys)]):
            if chunks and keys[start] != current_key:
                yield pa.concat_batches(chunks)
                chunks = []
            chunks.append(batch.slice(start, stop - start))
            current_key = keys[start]
    if chunks:
        yield pa.concat_batches(chunks)
