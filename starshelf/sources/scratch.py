"""Scratch storage that survives executor loss.

Data is written under the shared ``spark.checkpoint.dir`` folder, in a per-application subfolder
that is deleted when the Spark application exits.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starshelf.session import settings
from starshelf.sources.folders import ManagedFolder

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}

_application_folders: dict[tuple[str, str], str] = {}
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    It must be configured, except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starshelf-"))
    return sc.getCheckpointDir()


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's scratch folder, creating it on first use."""
    shared_folder = get_shared_folder(spark)
    cache_key = spark.sparkContext.applicationId, shared_folder
    if cache_key not in _application_folders:
        folder = ManagedFolder(spark, shared_folder, "starshelf")
        folder.remove_at_exit()
        _application_folders[cache_key] = folder.path
    return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch storage."""
    return f"{_step_folder.get() or get_application_folder(spark)}/{prefix}-{uuid4().hex[:16]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back.

    This truncates the lineage and avoids recomputation. Unlike ``checkpoint``, it also gives
    Spark accurate size statistics, which it uses to decide whether to broadcast in a join.
    Upstream shuffle files are no longer needed afterwards, so they are cleaned up immediately.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "rows"))


def materialize_measuring(
    df: DataFrame, agg_expr: Column
) -> tuple[DataFrame, int | None]:
    """Materialize ``df`` and return it with the value of ``agg_expr`` observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, agg_expr.alias("measure")))
    return materialized_df, observation.get["measure"]


@contextmanager
def passing_storage(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Scope scratch storage to a ``with`` block and delete it if the block succeeds.

    Yields a function that materializes a single result, which is retained after the block exits.
    """
    result_path = new_scratch_path(spark, "rows")
    folder = ManagedFolder(spark, result_path.rpartition("/")[0], "steps")
    token = _step_folder.set(folder.path)
    try:
        yield lambda df: _write_and_reload(df, result_path)
    finally:
        _step_folder.reset(token)
    folder.remove()


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
