"""Temporary overrides of the Spark session configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def settings(
    spark: SparkSession, overrides: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Apply session config overrides and restore the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
