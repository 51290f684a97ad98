"""Checkpoint intermediate DataFrames to the cluster's shared scratch folder so they survive executor loss."""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame

from docketry.storage import (
    SharedPath,
    create_scratch_folder,
    scratch_scope,
    session_options,
)

# Rows can be several megabytes each, so keep row groups small and check their size after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

# Limit Arrow batches: tasks process a few megabytes at a time, but both the JVM and Python retain peak batch memory.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

# A saved step's shuffle files are never read again, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def save(frame: DataFrame, folder: SharedPath | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back, truncating its lineage."""
    spark = frame.sparkSession
    path = str(folder or create_scratch_folder(spark, "step"))
    with session_options(spark, _SMALL_BATCH_CONF):
        frame.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def leaving_only_its_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to eagerly save its result, then delete its intermediate tables and shuffle files."""

    @functools.wraps(step)
    def wrapper(frame: DataFrame, /, *args, **kwargs) -> DataFrame:
        folder = create_scratch_folder(frame.sparkSession, "result")
        with scratch_scope(), session_options(
            frame.sparkSession, _SHUFFLE_CLEANUP_CONF
        ):
            return save(step(frame, *args, **kwargs), folder)

    return wrapper
