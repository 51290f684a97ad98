"""Maintenance jobs for the output directory."""

from pyspark.sql import DataFrame, SparkSession

from docketry.operators.relational import create_small_dataframe
from docketry.run import Run
from docketry.schemas import INCREMENTAL_TABLES
from docketry.settings import Settings, require


def compact_tables(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Compact each stored table into a single plain Parquet directory, which is faster to scan and readable by any tool.

    Run this only while no other job is writing to the output directory. Returns each table's compacted directory.
    Superseded directories are no longer read, but are not deleted.
    """
    ctx = Run(spark, data_dir, settings, reads=[])
    require(ctx.settings.output_dir, "output_dir must be set")
    compacted = []
    for stored_table in map(ctx.stored, INCREMENTAL_TABLES):
        stored_table.compact()
        compacted += [
            (stored_table.table.name, folder) for folder in stored_table.folders()
        ]
    return create_small_dataframe(spark, compacted, "table string, folder string")
