"""Read input tables from their configured locations, always applying the declared schema.

Every table can be read as ``parquet`` or as ``stored`` (a table maintained by another job). Some can also be read
from the raw files that scanners and spreadsheets produce; see ``docketry.sources.files``.
"""

from pyspark.sql import DataFrame, SparkSession

from docketry.schemas import INCREMENTAL_TABLES, Table
from docketry.settings import Location
from docketry.sinks.ranges import KeySpans
from docketry.sinks.tables import StoredTable
from docketry.sources.files import FILE_FORMATS, JSON_FORMATS
from docketry.storage import SharedPath

_STORED_TABLES = {table.name: table for table in INCREMENTAL_TABLES}


def get_supported_formats(table: Table) -> list[str]:
    return [
        "parquet",
        "stored",
        *(
            file_format
            for table_name, file_format in FILE_FORMATS
            if table_name == table.name
        ),
    ]


def read_table(
    spark: SparkSession, table: Table, location: Location, key_ranges: KeySpans = None
) -> DataFrame:
    """Read an input, excluding the rows from ``read_corrupt_records``. Stored tables are pruned by ``key_ranges``."""
    if location.format == "parquet":
        return spark.read.schema(table.ddl).parquet(location.path)
    if location.format == "stored":
        stored_table = open_stored_input(spark, table, location)
        df = stored_table.read(
            key_ranges if stored_table.table.sorted_by == table.sorted_by else None
        )
        return (
            df.selectExpr("doc_id", "inline(rows)") if "rows" in df.columns else df
        ).select(*table.columns)
    df = FILE_FORMATS[table.name, location.format].read(spark, location.path)
    return (
        df.where("record IS NULL") if location.format in JSON_FORMATS else df
    ).select(*table.columns)


def read_corrupt_records(
    spark: SparkSession, table: Table, location: Location
) -> DataFrame | None:
    """Return the ``path`` and ``record`` of each JSON file or line that fails to parse, or None for other formats."""
    if location.format not in JSON_FORMATS:
        return None
    return (
        FILE_FORMATS[table.name, location.format]
        .read(spark, location.path)
        .select("path", "record")
        .dropna()
    )


def open_stored_input(
    spark: SparkSession, table: Table, location: Location
) -> StoredTable:
    """Open another job's table. The folder name identifies the table, and thus how its row versions are merged."""
    path = SharedPath(spark, location.path)
    return StoredTable(path, _STORED_TABLES.get(str(path).rpartition("/")[2], table))
