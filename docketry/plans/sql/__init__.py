"""DuckDB reference queries that cross-check the output of selected jobs at the default settings."""

from importlib.resources import files


def get_sql_statements() -> dict[str, str]:
    """Return the SQL statements keyed by job name."""
    sql_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return {file.name.removesuffix(".sql"): file.read_text() for file in sql_files}
