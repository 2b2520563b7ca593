"""Reports, batch jobs and summaries built from the operators.

Some queries also have a plain-SQL statement of their result (DuckDB
dialect, tables as views named after them) stored beside the code; tests
compare the Spark jobs with it.
"""

from importlib.resources import files


def sql_text(name: str) -> str:
    """The SQL statement stored as ``<name>.sql`` in this package."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
