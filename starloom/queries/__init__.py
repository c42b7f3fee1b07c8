"""Named reports: each function takes a session and the folder holding the Parquet tables
(``song_catalog``, ``play_log``, ``customer_lo``, ``customer_ny``, ``salesman_lo``,
``salesman_ny``, ``retail_orders``) and returns the report as a DataFrame.

Beside the modules, ``sql/<name>.sql`` states the same report in portable SQL over the same
tables (as views named after them); the test suite runs it in DuckDB and compares.
"""

from importlib import resources


def report_sql(name: str) -> str:
    """The SQL statement of the report ``name`` (see ``sql/``)."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def report_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
