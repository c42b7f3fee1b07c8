"""starloom: Spark jobs that turn raw music-listening and retail extracts into query-ready tables.

The package is organised by role:

* ``sources``   -- readers for Parquet tables, JSON-lines folders, CSV extracts and landed files
* ``sinks``     -- dataset and catalog-table writers that are safe to re-run
* ``functions`` -- column expressions (epoch times, calendar parts, rounding, checked casts)
* ``operators`` -- reusable relational building blocks (positional unions, exact matching,
  skew-safe top-k and run detection, partition merges)
* ``plans``     -- the derived tables and reports, as pure ``DataFrame -> DataFrame`` functions
* ``jobs``      -- end-to-end batch loads from files to stored datasets and tables
* ``streaming`` -- Structured Streaming versions of the log ingest and the sales summary
* ``queries``   -- one ``(spark, tables_folder) -> DataFrame`` function per named report
"""

from starloom.session import build_session, workspace

__all__ = ["build_session", "workspace"]
