"""Command line: ``spark-submit starloom/__main__.py <command> ...`` or ``python -m starloom``.

Commands:

* ``listening-load INPUT OUTPUT [--fact-subfolders A/A/A]`` -- the star-schema load;
* ``retail-refresh CSV_DIR RAW_ZONE PROCESSED_ZONE [--raw-location L] [--processed-location L]``;
* ``retail-external CSV_DIR RAW_ZONE PROCESSED_ZONE [--mode append]``;
* ``report NAME TABLES OUTPUT`` -- any report of :mod:`starloom.queries`, written as Parquet.

Retail commands read ``customer_lo.csv``, ``customer_ny.csv``, ``salesman_lo.csv``,
``salesman_ny.csv`` and ``orders.csv`` from CSV_DIR.
"""

from __future__ import annotations

import argparse

from starloom.session import build_session

RETAIL_FILES = {"customer_lo": "customer_lo.csv", "customer_ny": "customer_ny.csv",
                "salesman_lo": "salesman_lo.csv", "salesman_ny": "salesman_ny.csv",
                "orders": "orders.csv"}


def _report(name: str):
    from starloom.queries import listening, retail
    for module in (listening, retail):
        for candidate in (f"{name}_query", name):
            fn = getattr(module, candidate, None)
            if callable(fn) and getattr(fn, "__module__", "").startswith("starloom.queries"):
                return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starloom", description="Listening and retail loads and reports on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("listening-load", help="song catalog and event log JSON to the five star-schema datasets")
    p.add_argument("input", help="folder holding song-data/ and log-data/")
    p.add_argument("output", help="folder for songs, artists, users, time and songplays")
    p.add_argument("--fact-subfolders", default="*/*/*",
                   help="catalog subfolders the songplays are matched against (default: all)")
    helps = {"retail-refresh": "reset zones, load five CSV extracts, store the matched summary",
             "retail-external": "register the shards in place, load orders, store the outer summary"}
    for name, text in helps.items():
        p = sub.add_parser(name, help=text)
        p.add_argument("csv_dir", help="folder holding the five CSV extracts")
        p.add_argument("raw_zone", help="database for the raw tables")
        p.add_argument("processed_zone", help="database for the summary table")
        p.add_argument("--raw-location", help="storage folder of the raw zone (refresh only)")
        p.add_argument("--processed-location", help="storage folder of the processed zone (refresh only)")
        p.add_argument("--mode", default="overwrite", choices=["overwrite", "append"],
                       help="replace or append orders and summary rows (external load only)")
    p = sub.add_parser("report", help="run one named report and write it as Parquet")
    p.add_argument("name", help="report name, e.g. top_songs_monthly")
    p.add_argument("tables", help="folder holding the Parquet tables")
    p.add_argument("output", help="folder to write the report to")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "listening-load":
        from starloom.jobs.listening import dataset_row_counts, run_listening_load
        run_listening_load(spark, args.input, args.output, fact_subfolders=args.fact_subfolders)
        dataset_row_counts(spark, args.output).show()
    elif args.command in ("retail-refresh", "retail-external"):
        from starloom.jobs.retail import run_retail_external, run_retail_refresh
        sources = {k: f"{args.csv_dir.rstrip('/')}/{v}" for k, v in RETAIL_FILES.items()}
        if args.command == "retail-refresh":
            run_retail_refresh(spark, sources, args.raw_zone, args.processed_zone,
                               args.raw_location, args.processed_location).show()
        else:
            run_retail_external(spark, sources, args.raw_zone, args.processed_zone, args.mode).show()
    else:
        _report(args.name)(spark, args.tables).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
