"""The command line writes a report as Parquet."""

from starloom.__main__ import main
from starloom.queries import retail
from tests.compare import data_dir


def test_report_command_writes_the_report(spark, scratch):
    folder = data_dir("sf0.001")
    main(["report", "sales_summary_outer", folder, f"{scratch}/outer"])
    stored = spark.read.parquet(f"{scratch}/outer")
    expected = retail.sales_summary_outer(spark, folder)
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
