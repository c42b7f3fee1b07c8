"""Hand-checked results on the small inputs of tests/fixtures.py."""

from decimal import Decimal

from pyspark.sql import functions as F

from starloom.plans import listening, retail
from tests.fixtures import catalog_frame, log_frame, retail_frames


def test_matched_and_outer_summaries_differ_as_specified(spark):
    c_lo, c_ny, orders, s_lo, s_ny = retail_frames(spark)
    matched = {(r.name, r.city): r.total_purch_amt
               for r in retail.sales_summary_matched(c_lo, c_ny, orders, s_lo, s_ny).collect()}
    outer = {(r.name, r.city): round(r.tot_purch_amt, 2)
             for r in retail.sales_summary_outer(c_lo, c_ny, orders, s_lo, s_ny).collect()}
    assert matched == {("Kim", "London"): Decimal("150.35"), ("Lee", "London"): None,
                       ("Max", "New York"): Decimal("25.50")}
    assert outer == {("Kim", "London"): 200.60, ("Lee", "London"): 0.0, ("Max", "New York"): 25.50,
                     (None, None): 7.00}


def test_matched_summary_is_sorted_by_name_nulls_first(spark):
    frames = list(retail_frames(spark))
    frames[4] = frames[4].union(spark.createDataFrame([(50, None, "Nowhere", 0.1)], frames[4].schema))
    frames[2] = frames[2].union(spark.createDataFrame([(8, 1.0, None, 3, 50)], frames[2].schema))
    names = [r.name for r in retail.sales_summary_matched(*frames).collect()]
    assert names == [None, "Kim", "Lee", "Max"]


def test_matched_summary_fails_on_decimal_overflow(spark):
    c_lo, c_ny, orders, s_lo, s_ny = retail_frames(spark)
    big = orders.withColumn("purch_amt", F.lit(6.0e7))
    try:
        retail.sales_summary_matched(c_lo, c_ny, big, s_lo, s_ny).collect()
    except Exception as exc:
        assert "decimal(10,2)" in str(exc)
    else:
        raise AssertionError("an overflowing total must fail")


def test_star_schema_on_golden_rows(spark):
    catalog, log = catalog_frame(spark), log_frame(spark)
    assert listening.dim_songs(catalog).count() == 2
    artists = listening.dim_artists(catalog).collect()
    assert len(artists) == 2 and {a.artist_id for a in artists} == {"AR1"}
    assert {a.location for a in artists} == {"Oslo", ""}  # empty location stays empty, not NULL
    users = sorted((u.user_id, u.level) for u in listening.dim_users(log).collect())
    assert users == [("", "free"), ("7", "free"), ("7", "paid"), ("8", "free")]
    assert listening.fact_songplays(log, catalog).count() == 2
    assert listening.fact_songplays(log, listening.catalog_subtree(catalog)).count() == 1


def test_time_dimension_on_golden_rows(spark):
    rows = {r.ts: tuple(r)[1:] for r in listening.dim_time(log_frame(spark)).collect()}
    assert rows == {
        1546214400000: ("2018-12-31 00:00:00", 2018, 12, 1, 2, 31, 0),
        1609459200000: ("2021-01-01 00:00:00", 2021, 1, 53, 6, 1, 0),
        1609459200500: ("2021-01-01 00:00:00", 2021, 1, 53, 6, 1, 0),
        None: (None,) * 7,
    }


def test_fact_sql_form_equals_dataframe_form(spark):
    catalog, log = catalog_frame(spark), log_frame(spark)
    a = listening.fact_songplays(log, catalog)
    b = listening.fact_songplays_sql(log, catalog)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.select(a.columns).collect()))
