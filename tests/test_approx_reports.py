"""Approximate reports stay within their stated error of the exact answers."""

import duckdb

from starloom.queries import listening
from tests.compare import data_dir


def test_distinct_listeners_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {(r.year, r.month): r.listeners
           for r in listening.distinct_listeners_monthly_approx(spark, folder).collect()}
    exact = dict(((y, m), n) for y, m, n in duckdb.sql(f"""
        SELECT year(make_timestamp(CAST(trunc(ts / 1000) AS BIGINT) * 1000000)) y,
               month(make_timestamp(CAST(trunc(ts / 1000) AS BIGINT) * 1000000)) m, count(DISTINCT userId)
        FROM '{folder}/play_log.parquet'
        WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND userId <> ''
        GROUP BY 1, 2""").fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_length_quantiles_within_one_percent_of_rank(spark):
    folder = data_dir("sf0.01")
    rows = listening.song_length_quantiles_approx(spark, folder).collect()
    lengths = {}
    for level, length in duckdb.sql(f"""SELECT level, length FROM '{folder}/play_log.parquet'
                                        WHERE page = 'NextSong' AND length IS NOT NULL""").fetchall():
        lengths.setdefault(level, []).append(length)
    assert {r.level for r in rows} == set(lengths)
    for r in rows:
        values = sorted(lengths[r.level])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            low = sum(1 for x in values if x < v)
            high = sum(1 for x in values if x <= v)
            assert low - 0.01 * n <= q * n <= high + 0.01 * n, (r.level, q)
