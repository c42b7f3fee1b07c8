"""Exact matching of logged plays to catalog songs.

A play names a song by artist, title and length. The match is exact on all three: no trimming,
case folding, Unicode normalisation or tolerance on the length, and a NULL matches nothing
(plain equi-join semantics). Both lengths stay doubles. Songs are compared by a hash of 128 bits over the
three, so that their names, which may be long, are not moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAY_KEYS = ("artist", "song", "length")
CATALOG_KEYS = ("artist_name", "title", "duration")


SONG_HASH = ("_song0", "_song1")


def with_song_hash(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The rows of ``df`` that name a song, with its hash; ``df`` itself if it has the hash already."""
    if SONG_HASH[0] in df.columns:
        return df
    return df.where(" AND ".join(f"{key} IS NOT NULL" for key in keys)).withColumns(
        {name: F.xxhash64(F.lit(seed), *keys) for seed, name in enumerate(SONG_HASH)})


def match_plays(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every (play, catalog row) pair that agrees on artist, title and length.

    Repeated plays and repeated catalog rows multiply, as an inner join does. The join is a
    shuffle on the song's hash; adaptive execution broadcasts the catalog when its scanned size
    turns out small and splits hot keys (a heavily played song) across tasks otherwise.
    """
    return (with_song_hash(plays, PLAY_KEYS).join(with_song_hash(catalog, CATALOG_KEYS), list(SONG_HASH))
            .drop(*SONG_HASH))


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """The distinct (artist_name, title, duration) triples of the catalog, without NULLs,
    renamed to the play-side names. One row per key, so joining to it never multiplies plays."""
    return (catalog.select([F.col(c).alias(p) for p, c in zip(PLAY_KEYS, CATALOG_KEYS)])
            .dropna().distinct())
