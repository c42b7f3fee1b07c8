"""Joins of text pairs that differ by one or two typing errors.

An error is a character inserted, deleted or replaced. Comparing everything with everything is
avoided by cutting the known texts into pieces: of ``n + 1`` pieces, ``n`` errors leave at least one
whole, and it can have moved only a little. Both texts of a pair go into each join key, so that an
artist with very many songs, or a title that very many artists use, doesn't meet all of its namesakes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How two errors can fall on the two texts of a pair, at most.
ERROR_SPLITS = ((0, 2), (1, 1), (2, 0))


def shortened(text: Column) -> Column:
    """Hashes of ``text`` and of all texts it becomes by losing a character. Texts within one error of
    each other have one in common, and texts more than two errors apart have none."""
    less = F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda i: F.xxhash64(
        F.concat(F.substring(text, F.lit(1), i - 1), text.substr(i + 1, F.length(text)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), less))


def _piece(text: Column, length: Column, number: int, errors: int, moved: int | Column = 0) -> Column:
    """Hash of piece ``number`` of a text of ``length`` characters, looked up in ``text`` where it
    lies after moving."""
    start, end = (F.floor(length * i / (errors + 1)).cast("int") for i in (number, number + 1))
    return F.xxhash64(F.lit(number), length, text.substr(start + moved + 1, end - start))


def known_pieces(text: Column, errors: int) -> Column:
    return F.array(*(_piece(text, F.length(text), i, errors) for i in range(errors + 1)))


def possible_pieces(text: Column, errors: int) -> Column:
    """The pieces that a known text within ``errors`` of ``text`` may share with it.

    The first piece can't have moved and the last one ends where the text ends. If both are damaged,
    the one between them (two errors at most) has moved by one character at most.
    """
    found = []
    for longer in range(-errors, errors + 1):
        length = F.length(text) + longer
        found.append(_piece(text, length, 0, errors))
        if errors:
            found.append(_piece(text, length, errors, errors, -longer))
        if errors == 2:
            found += [_piece(text, length, 1, errors, moved) for moved in (-1, 0, 1)]
    return F.array_distinct(F.array(*found))


def _keys(first: Column, second: Column, pieces) -> Column:
    """A key for each way to split the errors and each combination of pieces."""
    def combined(errors: int, others: int) -> Column:
        return F.flatten(F.transform(pieces(first, errors), lambda x: F.transform(
            pieces(second, others), lambda y: F.xxhash64(F.lit(errors), x, y))))

    return F.flatten(F.array(*(combined(*split) for split in ERROR_SPLITS)))


def join_misspelt(asked: DataFrame, known: DataFrame, asked_pair: tuple[str, str], known_pair: tuple[str, str]) -> DataFrame:
    """Rows of ``asked`` with the rows of ``known`` whose two texts are within two errors in all, and
    their ``distance``.

    Column names of the two tables must differ, rows of each should be distinct, and NULL texts match
    nothing. Case, blanks and accents count as written.
    """
    pairs = (asked.withColumn("_key", F.explode(_keys(*map(F.col, asked_pair), possible_pieces)))
             .join(known.withColumn("_key", F.explode(_keys(*map(F.col, known_pair), known_pieces))), "_key").drop("_key"))
    distance = sum(F.levenshtein(F.col(a), F.col(b)) for a, b in zip(asked_pair, known_pair))
    return pairs.withColumn("distance", distance).where("distance <= 2").distinct()
