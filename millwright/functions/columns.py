"""Column-level helpers used by the rate, total and key operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_rate(rate: str | Column) -> Column:
    """Round a rate to the nearest whole number, an exact half going to the
    even neighbour (112.5 -> 112, 113.5 -> 114, -0.5 -> 0), as a long.

    ``round`` rounds halves up and a cast truncates; ``rint`` is the
    half-to-even rounding that the figures are defined with.  Null stays null.
    """
    return F.rint(col_or(rate)).cast("long")


def record_key(product: str | Column, planet: str | Column, game: str | Column) -> Column:
    """``Product-Planet-unique_game_identifier``, a null part counting as empty.

    Text is kept exactly: case, spaces and Unicode are not touched.
    """
    parts = [F.coalesce(col_or(p), F.lit("")) for p in (product, planet, game)]
    return F.concat_ws("-", *parts)


def safe_div(numerator: Column, denominator: Column) -> Column:
    """Division that yields null instead of failing or giving infinity when
    the denominator is zero."""
    return F.try_divide(numerator, denominator)


def parse_json(text: Column, kind: T.DataType) -> Column:
    """``text`` parsed as one JSON value of ``kind``; null when it is cut off,
    of another kind, or followed by anything else.

    The text is parsed as the first of two elements of an array.  Spark's parser
    stops after the first complete value, so alone it would accept text behind it.
    """
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit(", null]")), T.ArrayType(kind))
    return F.get(F.get(F.filter(F.array(wrapped), lambda values: F.size(values) == 2), F.lit(0)), F.lit(0))
