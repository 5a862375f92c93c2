"""Rows of a large table whose ids are among some others, found without a shuffle of that table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: 4 MB, whatever the number of ids.
BITS = 2 ** 25


def _place(c: str) -> tuple[Column, Column]:
    """The 64-bit word of the filter that an id falls into, and its bit there."""
    at = F.pmod(F.xxhash64(c), F.lit(BITS))
    return F.shiftright(at, 6), F.pmod(at, F.lit(64)).cast("int")


def probably_among(rows: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """All ``rows`` whose ``column`` occurs in the same column of ``ids``, and a few others.

    A filter of fixed size, filled by an aggregation and broadcast, decides
    row by row.  With few ids for its size hardly any other row passes; with
    very many, all do, so callers must not rely on the others being gone.
    """
    word, bit = _place(column)
    marks = ids.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_mark")).groupBy(
        "_word").agg(F.bit_or("_mark").alias("_marks"))
    held = F.call_function("shiftrightunsigned", F.col("_marks"), bit).bitwiseAND(F.lit(1)) == 1
    return rows.join(F.broadcast(marks), word == F.col("_word")).where(held).select(*[rows[f"`{c}`"] for c in rows.columns])
