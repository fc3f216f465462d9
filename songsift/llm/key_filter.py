"""Passing over rows whose key isn't wanted before anything wide is shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter. It takes a million rows of eight bytes at most, however many keys there are.
BITS, WORD = 63 << 20, 63


def likely_rows(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` may be in ``wanted``, a table of one column.

    No wanted row is lost, NULL keys included. How many others stay depends on how full the
    filter is: one in sixty with a million wanted keys. A join by key has to follow.
    """
    def slot(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(BITS))

    marked = wanted.select(slot(F.col(wanted.columns[0])).alias("slot")).groupBy(
        F.floor(F.col("slot") / WORD).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(slot % {WORD} as int))")).alias("bits"))
    placed = rows.select(F.struct("*").alias("row"), slot(F.col(key)).alias("slot"))
    return placed.join(F.broadcast(marked), F.floor(F.col("slot") / WORD) == F.col("word")).where(
        F.expr(f"shiftright(bits, cast(slot % {WORD} as int)) & 1L") == 1).select("row.*")
