"""Percentages and captions for displaying probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_text(probability: Column) -> Column:
    """Two-decimal percentage text: floor(p * 10000 + 0.5) / 100, e.g. ``12.34``.

    The rounding is done on an integer number of hundredths, so halves never
    depend on binary formatting.
    """
    hundredths = F.floor(probability * F.lit(10000.0) + F.lit(0.5)).cast("long")
    return F.concat(
        (hundredths / F.lit(100)).cast("long").cast("string"),
        F.lit("."),
        F.lpad((hundredths % F.lit(100)).cast("string"), 2, "0"),
    )


def caption(label: Column, percent: Column) -> Column:
    """``label (12.34%)`` with the label exactly as stored."""
    return F.concat(label, F.lit(" ("), percent, F.lit("%)"))
