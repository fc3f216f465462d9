"""Caller-supplied texts as a request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def inline_texts(spark: SparkSession, texts: list[str | None], first_id: int = 0) -> DataFrame:
    """A ``(request_id, lyrics)`` table of the given texts, numbered from ``first_id``.

    For scoring a handful of pasted texts with the same code path as whole tables.
    """
    rows = [(first_id + i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "request_id long, lyrics string")
