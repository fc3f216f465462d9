"""JSON-lines output of scored requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_json_lines(results: DataFrame, path: str, id_col: str = "request_id",
                     json_col: str = "json", mode: str = "overwrite") -> None:
    """One line per request: ``{"request_id": id, "result": <result object>}``."""
    line = F.concat(F.lit('{"' + id_col + '":'), F.col(id_col).cast("string"),
                    F.lit(',"result":'), F.col(json_col), F.lit("}"))
    results.select(line.alias("value")).write.mode(mode).text(path)


def read_json_lines(spark, path: str, id_col: str = "request_id", json_col: str = "json"):
    """The (id, result object) pairs of files written by :func:`write_json_lines`.

    The result object is taken verbatim from each line, not re-serialised.
    """
    line = F.col("value")
    pattern = r'^\{"' + id_col + r'":(-?[0-9]+),"result":(.*)\}$'
    return spark.read.text(path).select(
        F.regexp_extract(line, pattern, 1).cast("long").alias(id_col),
        F.regexp_extract(line, pattern, 2).alias(json_col))
