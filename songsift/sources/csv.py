"""Lossless headed CSV: one dialect for writing and reading corpora.

Quoted fields may hold newlines, carriage returns, doubled quotes, commas and
backslashes; edge white space is kept. Multi-line CSV cannot be split inside a
file, so corpora are written as many part files and read back in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songsift.functions.text import null_if_marker
from songsift.settings import NULL_MARKERS, REQUIRED_COLUMNS

# Reader and writer options of the lossless dialect.
CSV_DIALECT: dict[str, str] = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}

MERGED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in REQUIRED_COLUMNS])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as headed CSV part files; ``overwrite`` replaces earlier output."""
    df.write.mode(mode).options(**CSV_DIALECT).csv(path)


def _require_files(df: DataFrame, path: str) -> DataFrame:
    if not df.inputFiles():
        raise FileNotFoundError(f"no CSV files at {path}")
    return df


def read_source_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    null_markers: tuple[str, ...] = NULL_MARKERS,
) -> DataFrame:
    """Read a headed source CSV under a declared schema, turning null markers into nulls.

    A path without files raises an error naming it.
    """
    df = _require_files(spark.read.schema(schema).options(**CSV_DIALECT).csv(path), path)
    return df.select(*[
        null_if_marker(F.col(f.name), null_markers).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ])


def read_headed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed source CSV with its own columns, all as text, without null markers."""
    columns = spark.read.options(**CSV_DIALECT).csv(path).columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return read_source_csv(spark, path, schema)


def read_merged_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a merged corpus written by :func:`write_csv` under its known schema."""
    return _require_files(spark.read.schema(MERGED_SCHEMA).options(**CSV_DIALECT).csv(path), path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV inferring column types from the files.

    Inference costs an extra pass over the data; prefer :func:`read_merged_csv`
    when the schema is known. Columns of dates such as ``2019-05-01`` stay text. A
    column of digits only becomes a number, so leading zeros are lost there.
    """
    df = spark.read.options(**CSV_DIALECT).option("inferSchema", "true").option(
        "preferDate", "false").csv(path)
    return _require_files(df, path)
