"""Reading the raw lyric tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORPUS_A = "lyric_corpus_a"
CORPUS_B = "lyric_corpus_b"
REQUESTS = "classify_requests"

# Declared schema of the classification requests, used by batch and stream readers.
REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("lyrics", T.StringType()),
])

# Declared schema of the contributed corpus, in its own column order.
CORPUS_B_SCHEMA = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("lyrics", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("submitted_by", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Both labelled source corpora, keyed by their table names."""
    return {name: read_table(spark, data_dir, name) for name in (CORPUS_A, CORPUS_B)}


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(REQUEST_SCHEMA).parquet(table_path(data_dir, REQUESTS))
