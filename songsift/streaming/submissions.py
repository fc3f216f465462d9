"""A merged corpus that grows as contributed songs stream in.

The corpus folder holds the songs it was founded with and, beside them, the sink of the
submission stream. Every submission id seen stays in the stream's state, so a replay adds
nothing however late it comes, and no submission is dropped for lateness. The sink's commit
log and the checkpoint make each submission land exactly once, restarts included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from songsift.operators.corpus import merged_corpus, union_sources
from songsift.settings import REQUIRED_COLUMNS
from songsift.sources.tables import CORPUS_B_SCHEMA
from songsift.streaming.requests import with_trigger
from songsift.workspace import is_complete_output, path_exists

CORPUS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in REQUIRED_COLUMNS])


def found_corpus(spark: SparkSession, sources: dict[str, DataFrame], corpus_dir: str) -> None:
    """Write the songs that the corpus starts with, unless it has been founded already."""
    if not is_complete_output(spark, f"{corpus_dir}/founding"):
        merged_corpus(sources).write.parquet(f"{corpus_dir}/founding")


def start_submission_stream(spark: SparkSession, submissions_dir: str, corpus_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None,
                            trigger: str | dict = "availableNow") -> StreamingQuery:
    """Add each submission that lands in ``submissions_dir`` to the corpus once."""
    reader = spark.readStream.schema(CORPUS_B_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    submissions = reader.parquet(submissions_dir).select("submission_id", *REQUIRED_COLUMNS)
    songs = merged_corpus({"submissions": submissions.dropDuplicates(["submission_id"])})
    writer = songs.writeStream.format("parquet").outputMode("append").option(
        "path", f"{corpus_dir}/submissions").option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, trigger).start()


def read_growing_corpus(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The corpus as of the last finished batch of submissions."""
    parts = [f"{corpus_dir}/founding", f"{corpus_dir}/submissions"]
    return union_sources([spark.read.schema(CORPUS_SCHEMA).parquet(p) for p in parts if path_exists(spark, p)])
