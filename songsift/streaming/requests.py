"""Streaming jobs over classification requests landing as files.

Requests are read with a declared schema in arrival order. Replayed deliveries
of a request id are dropped by Structured Streaming's de-duplication state,
which lives in the checkpoint, so a restart neither loses nor repeats requests.
No watermark is applied: late requests are processed like any other. Sinks
are file sinks, whose commit log makes every micro-batch land exactly once.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from songsift.functions.text import char_count
from songsift.operators.corpus import request_error
from songsift.plans.classify import classify
from songsift.settings import DEFAULT_SETTINGS, ClassifierSettings
from songsift.sources.tables import REQUEST_SCHEMA

# Rows of the scored-request sink.
RESULT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("top_label", T.StringType()),
    T.StructField("top_probability", T.DoubleType()),
    T.StructField("probabilities", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("json", T.StringType()),
])

# Rows of the request log and of the rejects sink.
LOG_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("n_chars", T.IntegerType()),
    T.StructField("error", T.StringType()),
])


def read_request_stream(spark: SparkSession, requests_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests as they land in ``requests_dir`` (Parquet files), replays included."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(requests_dir)


def first_delivery(results: DataFrame, dedup_horizon: str | None = None) -> DataFrame:
    """Keeps the first result per request id; later replays add nothing.

    Applied to the compact per-request results rather than to the raw requests,
    so the stateful shuffle never carries the request texts. By default every
    request id seen stays in the state, so a replay is recognised however late
    it comes and no row is dropped for lateness. ``dedup_horizon`` (for example
    ``"7 days"``) bounds the state instead: ids are forgotten once the arrival-time
    watermark passes them, and rows arriving behind the watermark are dropped, so
    it only suits streams whose replays and stragglers come within the horizon.
    """
    if dedup_horizon is None:
        return results.dropDuplicates(["request_id"])
    return (results.withWatermark("received_at", dedup_horizon)
            .dropDuplicatesWithinWatermark(["request_id"]))


def with_trigger(writer, trigger: str | dict):
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    if isinstance(trigger, dict):
        return writer.trigger(**trigger)
    return writer.trigger(processingTime=trigger)


def start_classify_stream(spark: SparkSession, requests_dir: str, model: PipelineModel,
                          sink_dir: str, checkpoint_dir: str,
                          settings: ClassifierSettings = DEFAULT_SETTINGS,
                          max_files_per_trigger: int | None = None,
                          trigger: str | dict = "availableNow",
                          dedup_horizon: str | None = None) -> StreamingQuery:
    """Score each new request independently and append results as JSON lines.

    The model is fixed when the query starts; a new model needs a restart. See
    :func:`first_delivery` for ``dedup_horizon``.
    """
    scored = classify(read_request_stream(spark, requests_dir, max_files_per_trigger),
                      model, settings, with_json=True, carry=("received_at",))
    results = first_delivery(scored, dedup_horizon).drop("received_at")
    writer = (results.writeStream.format("json").outputMode("append")
              .option("path", sink_dir).option("checkpointLocation", checkpoint_dir))
    return with_trigger(writer, trigger).start()


def read_classify_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The committed results of a classify stream.

    Always read with the declared schema: inference would turn the probability
    map into struct fields, which clash for labels that differ only in case.
    """
    return spark.read.schema(RESULT_SCHEMA).json(sink_dir)


def request_log(stream: DataFrame, text_col: str = "lyrics") -> DataFrame:
    text = F.col(text_col)
    return stream.select("request_id", "received_at", char_count(text).cast("int").alias("n_chars"),
                         request_error(text).alias("error"))


def start_validate_stream(spark: SparkSession, requests_dir: str, log_dir: str,
                          rejects_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None,
                          trigger: str | dict = "availableNow",
                          dedup_horizon: str | None = None) -> list[StreamingQuery]:
    """Log every distinct request's length and error; append rejected ones to a rejects sink.

    Two queries over the same source, each with its own checkpoint and sink.
    """
    queries = []
    for name, sink, keep_rejects_only in (("log", log_dir, False), ("rejects", rejects_dir, True)):
        rows = request_log(read_request_stream(spark, requests_dir, max_files_per_trigger))
        if keep_rejects_only:  # before de-duplication, so that its state holds rejects only
            rows = rows.filter(F.col("error").isNotNull())
        rows = first_delivery(rows, dedup_horizon)
        writer = (rows.writeStream.format("parquet").outputMode("append")
                  .option("path", sink).option("checkpointLocation", f"{checkpoint_dir}/{name}"))
        queries.append(with_trigger(writer, trigger).start())
    return queries


def read_parquet_sink(spark: SparkSession, sink_dir: str, schema: T.StructType = LOG_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).parquet(sink_dir)


def run_to_end(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for available-now queries to consume everything, re-raising their failures."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream failed: {q.exception()}")
