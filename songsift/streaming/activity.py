"""Running counts of requests per hour and channel, kept up to date by a stream.

Requests arrive late and repeatedly. Every request id seen stays in the stream's state, so a
replay adds nothing however late it comes, and no request is dropped for lateness. Each
micro-batch adds its new requests to the counts of the batch before and writes the sum as a
snapshot of its own. A batch that is run again after a failure starts from the same earlier
snapshot and replaces its own, so that nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from songsift.functions.text import char_count, missing_text
from songsift.streaming.requests import first_delivery, read_request_stream, with_trigger
from songsift.workspace import delete_tree, is_complete_output, list_names

ACTIVITY_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("requests", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("n_chars", T.LongType()),
])
#: Snapshots that stay, so that a reader can finish with one while the next are written.
KEPT_SNAPSHOTS = 3


def hour_start(moment: Column) -> Column:
    """The first instant of the clock hour, in UTC, that a timestamp lies in."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(moment) / 3600) * 3600)


def activity_of(requests: DataFrame, text_col: str = "lyrics") -> DataFrame:
    """What each delivery counts for; small, because the text itself is left behind."""
    text = F.col(text_col)
    return requests.select(
        "request_id", "received_at", hour_start(F.col("sent_at")).alias("hour_start"), "channel",
        missing_text(text).cast("long").alias("rejected"),
        F.coalesce(char_count(text), F.lit(0)).cast("long").alias("n_chars"))


def counted(activity: DataFrame) -> DataFrame:
    """Counts per hour and channel of distinct requests."""
    return _summed(activity.withColumn("requests", F.lit(1).cast("long")))


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour_start", "channel").agg(
        *[F.sum(c).alias(c) for c in ("requests", "rejected", "n_chars")])


def _snapshots(spark: SparkSession, counts_dir: str) -> list[str]:
    """Complete snapshots, oldest first."""
    return [name for name in list_names(spark, counts_dir)
            if is_complete_output(spark, f"{counts_dir}/{name}")]


def _read(spark: SparkSession, counts_dir: str, snapshots: list[str]) -> DataFrame:
    if not snapshots:
        return spark.createDataFrame([], ACTIVITY_SCHEMA)
    return spark.read.schema(ACTIVITY_SCHEMA).parquet(f"{counts_dir}/{snapshots[-1]}")


def read_activity(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The counts as of the last finished batch; no rows before the first."""
    return _read(spark, counts_dir, _snapshots(spark, counts_dir))


def start_activity_stream(spark: SparkSession, requests_dir: str, counts_dir: str,
                          checkpoint_dir: str, max_files_per_trigger: int | None = None,
                          trigger: str | dict = "availableNow",
                          dedup_horizon: str | None = None) -> StreamingQuery:
    """Count requests as they land in ``requests_dir``; :func:`read_activity` gives the counts.

    With the same ``checkpoint_dir`` and ``counts_dir`` a stopped stream goes on where it was.
    ``dedup_horizon`` bounds the state, as :func:`~songsift.streaming.requests.first_delivery` says.
    """
    written: list[str] = []

    def add(batch: DataFrame, batch_id: int) -> None:
        session, name = batch.sparkSession, f"batch-{batch_id:012d}"
        before = [s for s in _snapshots(session, counts_dir) if s < name]
        total = _summed(_read(session, counts_dir, before).unionByName(counted(batch)))
        total.write.mode("overwrite").parquet(f"{counts_dir}/{name}")
        written.append(name)
        while len(written) > KEPT_SNAPSHOTS:  # only those that this very query wrote
            delete_tree(session, f"{counts_dir}/{written.pop(0)}")

    stream = activity_of(read_request_stream(spark, requests_dir, max_files_per_trigger))
    writer = first_delivery(stream, dedup_horizon).writeStream.foreachBatch(add).option(
        "checkpointLocation", checkpoint_dir)
    return with_trigger(writer, trigger).start()
