"""Where jobs keep their artefacts, and file-system checks that work on any Hadoop path."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Artefacts that later jobs reuse (merged corpora, models, stream sinks) live
    here. Only a local-mode session without the setting gets a fresh folder of
    its own; on a cluster the setting is required, since a machine-local folder
    is not visible to the executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; artefacts need a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="songsift-"))
        configured = sc.getCheckpointDir()
    return configured.rstrip("/")


def artefact_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A stable folder for artefacts derived from the tables in ``data_dir``."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return "/".join([shared_dir(spark), "songsift", digest, *parts])


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete_output(spark: SparkSession, path: str) -> bool:
    """True when a Spark file output at ``path`` finished (it has a _SUCCESS marker)."""
    fs, hpath = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def working_copy(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of the shared area and read back.

    It is computed once, and a lost executor costs no more than the tasks it ran. The
    folder goes when the application ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/songsift/steps/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    fs, hpath = _fs_path(spark, path)
    fs.deleteOnExit(hpath)
    return spark.read.schema(df.schema).parquet(path)


def delete_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made itself."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file; fails if there is one at ``path`` already."""
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    return "".join(r["value"] for r in spark.read.text(path, wholetext=True).collect())
