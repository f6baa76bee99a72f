"""Spark session settings suited to the pricecast jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "pricecast", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time.

    ``master`` and ``shuffle_partitions`` are set only when given; on a
    cluster the launcher decides them.  Adaptive execution coalesces small
    partitions and splits skewed ones at run time either way.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from the context's checkpoint folder, which Spark fills from
    ``spark.checkpoint.dir``.  In local mode an unset one becomes a new
    temporary folder.  On a cluster, jobs that write state refuse to run without
    one, so that nothing lands on a machine-local disk of a cluster node.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not path and sc.master.split("[")[0] == "local":  # one machine runs everything, so its own folder is shared
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricecast-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running jobs that write state")
    return path.rstrip("/")


def stored_copy(df: DataFrame, label: str) -> DataFrame:
    """The same rows, computed once and read back from a Parquet table in the shared folder.

    Like a checkpoint this cuts the lineage.  A checkpoint computes its rows
    twice, though, and can't leave out columns when it is read.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def lasting_dir(spark: SparkSession) -> str:
    """The folder above ``shared_dir``, which later sessions with the same setting find again."""
    return shared_dir(spark).rpartition("/")[0]


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> None:
    """Use ``fallback`` as checkpoint folder only when the session names none."""
    sc = spark.sparkContext
    if not (sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)):
        sc.setCheckpointDir(fallback)
