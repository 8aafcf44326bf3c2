"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC for instants, adaptive execution for shuffle sizing and
# skewed joins, and no web UI.
BASE_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs expect.

    Without `master` the deployment's (spark-submit's) master is used. Size shuffle partitions
    to the data on a cluster (adaptive execution coalesces small ones); tests pass a few.
    """
    builder = SparkSession.builder.appName("dnstally")
    if master:
        builder = builder.master(master)
    extra = {"spark.sql.shuffle.partitions": str(shuffle_partitions)} if shuffle_partitions else {}
    for k, v in {**BASE_CONF, **extra, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    Jobs write snapshots, stream checkpoints and deltas below it. It must be a shared file system
    on a cluster; the caller sets it (spark.checkpoint.dir) when the deployment has not.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (a shared folder) before running this job")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def snapshot(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder and cut its lineage (reliable
    checkpoint: a lost executor never loses it)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write a DataFrame below the checkpoint folder and read it back.

    Like snapshot, but Spark also forgets how large it guessed the table to be. A guess multiplies the
    sizes of joined tables, so over the rounds of a loop it becomes a number of so many digits that
    planning the next round takes minutes. Loops that join their own results go through this.
    """
    path = new_work_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/dnstally/{name}-{uuid.uuid4().hex[:12]}"
