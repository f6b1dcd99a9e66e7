"""Session construction and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "playlake", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs rely on.

    Times are UTC, adaptive execution is on (it coalesces small shuffle
    partitions, splits skewed join partitions and turns joins whose measured
    side is small into broadcast joins), and the web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    A session that runs on this machine alone may leave it unset; it then gets a
    new temporary folder. On a cluster that would be a folder of one machine, so
    there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs keep their lakes, stream "
                "checkpoints and intermediate tables under that shared folder"
            )
        root = tempfile.mkdtemp(prefix="playlake-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to the shared folder and read back.

    Cuts the lineage like a checkpoint, but as Parquet: later reads prune
    columns and know their size, so small tables are broadcast and hot join
    partitions can be split. Lost executors cost nothing that was written.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
