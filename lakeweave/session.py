"""Session construction and shared settings.

The library relies on a UTC session clock only for display; every date parse and
calendar-day computation states its time zone explicitly.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the library is designed for: adaptive execution re-plans joins
# (runtime broadcast of small sides, skew splitting) and coalesces small shuffle partitions
# towards the advisory size, so the initial shuffle partition count only needs to be large
# enough for the biggest shuffle: about one partition per 256 MB.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.shuffle.partitions": "2000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

WAREHOUSE_CONF = "lakeweave.lakehouse.root"


def build_session(master: str | None = None, app_name: str = "lakeweave", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def lakehouse_root(spark: SparkSession) -> str:
    """Root folder for tables and stream checkpoints.

    The ``lakeweave.lakehouse.root`` setting names one that later runs continue: ingests take
    only what is new, and refreshes keep the previous version of a table. Use one root per
    folder of raw tables. Without the setting, each run gets a fresh folder under the
    session's checkpoint directory (a shared location on a cluster).
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_folder(spark).rstrip('/')}/lakeweave/run-{uuid.uuid4().hex[:12]}"


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, set if need be."""
    root = checkpoint_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "No shared folder to write to: set spark.checkpoint.dir or lakeweave.lakehouse.root"
            )
        # A single-machine session: its local disk is the only disk, so a private folder
        # there serves as the checkpoint directory.
        root = tempfile.mkdtemp(prefix="run-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept in the checkpoint folder, for a small result that several
    branches of a plan need."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()
