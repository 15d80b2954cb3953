"""Session helpers: a shared work folder and reliable checkpoints.

Jobs write intermediate tables and their versioned targets below the folder
named by ``spark.checkpoint.dir``; on a cluster that is a shared file system,
and a cluster session without it is refused. Only a local session without
one (a test run) gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Folder for checkpoints and job scratch tables, set up once per session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(_CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {_CHECKPOINT_CONF} to a folder every executor shares")
        configured = tempfile.mkdtemp(prefix="fibreline-")
        spark.conf.set(_CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/fibreline/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder and cut its plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet below the checkpoint root and cut its plan.

    Unlike a checkpoint's rows, the files are compressed, and a later step reads only the columns it uses.
    """
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cluster_settings(shuffle_partitions: int = 4000) -> dict[str, str]:
    """Spark settings the jobs are designed for on a large cluster.

    AQE re-plans joins from runtime sizes (so a small side is broadcast only
    when measured small), coalesces small shuffle partitions and splits skewed
    ones; the RocksDB state store keeps streaming state (seen movement ids)
    off the heap.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
