"""Session helpers: shared storage for jobs that write tables, models or checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present. Only a local session without it gets a
    fresh folder of its own, which is then recorded in the session so later calls agree.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_CONF, None
    )
    if value:
        return value.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    value = tempfile.mkdtemp(prefix="millwright-")
    spark.conf.set(CHECKPOINT_CONF, value)
    return value


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the shared folder for one run of one job."""
    path = f"{shared_dir(spark)}/millwright/{purpose}/{uuid.uuid4().hex}"
    found, files = hadoop_path(spark, path)
    files.mkdirs(found)
    return path


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, as Spark itself reaches them."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    found, files = hadoop_path(spark, path)
    return files.exists(found)


def is_folder(spark: SparkSession, path: str) -> bool:
    found, files = hadoop_path(spark, path)
    return files.exists(found) and files.getFileStatus(found).isDirectory()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, writing under the shared folder."""
    base = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{base}/millwright/rdd-checkpoints")
    return base


def cluster_conf(shuffle_partitions: int = 4000) -> dict[str, str]:
    """Session settings these jobs are written for, to pass to ``SparkSession.builder``.

    Adaptive execution re-plans joins from runtime sizes (so a broadcast only happens when
    the side is measured small), coalesces small shuffle partitions and splits skewed
    ones; scans read 256 MB splits; the clock is UTC, as the histories are.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    }
