"""Session construction and the shared folder used for lineage cuts and materialised tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock (timestamps carry no zone), adaptive execution
# with skew-join splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "quarry",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It comes from the cluster's ``spark.checkpoint.dir``. Only a local-mode session without
    that setting (tests, a laptop) gets a fresh temporary folder, because a machine-local
    folder is not visible to other executors on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-ckpt-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    return sc.getCheckpointDir()


def is_folder(spark: SparkSession, path: str) -> bool | None:
    """Whether ``path`` is a folder, on any storage Spark can reach; None if nothing is there."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    storage = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return storage.getFileStatus(where).isDirectory() if storage.exists(where) else None


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: the plan restarts from files in the shared folder, so its
    partitioning and row order stay fixed however often it is read, and a lost executor
    does not force a recomputation of the whole upstream plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
