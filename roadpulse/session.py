"""Session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every roadpulse job relies on or benefits from. Times are read and
# written in UTC; AQE re-plans shuffles at run time (coalescing small
# partitions and splitting skewed ones).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "roadpulse", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a SparkSession with roadpulse's recommended settings.

    On a cluster, leave ``master`` unset and size ``shuffle_partitions`` to
    the data (roughly input bytes / 128 MB); AQE coalesces the rest.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder for tables, checkpoints and stores written by jobs.

    It is the cluster's ``spark.checkpoint.dir`` (or a checkpoint dir set on
    the SparkContext). When neither is set and Spark runs in local mode, a
    fresh local folder is registered as the checkpoint dir; on a cluster an
    absent setting is an error, since a machine-local folder would not
    survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roadpulse-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the storage root for one run of ``job``."""
    return f"{storage_root(spark)}/{job}/{uuid.uuid4().hex}"
