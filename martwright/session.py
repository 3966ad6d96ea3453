"""Session helpers: building a session and locating the shared work area."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Codec of the tables kept in the work area: denser than the default one.
COMPRESSION = "zstd"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "martwright",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the mart relies on.

    Adaptive execution stays on so Spark can turn small joins into broadcasts,
    split skewed partitions (one station or postcode can hold a large share of
    all crimes) and coalesce tiny shuffle partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables and streaming checkpoints.

    The folder is the one the cluster names in ``spark.checkpoint.dir``. Only a
    local session without that setting gets a fresh folder of its own; on a
    cluster a machine-local folder would not survive the loss of an executor,
    so the setting is required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="martwright-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the work root for one run of a job."""
    app = spark.sparkContext.applicationId
    return "/".join([work_root(spark), "martwright", app, *parts, uuid.uuid4().hex[:12]])
