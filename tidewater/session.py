"""Session helpers: recommended settings and the shared work folder."""

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC so timestamps read as written, adaptive
# execution for runtime join and partition choices, no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "tidewater", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`. Where
    it is unset on a local session a fresh folder is made and set; on a
    cluster an unset value is an error, since a machine-local folder would
    not survive a lost executor."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running the streaming jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables and stream checkpoints, under the
    shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
