"""Session settings and the shared work folder.

Jobs that must cut lineage or stage their writes do so under the folder that the cluster
names in ``spark.checkpoint.dir``. On a cluster that folder must be shared storage; the
library never falls back to a machine-local folder there.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings this library is written for: adaptive execution re-plans joins at run time
# (broadcasting a side only once its measured size is small, splitting skewed partitions),
# timestamps are wall-clock values without a time zone, and no web server is started.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    # Checkpoints are deleted once no DataFrame refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "docsync",
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    When none is configured and Spark runs in local mode, a fresh folder on this machine
    is set, since a local session has no other machine to share it with. On a cluster an
    unset folder is an error: work must go to storage that every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="docsync-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage for this cluster"
    )


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint folder for one run's staged output."""
    return f"{checkpoint_dir(spark).rstrip('/')}/docsync-{label}-{uuid.uuid4().hex[:12]}"
