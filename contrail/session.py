"""Session helpers: building a session and finding shared working folders.

Jobs that write intermediate tables, stream checkpoints or lineage cuts put them
under the folder the cluster names in ``spark.checkpoint.dir``. That folder must
be on shared storage (HDFS, S3, ...), because executors may be lost at any time
and a restarted task has to find what an earlier one wrote.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Session settings every contrail job expects. Adaptive execution re-plans
#: shuffles at run time (partition coalescing, skew-join splitting), which is
#: what keeps the hot shuttle route and the busiest flight number from
#: becoming one straggler task.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "contrail",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings above plus ``conf``.

    ``master`` is left to ``spark-submit`` when not given, so the same job runs
    locally and on a cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    It is read from ``spark.checkpoint.dir`` (or a folder already set with
    ``setCheckpointDir``). Only a local session without either gets a fresh
    temporary folder; on a cluster the setting is required, since a folder
    local to the driver machine is invisible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        root = tempfile.mkdtemp(prefix="contrail-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/contrail/{job}/{uuid.uuid4().hex}"
