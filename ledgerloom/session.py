"""Session helpers: where a job may write its tables and checkpoints.

On a cluster the only safe place for intermediate and warehouse files is the
shared folder named by ``spark.checkpoint.dir``. Jobs read it from the
session. Only where all of Spark runs in one process (a ``local`` master) may it
be unset; jobs then use a temporary folder of this machine.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session.

    Also registers it as the SparkContext checkpoint folder, so that
    ``DataFrame.checkpoint()`` writes there.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not configured and re.match(r"local(\[|$)", sc.master):
        configured = tempfile.mkdtemp(prefix="ledgerloom-")
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; configure a shared folder visible to all executors"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared folder for one job run."""
    return f"{shared_dir(spark)}/ledgerloom/{label}-{uuid.uuid4().hex[:12]}"


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are designed for (adaptive execution on, UI off)."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Partitioned writes rebalance on their partition columns; a hot value is split.
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
