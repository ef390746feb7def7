"""Session helpers: building a session and locating the shared work folder.

Jobs write their tables and checkpoints under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by every executor, so a lost
executor never takes written data with it.  Jobs never fall back to a
machine-local temporary folder.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job relies on.  Adaptive execution re-plans joins at run time
# (a side whose measured size is under the broadcast threshold becomes a
# broadcast; everything else stays a shuffle join), coalesces small shuffle
# partitions and splits skewed ones.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str = "cinemetrics",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or get) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session: the context's checkpoint directory, else the
    ``spark.checkpoint.dir`` setting, else a folder inside the session's
    warehouse (``spark.sql.warehouse.dir``, which a cluster keeps on shared
    storage because managed tables live there).  The context's checkpoint
    directory is set to the chosen folder so ``DataFrame.checkpoint`` uses it.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if not configured:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            configured = f"{warehouse.rstrip('/')}/_cinemetrics_checkpoints"
            log.warning("spark.checkpoint.dir is not set; using %s", configured)
        sc.setCheckpointDir(configured)
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"
