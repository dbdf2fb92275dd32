"""Session settings and the shared work folder."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution for runtime join choice,
# partition coalescing and skewed-join splitting; UTC so dates never shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "stellate", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Jobs that write intermediate tables or streaming state keep them there, so
    that every executor sees them and a lost executor loses nothing. A
    session running on one machine (a local master) without the setting gets
    a fresh folder of its own; on a cluster the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or _shared_checkpoint_dir(spark)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stellate-work-"))
        path = _shared_checkpoint_dir(spark)
    return path.rstrip("/")


def _shared_checkpoint_dir(spark: SparkSession) -> str | None:
    """The folder given to setCheckpointDir, without the sub-folder that Spark
    adds for each session, so that later sessions find what this one stores."""
    path = spark.sparkContext.getCheckpointDir()
    return re.sub(r"/[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}/?$", "", path) if path else None


def published_folder(spark: SparkSession, name: str, root: str) -> str:
    """Where a job publishes the tables it derives from the folder ``root``:
    the same place in every session, and another one for every root."""
    return f"{work_root(spark)}/{name}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def new_run_id() -> str:
    """A run id that sorts by start time and never repeats."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared work root for one run of one job."""
    return f"{work_root(spark)}/{purpose}/{new_run_id()}"
