"""Session settings and the shared work folder.

Jobs that materialise intermediate results (frozen snapshots, versioned bar
stores, streaming state) write below the folder named by the session's
``spark.checkpoint.dir``, which on a cluster is shared storage every executor
can reach. The library never invents a machine-local folder for that.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the operators are written for. All are standard Spark SQL settings.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "barvault",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_fallback_root: str | None = None


def use_checkpoint_dir_if_unset(path: str) -> None:
    """Register a folder to use only when a local session names no checkpoint folder."""
    global _fallback_root
    _fallback_root = path


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    a folder registered with ``use_checkpoint_dir_if_unset`` is used only when
    neither is set. Raises when none is available, because writing to a
    machine-local folder on a cluster would lose data when an executor goes
    away. The context's checkpoint folder is pointed at the same place, so
    ``DataFrame.checkpoint()`` writes there too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and _fallback_root and spark.sparkContext.master.startswith("local["):
        root = ensure_checkpoint_dir(spark, _fallback_root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use ``default`` as the checkpoint folder only when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.conf.set("spark.checkpoint.dir", default)
        spark.sparkContext.setCheckpointDir(default)
        root = default
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
