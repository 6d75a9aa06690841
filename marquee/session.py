"""Where jobs keep the files they write along the way.

Jobs that write intermediate or output tables (checkpoints, CSV exports,
report folders, stream state, stored director tables) put them under the
shared folder the cluster names in ``spark.checkpoint.dir``, so every
executor can read them and they survive the loss of an executor.

On a single machine (a ``local`` master) with no folder configured, a fresh
temporary folder is used instead; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _context(spark: SparkSession):
    """The session's Spark context, or None where the session has none
    (a remote Spark Connect session)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def _configured(spark: SparkSession) -> str | None:
    folder = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if not folder and context is not None:
        folder = context.getCheckpointDir()
    return folder or None


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    If none is set and the master is local, a new temporary folder becomes
    the checkpoint folder; on a cluster that is an error.
    """
    folder = _configured(spark)
    if not folder:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: give the session a shared folder "
                "that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="marquee-")
        spark.conf.set("spark.checkpoint.dir", folder)
    ensure_context_folder(spark, folder)
    return folder.rstrip("/")


def ensure_context_folder(spark: SparkSession, folder: str) -> None:
    """Point the Spark context's checkpoints at ``folder`` if it has none."""
    context = _context(spark)
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(folder)


def ensure_checkpoint_folder(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has somewhere to write.

    When the folder is only named in the session's settings, the Spark
    context is pointed at it too.
    """
    shared_folder(spark)


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/marquee/{label}-{uuid.uuid4().hex}"
