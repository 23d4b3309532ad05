"""Where jobs keep the tables and exports they write.

Jobs write under the shared folder that the cluster names in ``spark.checkpoint.dir``,
so that written tables survive the loss of any executor and every worker can read them.
Each run takes a fresh sub-folder; a job never removes a folder it did not create in the
same run.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a machine-local temporary folder would not be
    visible to the other machines of a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return str(root).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared work folder."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A path, not yet existing, for the outputs of one run of job ``name``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/tunescope/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def stable_dir(spark: SparkSession, name: str) -> str:
    """A fixed path for a table that reruns update in place, such as a registry."""
    return f"{work_root(spark)}/tunescope/{name}"
