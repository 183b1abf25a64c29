"""Session helpers: building a session for command-line use and locating the
shared folder where jobs keep models, outputs and stream checkpoints.

Everything that jobs persist goes under the cluster's shared ``spark.checkpoint.dir``.
Only a session without other machines gets a folder of its own if that is unset.
What serves only the running application goes when it ends.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

from fraudscope.sources import storage

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Scratch folder of each running application, by its id and the shared folder.
_scratch: dict[tuple[str, str], str] = {}


def build_session(master: str | None = None, app_name: str = "fraudscope", **conf: str) -> SparkSession:
    """A session with adaptive execution on, suited to the jobs in this package."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Checkpoints go once nothing refers to them any more.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.partition("[")[0] == "local":
        root = tempfile.mkdtemp(prefix="fraudscope-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return root


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark), "fraudscope", *parts)


def fresh_shared_path(spark: SparkSession, *parts: str) -> str:
    """An unused path in the application's own part of the shared folder, which is removed when it ends.

    What must outlast the application belongs under ``shared_path`` or a folder of the caller's.
    """
    run = (spark.sparkContext.applicationId, shared_path(spark))
    if run not in _scratch:
        folder = shared_path(spark, "runs", uuid.uuid4().hex)
        storage.make_temporary(spark, folder)
        _scratch[run] = folder
    return posixpath.join(_scratch[run], *parts, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes ``checkpoint()`` write to the shared folder named in the settings."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
