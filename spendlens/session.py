"""Session settings and shared storage locations the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job depends on.

    Time bounds, partition-date casts and local-date formatting are written
    for a UTC session; in a zone with daylight saving an interval literal can
    span 25 hours. Of a repeated key in JSON text the last value counts, also
    within nested objects.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def storage_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, outboxes and stream outputs.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without that setting (a test or a laptop) gets a fresh folder of its
    own; a cluster session without it is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a shared folder")
    root = tempfile.mkdtemp(prefix="spendlens-")
    spark.conf.set(CHECKPOINT_DIR_CONF, root)
    return root


def fresh_folder(spark: SparkSession, kind: str) -> str:
    """A new, unused folder under the storage root for one run of a job."""
    return f"{storage_root(spark)}/spendlens/{kind}/{uuid.uuid4().hex}"


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Give ``DataFrame.checkpoint`` the shared folder when none is set."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{storage_root(spark)}/spendlens/rdd")
