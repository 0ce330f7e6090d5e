"""Session helpers: scratch and output folders taken from the Spark session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

STORE_CONF = "spark.casewise.store.root"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, from ``spark.checkpoint.dir``
    or the context's checkpoint dir.

    Where neither is set, a local session gets a fresh folder; on a cluster that
    is an error, as its executors could not reach a folder of this machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="casewise-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run's outputs.

    Under ``spark.casewise.store.root`` when set, else under the checkpoint
    folder; never reused, so concurrent or repeated runs do not collide.
    """
    base = spark.conf.get(STORE_CONF, None) or checkpoint_root(spark)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df):
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives executor loss, unlike a local one, and keeps
    the output partitioning of ``df`` so later joins on the same keys reuse it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def saved_columns(df, purpose: str):
    """Write ``df`` to a new work folder and return it as read back.

    For wide rows that several steps read in part: each reads only its columns,
    compressed, where a checkpoint is read whole every time.
    """
    folder = work_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session parse JSON objects that repeat a key, as raw reports may."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
