"""Session helpers: loading the server's tables and choosing where jobs keep files.

Jobs that write intermediate or final files put them under the shared folder the
cluster names in ``spark.checkpoint.dir``, one fresh sub-folder per run, so that a
lost executor can be replaced and its work re-read by any other.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Taken from the running context or from ``spark.checkpoint.dir``. Only a local
    session without either gets a fresh temporary folder; a cluster session without
    one is an error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="skein-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:16]}"


def unique_table_name(label: str) -> str:
    """A catalog table name that no earlier run has used."""
    return f"skein_{label}_{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and continue from the stored copy."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
