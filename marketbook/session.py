"""Session-level helpers: where jobs keep their intermediate and output files.

Jobs that write (loads, model builds, backups, streams) need a folder that every
executor can see.  The cluster names it in ``spark.checkpoint.dir``; this module
reads that setting and never invents a machine-local folder on a cluster.  Only
a local-mode session without the setting (a laptop or a unit test) gets a fresh
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_FOLDER = "marketbook"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this session's jobs, from ``spark.checkpoint.dir``.

    On a local master with no setting, a new temporary folder is created and
    registered as the checkpoint folder.  On a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set: name a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketbook-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{_FOLDER}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    This cuts the lineage at a shared folder, so a lost executor replays only
    the read, and a non-deterministic upstream step is evaluated once.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
