"""Writers: snapshot replace, truncate-and-load, append by name, backups.

Tables are Parquet folders.  A whole table is replaced by writing the new one once,
beside the old one, and swapping the two by renaming: whatever fails, the old or the new
table is there in full, and the next run completes a swap that was stopped half-way.
The table replaced stays beside the new one, as ``_<name>.previous``, until the next
replacement writes over it.

Where only some partitions change, ``publish_once`` first stages them in the shared
checkpoint folder, keyed by target and run, so that a run after a stop in the middle of
publishing finds that copy and completes the target first.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from marketbook.session import shared_dir


def replace_snapshot(df: DataFrame, target: str, partition_by: str | None = None) -> None:
    """Replace the table at ``target`` (rows and schema) with ``df``.

    ``df`` may read ``target`` itself.  It is written once, and a failure at any point
    leaves the old or the new table whole.  One writer at a time.
    """
    _replace_all({target: df}, partition_by)


def _replace_all(frames: dict[str, DataFrame], partition_by: str | None = None) -> None:
    """Write every new table before the first old one is touched, then swap them all."""
    for target, df in frames.items():
        complete_swap(df.sparkSession, target)
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        writer.mode("overwrite").parquet(_beside(target, "previous"))
    for target, df in frames.items():
        _swap(df.sparkSession, target)


def _beside(target: str, role: str) -> str:
    """A folder next to ``target`` that readers of the parent folder skip."""
    parent, _, name = target.rstrip("/").rpartition("/")
    return f"{parent}/_{name}.{role}" if parent else f"_{name}.{role}"


def _swap(spark: SparkSession, target: str) -> None:
    """Exchange ``target`` with the complete table written beside it."""
    new, old = _beside(target, "previous"), _beside(target, "replaced")
    replacing = _exists(spark, target)
    if replacing:
        _move(spark, target, old)
    try:
        _move(spark, new, target)
    except Exception:
        if replacing:
            _move(spark, old, target)
        raise
    if replacing:
        _move(spark, old, new)
    spark.catalog.refreshByPath(target)


def complete_swap(spark: SparkSession, target: str) -> None:
    """Finish a replacement of ``target`` that stopped between two renames, if there is one."""
    new, old = _beside(target, "previous"), _beside(target, "replaced")
    if not _exists(spark, old):
        return
    if not _exists(spark, target):
        _move(spark, new, target)
    _move(spark, old, new)


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath)


def _move(spark: SparkSession, source: str, dest: str) -> None:
    fs, hpath = _fs_path(spark, source)
    if not fs.rename(hpath, _fs_path(spark, dest)[1]):
        raise OSError(f"could not rename {source} to {dest}")


def discard(spark: SparkSession, path: str) -> None:
    """Delete a staged copy that the calling run wrote itself."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


_PUBLISHED = "/_PUBLISHED"


def publication_folder(spark: SparkSession, target: str, run_key: str) -> str:
    """Where results destined for ``target`` in the run ``run_key`` are staged."""
    digest = hashlib.sha1(f"{target}|{run_key}".encode()).hexdigest()[:20]
    return f"{shared_dir(spark)}/marketbook/publish/{digest}"


def completed_publication(spark: SparkSession, target: str, run_key: str) -> str | None:
    """A fully written staged result for ``target`` and ``run_key`` that is not yet published.

    A copy counts as published once :func:`mark_published` was called on it.
    """
    fs, base = _fs_path(spark, publication_folder(spark, target, run_key))
    if not fs.exists(base):
        return None
    for status in fs.listStatus(base):
        attempt = status.getPath()
        if fs.exists(attempt.suffix("/_SUCCESS")) and not fs.exists(attempt.suffix(_PUBLISHED)):
            return attempt.toString()
    return None


def mark_published(spark: SparkSession, staged: str) -> None:
    """Note that the target holds this staged copy, so that no later run resumes from it."""
    fs, hpath = _fs_path(spark, staged)
    fs.create(hpath.suffix(_PUBLISHED), True).close()


def stage_publication(
    df: DataFrame, target: str, run_key: str, partition_by: str | None = None
) -> str:
    """Write ``df`` once to a staged attempt folder for ``target`` and ``run_key``.

    Returns the folder; an attempt already completed for the same key is
    reused instead of being written again.
    """
    spark = df.sparkSession
    staged = completed_publication(spark, target, run_key)
    if staged is None:
        staged = f"{publication_folder(spark, target, run_key)}/attempt-{uuid.uuid4().hex[:12]}"
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        writer.parquet(staged)
    return staged


def partitioned_by(spark: SparkSession, path: str, column: str) -> bool:
    """Whether the table at ``path`` exists and is partitioned on ``column``."""
    complete_swap(spark, path)
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return False
    return any(st.getPath().getName().startswith(f"{column}=") for st in fs.listStatus(hpath))


def export_snapshot(tables: dict[str, DataFrame], dest: str) -> DataFrame:
    """Copy every table to ``dest/<name>``, replacing the last copy; count the copies.

    All copies are written before the first old one is replaced.  Returns
    ``(table_name, row_count)``, counted from the written files.
    """
    paths = {name: f"{dest.rstrip('/')}/{name}" for name in tables}
    _replace_all({paths[name]: df for name, df in tables.items()})
    counts = [
        df.sparkSession.read.parquet(paths[name]).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def restore_snapshot(spark: SparkSession, source: str, targets: dict[str, str]) -> None:
    """Replace the table at each path in ``targets`` by its copy ``source/<name>``.

    Every copy is read in full before the first table is touched, so a missing or
    unreadable one raises and leaves all tables as they were.
    """
    copies = {path: spark.read.parquet(f"{source.rstrip('/')}/{name}") for name, path in targets.items()}
    _replace_all(copies)
