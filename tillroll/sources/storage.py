"""Small path helpers for job outputs, on Spark's Hadoop file system.

Folder checks (exists, list) run on Spark's driver; data never does.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class OutputExistsError(FileExistsError):
    """Raised before any write when a job's output folder already exists."""


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def ensure_absent(spark: SparkSession, path: str) -> None:
    """Fail without writing anything if ``path`` already exists."""
    if path_exists(spark, path):
        raise OutputExistsError(f"output path already exists: {path}")


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if it is missing)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder with all it holds; only for folders that the caller wrote in this run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern (empty if none)."""
    fs, p = _fs_path(spark, pattern)
    found = fs.globStatus(p)
    return sorted(str(s.getPath()) for s in found) if found is not None else []


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    There is no fallback to a machine-local folder: on a cluster that would
    lose data with the executor that wrote it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    return base.rstrip("/")


def fresh_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the shared work folder."""
    return f"{shared_work_dir(spark)}/tillroll-runs/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return it read back.

    Later steps then start from the written copy: nothing above it runs
    again, and a lost executor takes no part of it along.
    """
    path = fresh_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
