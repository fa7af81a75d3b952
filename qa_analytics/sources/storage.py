"""Shared storage locations for intermediate tables, checkpoints and job outputs.

Everything a job writes for itself goes under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never a machine-local temporary folder, so a
lost executor or a restarted driver can still find it.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; fails if the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the function that makes its path objects."""
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    return path_of(path).getFileSystem(spark._jsc.hadoopConfiguration()), path_of


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark can reach."""
    files, path_of = file_system(spark, path)
    return files.exists(path_of(path))


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    files, path_of = file_system(spark, path)
    if not files.exists(path_of(path)):
        return []
    return sorted(status.getPath().getName() for status in files.listStatus(path_of(path)))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back, for several uses of one computation."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(rejects: DataFrame, name: str, out: str | None = None) -> str:
    """Writes what job ``name`` could not use to ``out``, or else to a fresh shared folder; returns and logs the path."""
    path = out or work_dir(rejects.sparkSession, f"{name}-rejects")
    rejects.write.mode("overwrite").parquet(path)
    logging.getLogger(__name__).info("%s: rejects are in %s", name, path)
    return path


def publish_parts(
    spark: SparkSession, staged: str, column: str, target: Callable[[str], str], replaced: str | None = None
) -> list[str]:
    """Renames the ``column=value`` folders of a table this run has just written to ``target(value)``.

    If any target exists, none is renamed and ``FileExistsError`` is raised; but with
    ``replaced``, existing targets are first moved into that folder, and back again if
    the new part can't take their place. The staging folder is removed either way.
    Returns the targets in order.
    """
    files, path_of = file_system(spark, staged)
    folder = path_of(staged)

    def move(source, path: str) -> None:
        if not files.rename(source, path_of(path)):
            raise OSError(f"could not rename {source} to {path}")

    try:
        prefix = f"{column}="
        parts = {
            target(p.getName().removeprefix(prefix)): p
            for p in (status.getPath() for status in files.listStatus(folder)) if p.getName().startswith(prefix)
        }
        taken = sorted(t for t in parts if path_exists(spark, t))
        if taken and not replaced:
            raise FileExistsError(f"path already exists: {', '.join(taken)}")
        if taken:
            files.mkdirs(path_of(replaced))
        for path, part in sorted(parts.items()):
            if path not in taken:
                move(part, path)
                continue
            old = f"{replaced}/{path.rsplit('/', 1)[1]}"
            move(path_of(path), old)
            try:
                move(part, path)
            except Exception:
                move(path_of(old), path)
                raise
        return sorted(parts)
    finally:
        files.delete(folder, True)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/qa_analytics/{name}-{uuid.uuid4().hex[:12]}"
