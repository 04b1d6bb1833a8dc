"""Where jobs keep their checkpoints, stores and saved models.

A cluster names one shared folder in ``spark.checkpoint.dir``; every job that
needs durable scratch space (stream checkpoints, result tables, model
directories) takes a fresh sub-folder of it.  A local session without that
setting gets a temporary folder of its own; a cluster session without it is an
error, because a machine-local folder is invisible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _configured_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's durable scratch data."""
    root = _configured_root(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="txnwatch-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root, named after its purpose."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """The POSIX form of a ``file:`` URI, for code that writes with plain Python IO."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, once per application.

    Jobs that run Python inside tasks (the autoencoder, block cosine search,
    the sampled silhouette, row callbacks) need ``txnwatch`` on the executors.
    When it is not installed there, a zip of it is added with ``addPyFile``,
    exactly as ``--py-files`` would.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package)
    folder = tempfile.mkdtemp(prefix="txnwatch-pyfiles-")
    archive = os.path.join(folder, "txnwatch.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(base, name)
                    zf.write(path, os.path.relpath(path, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
