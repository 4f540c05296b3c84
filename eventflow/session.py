"""Session settings the library reads: where to keep checkpoints and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a folder every executor can reach, so it is read from the
    session. Only a local session without the setting gets a fresh temporary folder.
    """
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not folder:
        folder = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="eventflow-")
        spark.conf.set(CHECKPOINT_DIR_KEY, folder)
        return folder
    raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    Operators that run Python per partition (state functions, Arrow batch functions)
    refer to code in this package. When the work folder is on the local file system (a
    local session), the package is zipped into it once per application and added with
    ``addPyFile``. On a cluster the package is expected on the executors already, installed
    or passed with ``--py-files``, as any job's code is.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import os
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    target = f"{work_dir(spark)}/pyfiles-{uuid.uuid4().hex[:12]}"
    if "://" not in target or target.startswith("file:"):
        local = target.split("file:", 1)[-1]
        os.makedirs(local, exist_ok=True)
        archive = os.path.join(local, "eventflow.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(root):
                for name in files:
                    if name.endswith(".py"):
                        path = os.path.join(folder, name)
                        zf.write(path, os.path.relpath(path, os.path.dirname(root)))
        sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
