"""Working folders for staged and intermediate data.

Jobs write intermediate data only under the shared folder the cluster names in
``spark.checkpoint.dir``. On a local master without that setting, a fresh
folder is made and set as the checkpoint folder; on a cluster the setting is
required, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for working data; also set as the context's checkpoint folder."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="linkharvest-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder (not created yet)."""
    return f"{shared_dir(spark)}/linkharvest/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set = set()


def ship_library(spark: SparkSession) -> None:
    """Makes this package importable by executors' Python workers (once per context).

    Operators that run Python on executors (the live lookup, the tag
    normalizer) call this first. The package is zipped in memory, written under
    the shared folder and added with ``addPyFile``, so it works however the
    driver found the package.
    """
    import io
    import os
    import zipfile

    import linkharvest

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(linkharvest.__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, names in os.walk(root):
            for n in names:
                if n.endswith(".py"):
                    full = os.path.join(folder, n)
                    z.write(full, os.path.join("linkharvest", os.path.relpath(full, root)))
    path = f"{work_dir(spark, 'lib')}/linkharvest.zip"
    jvm = sc._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    out = hp.getFileSystem(sc._jsc.hadoopConfiguration()).create(hp, False)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(path)
    _SHIPPED.add(sc.applicationId)
