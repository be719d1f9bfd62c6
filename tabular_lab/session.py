"""Session-level helpers: the shared work folder and shipping this package to Python workers."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

#: Spark sends rows to Python workers in batches of up to 10,000, and these of up to 64 MB. A worker and
#: the executor hold such a batch several times over, so batches of long rows are kept smaller.
BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
SPARKS_OWN = "67108864b"

_lock = threading.Lock()
_shipped: set[str] = set()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only when the
    session has none and runs in local mode is a fresh private folder created and registered,
    so single-machine runs work; on a cluster an unset checkpoint dir is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder before running jobs"
        )
    with _lock:
        current = jsc.sc().getCheckpointDir()
        if current.isDefined():
            return current.get()
        path = tempfile.mkdtemp(prefix="tabular-lab-")
        spark.sparkContext.setCheckpointDir(path)
        return jsc.sc().getCheckpointDir().get()


def output_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work dir for one written table."""
    return os.path.join(work_dir(spark), "tables", f"{name}-{uuid.uuid4().hex[:12]}")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table that several jobs read, and return it as read back."""
    out = output_path(df.sparkSession, name)
    df.write.parquet(out)
    return df.sparkSession.read.parquet(out)


def ship_package(spark: SparkSession) -> None:
    """Make ``tabular_lab`` importable on Python workers (``addPyFile`` of a zip, once per app).

    Grouped-map kernels are pickled by reference to this package, so workers must import it.
    """
    app = spark.sparkContext.applicationId
    with _lock:
        if app in _shipped:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        tmp = tempfile.mkdtemp(prefix="tabular-lab-pkg-")
        archive = os.path.join(tmp, "tabular_lab.zip")
        with zipfile.ZipFile(archive, "w") as zf:
            for root, _dirs, files in os.walk(pkg_dir):
                if "__pycache__" in root:
                    continue
                for f in files:
                    if f.endswith((".py", ".sql")):
                        full = os.path.join(root, f)
                        zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
        spark.sparkContext.addPyFile(archive)
        _shipped.add(app)


def bound_batches(spark: SparkSession) -> None:
    """Bound the bytes that Python workers receive at once, unless the session does."""
    if spark.conf.get(BATCH) == SPARKS_OWN:
        spark.conf.set(BATCH, str(BATCH_BYTES))
