"""Session helpers: the shared work folder and file-system checks."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_WORK = "keyword_pulse"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none and runs in local mode, as in tests, a fresh
    folder is made and set.  On a cluster without one this raises, since a
    machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; it is needed for outputs and checkpoints")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str, *, fresh: bool = False) -> str:
    """A folder for job ``name`` under the shared checkpoint folder.

    The same name gives the same folder; ``fresh=True`` gives a new folder,
    which jobs use when no output folder is given, so a result read lazily
    later still sees its own run.
    """
    root = checkpoint_root(spark).rstrip("/")
    suffix = f"-{uuid.uuid4().hex[:12]}" if fresh else ""
    return f"{root}/{_WORK}/{name}{suffix}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it is absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a job's configuration fingerprint)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder; callers pass only folders they made in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
