"""Session-level helpers: the shared work folder and Hadoop file-system access.

Jobs that write (layouts, loads, merges, streams) put their output under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach. Only a
local-mode session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up when a local session lacks one."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="ledgerlens-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ledgerlens/{name}-{uuid.uuid4().hex[:12]}"


def fs_path(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as a Hadoop Path."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = fs_path(spark, path)
    return bool(fs.exists(jpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path``; empty when it does not exist."""
    fs, jpath = fs_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` in one file-system rename: the commit step of every write."""
    fs, jsrc = fs_path(spark, src)
    _, jdst = fs_path(spark, dst)
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not rename {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this job created itself in the same run."""
    fs, jpath = fs_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def touch(spark: SparkSession, path: str) -> None:
    fs, jpath = fs_path(spark, path)
    fs.create(jpath, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file."""
    fs, jpath = fs_path(spark, path)
    stream = fs.create(jpath, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """A small UTF-8 text file."""
    fs, jpath = fs_path(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.java.util.Scanner(stream, "UTF-8").useDelimiter("\\A").next()
    finally:
        stream.close()
