"""Where jobs put the files they make: checkpoints, side tables, exports.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, never under a machine-local temporary folder, and
each run takes a fresh sub-folder so no run reads or removes another's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises if none is configured."""
    root = spark.sparkContext.getConf().get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(f"{CHECKPOINT_DIR_CONF} is not set; jobs need a shared folder for their files")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/eventide/{purpose}-{uuid.uuid4().hex}"


def completed_parts(spark: SparkSession, folder: str, name: str) -> list[int]:
    """The numbers ``k`` of all sub-folders ``name=k`` whose write has finished, in order."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(int(mark.getPath().getParent().getName().split("=")[1]) for mark in found or [])


def read_small_file(spark: SparkSession, path: str) -> str:
    """The text of a small file in any file system that Spark reaches."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).open(path)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, replacing an earlier one, in any file system that Spark reaches."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
