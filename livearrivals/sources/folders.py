"""Write-once folders on the cluster's file system.

Every write goes to a new folder whose name carries a random token; a folder
counts only once Spark's commit marker ``_SUCCESS`` is in it. A retried or
replayed write therefore never deletes or overwrites earlier output: readers
skip uncommitted folders, and a batch already committed is not written again.
Listing goes through Hadoop's FileSystem, so the same code works on local
disks, HDFS and object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Readers rely on the commit marker, so every write asks for it explicitly
# even where a cluster default turns it off.
COMMIT_MARKER_OPTION = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed_children(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Names of committed sub-folders of ``root`` starting with ``prefix``, sorted."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    names = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)):
                names.append(name)
    return sorted(names)


def child_names(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Names in ``root`` starting with ``prefix``, sorted; hidden ones and those of checksums are left out."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(jroot)]
    return sorted(n for n in names if n.startswith(prefix) and not n.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file."""
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears whole under its name; raises if the name is taken."""
    fs, jpath = _fs(spark, path)
    partial = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(jpath.getParent(), f".{token()}")
    stream = fs.create(partial)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(jpath) or not fs.rename(partial, jpath):
        raise FileExistsError(path)


def token() -> str:
    return uuid.uuid4().hex[:10]


def write_once(
    df: DataFrame, root: str, prefix: str, fmt: str = "parquet", partition_by: list[str] | None = None
) -> str | None:
    """Write ``df`` to ``root/<prefix>-<token>`` unless ``prefix`` is committed.

    Returns the folder written, or None when an earlier run committed it.
    """
    spark = df.sparkSession
    if committed_children(spark, root, prefix + "-"):
        return None
    path = f"{root.rstrip('/')}/{prefix}-{token()}"
    writer = df.write.format(fmt).mode("errorifexists").options(**COMMIT_MARKER_OPTION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_committed(spark: SparkSession, root: str, prefix: str, schema=None, fmt: str = "parquet") -> DataFrame | None:
    """Union of every committed folder under ``root`` starting with ``prefix``.

    With ``schema`` an empty result is an empty DataFrame of that schema;
    without it (for folders with partition columns) it is None.
    """
    paths = [f"{root.rstrip('/')}/{n}" for n in committed_children(spark, root, prefix)]
    if not paths:
        return spark.createDataFrame([], schema) if schema is not None else None
    if schema is not None:
        return spark.read.schema(schema).format(fmt).load(paths)
    frames = [spark.read.format(fmt).load(p) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
