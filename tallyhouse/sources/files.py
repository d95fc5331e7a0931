"""File listing on the cluster's file system (metadata only, no data through the driver)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Fully qualified paths of the files matching a Hadoop glob, sorted by name."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(path) or []
    return sorted(str(s.getPath().toString()) for s in statuses if s.isFile())


def read_first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, read through the file system without loading the rest."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"), 65536)
        return reader.readLine() or ""
    finally:
        stream.close()


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (a commit record, say); fails if it already exists.

    The file appears whole or not at all: it is written under another name and then renamed.
    """
    hpath, fs = _path(spark, path)
    if fs.exists(hpath):
        raise FileExistsError(path)
    partial, _ = _path(spark, f"{path}.{uuid.uuid4().hex}.partial")
    out = fs.create(partial, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(partial, hpath):
        raise OSError(f"could not create {path}")


def read_small_text(spark: SparkSession, path: str) -> str:
    """The whole content of a small text file."""
    jvm = spark.sparkContext._jvm
    hpath, fs = _path(spark, path)
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there."""
    hpath, fs = _path(spark, path)
    return fs.exists(hpath)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself in this run."""
    hpath, fs = _path(spark, path)
    fs.delete(hpath, True)
