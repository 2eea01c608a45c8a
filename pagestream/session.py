"""Session settings the jobs rely on, and where they keep their outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Event times are UTC: hour floors and hour labels are computed in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only a local session without one gets a private
    folder of its own; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    own = tempfile.mkdtemp(prefix="pagestream-")
    sc.setCheckpointDir(own)
    return sc.getCheckpointDir() or own


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    root = shared_dir(spark)
    path = f"{root.rstrip('/')}/runs/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file through the cluster's file system.

    The file is written aside and renamed over the old one, so a reader always
    finds one or the other, complete.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    target, aside = (jvm.org.apache.hadoop.fs.Path(p) for p in (path, f"{path}.{uuid.uuid4().hex}"))
    out = target.getFileSystem(conf).create(aside, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    replace = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    replace[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(aside, target, replace)


def publish_folder(spark: SparkSession, aside: str, target: str) -> None:
    """Give a completely written folder its final name, which nothing has yet."""
    source, final = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (aside, target))
    fs = final.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(final.getParent())
    if not fs.rename(source, final):
        raise OSError(f"cannot rename {aside} to {target}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself has written in this run; never one that it was given."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """The content of a small marker file, or None when it does not exist."""
    if not path_exists(spark, path):
        return None
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8").strip()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    if not path_exists(spark, path):
        return []
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(p)]
