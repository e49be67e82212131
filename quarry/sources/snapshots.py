"""Committed table versions: readers see a complete version or the previous one.

A writer puts each new version of a table set into its own folder.  Version
number ``n`` is published by the file ``_commits/<n>``, which names the folder.
The file appears whole and in one step, and only if there is none yet, so of
two writers that meet, one fails, and a writer that dies at any moment leaves
nothing that stands in the way of the next.  This needs storage that can move a
file to a name only if it is free, as HDFS does, or a mounted disk with links.
Versions are never overwritten.

A writer whose version builds on an earlier one passes that one's number, so
that it fails if another version came in between.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_COMMITS = "_commits"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode()
    finally:
        stream.close()


def create_whole(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with its content in one step; false if there is one already."""
    jvm, draft = spark.sparkContext._jvm, f"{path}.{uuid.uuid4().hex}"
    write_text(spark, draft, text)
    fs, source = _fs(spark, draft)
    source, target = fs.makeQualified(source), fs.makeQualified(jvm.org.apache.hadoop.fs.Path(path))
    try:
        if target.toUri().getScheme() == "file":
            jvm.java.nio.file.Files.createLink(jvm.java.nio.file.Paths.get(target.toUri()), jvm.java.nio.file.Paths.get(source.toUri()))
        else:
            rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
            options = spark.sparkContext._gateway.new_array(rename, 1)
            options[0] = rename.NONE
            jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(source, target, options)
    except Py4JJavaError as e:
        if "AlreadyExists" in e.java_exception.getClass().getName():
            return False
        raise
    finally:
        fs.delete(source, False)
    return True


def _numbers(spark: SparkSession, root: str) -> list[int]:
    fs, p = _fs(spark, f"{root.rstrip('/')}/{_COMMITS}")
    if not fs.exists(p):
        return []
    return sorted(int(name) for st in fs.listStatus(p) if (name := st.getPath().getName()).isdigit())


def version_folder(spark: SparkSession, root: str, number: int) -> str:
    """Folder of a committed version."""
    return f"{root.rstrip('/')}/{read_text(spark, f'{root}/{_COMMITS}/{number:012d}')}"


def new_version_dir(root: str, label: str = "v") -> str:
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:16]}"


def commit(spark: SparkSession, root: str, version_dir: str, after: int | None = None) -> int:
    """Publish ``version_dir`` (a folder under ``root``) as the current version.

    With ``after``, only if version number ``after`` is still the current one
    (0: nothing is committed yet).
    """
    seq = 1 + (max(_numbers(spark, root), default=0) if after is None else after)
    if not create_whole(spark, f"{root.rstrip('/')}/{_COMMITS}/{seq:012d}", version_dir.rstrip("/").rsplit("/", 1)[1]):
        raise RuntimeError(f"another writer has committed version {seq} of {root}")
    return seq


def current_number(spark: SparkSession, root: str) -> int:
    """Number of the latest committed version; 0 when nothing is committed."""
    return max(_numbers(spark, root), default=0)


def current(spark: SparkSession, root: str) -> str | None:
    """Folder of the latest committed version, or None when nothing is committed."""
    numbers = _numbers(spark, root)
    return version_folder(spark, root, numbers[-1]) if numbers else None


def committed(spark: SparkSession, root: str) -> list[str]:
    """All committed version folders, oldest first."""
    return [version_folder(spark, root, n) for n in _numbers(spark, root)]


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))
