"""Small file-system helpers over Hadoop's FileSystem API, so that jobs work on
any storage the cluster is configured for (HDFS, object stores, local)."""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Creates an empty marker file, replacing any earlier one."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small file that nobody sees before it is whole."""
    fs, p = _fs_path(spark, path)
    _, hidden = _fs_path(spark, posixpath.join(posixpath.dirname(path), f".{posixpath.basename(path)}.part"))
    stream = fs.create(hidden, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not fs.rename(hidden, p):
        raise FileExistsError(f"{path} has been written by another job")


def size(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    fs, p = _fs_path(spark, path)
    return fs.getContentSummary(p).getLength()


def remove(spark: SparkSession, path: str) -> None:
    """Removes a file or folder, which the caller must have made itself."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def make_temporary(spark: SparkSession, path: str) -> None:
    """Makes a new folder that is removed, with all that it holds, when the application's JVM ends."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    fs.mkdirs(p)
    fs.deleteOnExit(p)


def identity(spark: SparkSession, path: str) -> str:
    """A digest of a table's files (name, size, time), which changes whenever the table is written anew."""
    fs, p = _fs_path(spark, path)
    files = sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(p))
    return hashlib.sha1(repr(files).encode()).hexdigest()[:16]


# Folders whose content is replaced as a whole: each version lies in a folder of
# its own and counts only once its mark is written, so a writer that dies
# half-way leaves the version before it in force.

def committed_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """The finished versions under ``root``, oldest first, each with the note it was committed with."""
    marks = [name.partition("-") for name in child_names(spark, posixpath.join(root, "_commits"))]
    return dict(sorted((int(version), note) for version, _, note in marks if version.isdigit()))


def version_path(root: str, version: int) -> str:
    return posixpath.join(root, f"v={version}")


def commit_version(spark: SparkSession, root: str, version: int, note: str = "") -> None:
    touch(spark, posixpath.join(root, "_commits", f"{version}-{note}" if note else str(version)))
