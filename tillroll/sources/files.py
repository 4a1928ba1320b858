"""Small file operations through Hadoop's FileSystem API, so they work on any cluster store
(local disk, HDFS, object stores) the session is configured for."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> bool:
    """Creates ``path`` holding ``text``, written to a sibling temporary file and renamed into
    place, so readers never see a partial file. An existing file is left as it is (the call
    returns False), which makes publishing a marker idempotent."""
    p, fs = _path(spark, path)
    if fs.exists(p):
        return False
    tmp, _ = _path(spark, path + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise OSError(f"could not move {path}.tmp into place")
    return True


def read_text(spark: SparkSession, path: str) -> str | None:
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def listing(spark: SparkSession, pattern: str) -> dict[str, str]:
    """The size and time of every file that matches ``pattern`` or lies below a folder that does."""
    p, fs = _path(spark, pattern)
    found = {}
    for match in fs.globStatus(p) or ():
        below = fs.listFiles(match.getPath(), True)
        while below.hasNext():
            status = below.next()
            found[str(status.getPath())] = f"{status.getLen()}:{status.getModificationTime()}"
    return found


def delete_own(spark: SparkSession, path: str) -> None:
    """Deletes a folder this process created in the same run (never an input path)."""
    p, fs = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def fingerprint(spark: SparkSession, paths: list[str], *params: object) -> str:
    """A short stable id for a set of inputs (names, sizes, modification times) and parameters.

    Reruns over unchanged inputs get the same id, so they write the same snapshot."""
    import hashlib

    h = hashlib.sha256()
    for path in sorted(paths):
        p, fs = _path(spark, path)
        h.update(path.encode())
        if fs.exists(p):
            summary = fs.getContentSummary(p)
            status = fs.getFileStatus(p)
            h.update(f"{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}".encode())
    for param in params:
        h.update(repr(param).encode())
    return h.hexdigest()[:16]
