"""File system utilities that work on any Hadoop-compatible file system."""

import hashlib
import re
from contextlib import closing
from itertools import accumulate
from typing import Any

from pyspark.sql import SparkSession

# Paths created by this application. Only these and their contents can be deleted.
_own: set[str] = set()


def _get_hadoop_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI of a path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the fully qualified path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the name literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", name)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def _extract_paths(spark: SparkSession, statuses: Any) -> list[str]:
    """Return the paths in a `FileStatus` array, fetched as one string to avoid a JVM round trip per path."""
    paths = getattr(spark._jvm, "scala.Predef").genericWrapArray(
        _get_hadoop_class(spark, "fs.FileUtil").stat2Paths(statuses)
    )
    return list(filter(None, paths.mkString("\0").split("\0")))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        child.rpartition("/")[2]
        for child in _extract_paths(spark, fs.listStatus(hadoop_path))
    )


def list_partitions(spark: SparkSession, path: str, levels: int) -> list[str]:
    """Return the sorted partition directories `levels` below `path`, as `a=1/b=2`, without listing their files."""
    fs, parents = _resolve_path(spark, path)
    if not fs.exists(parents):
        return []
    partition_filter = _get_hadoop_class(spark, "fs.GlobFilter")("[!._]*=*")
    file_util = _get_hadoop_class(spark, "fs.FileUtil")
    for _ in range(levels - 1):
        parents = file_util.stat2Paths(fs.listStatus(parents, partition_filter))
    return sorted(
        "/".join(child.split("/")[-levels:])
        for child in _extract_paths(spark, fs.listStatus(parents, partition_filter))
    )


def compute_digest(*values: object) -> str:
    """Return a short hash of the `repr` of plain values, for change detection."""
    return hashlib.blake2b(repr(values).encode(), digest_size=12).hexdigest()


def create(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def atomic_rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a fully written file or directory so that readers never see partial output. Never overwrites `target`."""
    fs, target_path = _resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_path(spark, source)[1], target_path
    ):
        raise OSError(f"Cannot move {source} to {target}.")


def note_own(*paths: str) -> None:
    """Register paths as owned by this application. Use only for paths that did not exist before it created them."""
    _own.update(paths)


def is_own(path: str) -> bool:
    """Return whether this application created `path` or one of its ancestors."""
    components = path.split("/")
    return ".." not in components and not _own.isdisjoint(
        accumulate(components, "{}/{}".format)
    )


def _resolve_owned_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    if not is_own(path):
        raise PermissionError(f"{path} was not made by this application.")
    return _resolve_path(spark, path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory owned by this application (see `is_own`)."""
    fs, hadoop_path = _resolve_owned_path(spark, path)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)
    _own.discard(path)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Schedule a directory owned by this application (see `is_own`) for deletion on exit."""
    fs, hadoop_path = _resolve_owned_path(spark, path)
    fs.deleteOnExit(hadoop_path)
