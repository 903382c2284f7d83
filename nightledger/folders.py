"""Helpers for Hadoop-compatible file systems and the shared directory for intermediate data."""

import os
import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
_VERSION_MARKER = "_COMPLETE"
_setup_lock = threading.Lock()


def _get_default_dir(spark: SparkSession) -> str:
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        local_dirs = spark.conf.get(
            "spark.local.dir", None
        ) or spark._jvm.System.getProperty("java.io.tmpdir")
        return f"file:{os.path.abspath(local_dirs.split(',')[0])}/nightledger"
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith(("file:", "/")):
        raise RuntimeError(
            f"Set {_SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    return f"{warehouse_dir.rstrip('/')}/nightledger"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Without that setting, a session on one machine uses Spark's own scratch space. A cluster uses its SQL warehouse,
    and is refused if that lies on a local disk.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_SHARED_DIR_CONFIG_KEY, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = configured_dir or _get_default_dir(spark)
            sc.setCheckpointDir(checkpoint_dir)
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Return ``out_dir`` if given, otherwise a unique path for this run under the shared directory."""
    return (
        str(out_dir)
        if out_dir
        else f"{get_shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
    )


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme and authority of its file system."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    write_bytes(spark, path, text.encode())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small binary file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    return read_bytes(spark, path).decode()


def create_marker(spark: SparkSession, path: str, note: str = "") -> None:
    """Write a marker file to signal that the preceding write is complete."""
    write_text(spark, path, note)


def list_subdirs_with_marker(
    spark: SparkSession, folder: str, marker: str
) -> list[str]:
    """Return the sorted names of the subdirectories that contain the marker file."""
    fs, pattern = resolve_hadoop_path(spark, f"{folder}/*/{marker}")
    return sorted(
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or []
    )


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new version directory under ``path`` and commit it as the latest if the block exits without an error.

    Nothing is overwritten, so an interrupted write leaves the previous version current and does not affect its readers.
    """
    version_names = list_subdirs_with_marker(spark, path, _VERSION_MARKER)
    next_version = int(version_names[-1].split("-")[0]) + 1 if version_names else 0
    version_dir = f"{path}/{next_version:09d}-{uuid.uuid4().hex[:8]}"
    yield version_dir
    create_marker(spark, f"{version_dir}/{_VERSION_MARKER}")


def list_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the directories of the committed versions under ``path``, oldest first."""
    return [
        f"{path}/{name}"
        for name in list_subdirs_with_marker(spark, path, _VERSION_MARKER)
    ]


def get_latest_version_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest committed version under ``path``, or ``path`` itself if there is none."""
    return [str(path), *list_versions(spark, path)][-1]
