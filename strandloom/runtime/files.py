"""File and folder utilities that work on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Writer options that disable the hidden ``.crc`` sidecar file Hadoop creates for each ``file:`` output.
# These files clutter result folders and double the number of files to create.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Parquet writer options for multi-megabyte rows. By default it buffers 100 rows before checking page size.
LARGE_ROWS = {"parquet.page.size.row.check.min": "1"}
# Parquet writer options for sequence data, whose small alphabet the default codec compresses poorly.
COMPACT = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
_MOST_PROBES = 16


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def unique_name(label: str) -> str:
    """Generate a file or folder name that is unique across runs."""
    return f"{label}-{uuid.uuid4().hex[:16]}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its path with any mount points resolved."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.resolvePath(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def list_file_statuses(
    spark: SparkSession, path: str
) -> list[tuple[str, int, int]] | None:
    """List (path, size, modification time) for a file or a folder's entries; return None if missing."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    statuses = fs.listStatus(hadoop_path)
    return sorted(
        (file.getPath().toString(), file.getLen(), file.getModificationTime())
        for file in statuses
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _staging_path(path: str) -> str:
    """Return a staging path next to ``path``, hidden so that readers of the folder ignore it."""
    folder, name = posixpath.split(path)
    return posixpath.join(folder, unique_name(f".{name}"))


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staged output ``draft`` to ``path``, failing if ``path`` already exists."""
    fs, target = _resolve(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    fs.mkdirs(target.getParent())
    if not fs.rename(_resolve(spark, draft)[1], target):
        raise OSError(f"could not rename {draft} to {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    staging_path = _staging_path(path)
    fs, hadoop_path = _resolve(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish(spark, staging_path, path)


def write_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Call ``write`` on a staging folder and rename it to ``path``. Do nothing if ``path`` exists.

    Like Spark's default committer, this requires a file system with atomic folder renames.
    """
    if not exists(spark, path):
        staging_path = _staging_path(path)
        write(staging_path)
        publish(spark, staging_path, path)


class OwnedFolder:
    """A uniquely named folder that this process owns and can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.name = unique_name(label)
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        fs, hadoop_path = _resolve(self._spark, self.path)
        fs.delete(hadoop_path, True)


def on_one_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def require_shared_folder(spark: SparkSession, folder: str) -> None:
    """Raise ValueError if executors cannot read what the driver writes to a ``file:`` folder.

    Each node would write to its own local disk, and readers would silently miss those rows.
    """
    if on_one_machine(spark) or not qualify_path(spark, folder).startswith("file:"):
        return
    probe_folder = OwnedFolder(spark, folder, "probes")
    try:
        for i in range(min(spark.sparkContext.defaultParallelism, _MOST_PROBES)):
            write_text(spark, f"{probe_folder.path}/{i}", "seen")
        probe_df = spark.read.option("ignoreMissingFiles", False).text(
            probe_folder.path
        )
        try:
            probe_df.collect()
        except Py4JJavaError as error:
            raise ValueError(
                f"{folder} is not a folder that all executors share"
            ) from error
    finally:
        probe_folder.remove()
