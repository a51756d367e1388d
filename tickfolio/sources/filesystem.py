"""File system operations that Spark's readers and writers do not provide."""

import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

_GLOB_CHARACTERS = "\\*?[]{}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session's Hadoop configuration."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isFile(hadoop_path)


def get_directory_size(spark: SparkSession, path: str) -> int:
    """Return the total size of the files in a directory, in bytes."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def literal_path(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob pattern."""
    return "".join(
        f"\\{character}" if character in _GLOB_CHARACTERS else character
        for character in path
    )


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths in ``folder`` that match the glob ``pattern``, sorted by name."""
    filesystem, hadoop_path = _resolve_hadoop_path(
        spark, f"{literal_path(folder)}/{pattern}"
    )
    statuses = filesystem.globStatus(hadoop_path)
    if not statuses:
        return []
    # Fetch the paths from the JVM as one string to avoid a Py4J call per path.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return sorted(
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
    )


def list_hidden_paths(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the paths that Spark's readers skip for a ``_`` or ``.`` prefix, except ``_SUCCESS``."""
    hidden_paths, glob_prefix = [], ""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    has_subfolders = filesystem.getContentSummary(hadoop_path).getDirectoryCount() > 1
    while not glob_prefix or has_subfolders and find(spark, folder, f"{glob_prefix}*"):
        hidden_paths += find(spark, folder, f"{glob_prefix}[_.]*")
        glob_prefix += "[!_.]*/"
    return [path for path in hidden_paths if not path.endswith("/_SUCCESS")]


def move_in_order(spark: SparkSession, paths: Sequence[str], folder: str) -> None:
    """Move files into a directory with increasing modification times, so file streams read them in order."""
    filesystem, target = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(target)
    for path in paths:
        time.sleep(0.001)
        source = _resolve_hadoop_path(spark, path)[1]
        filesystem.setTimes(source, time.time_ns() // 10**6, -1)
        if not filesystem.rename(
            source, _resolve_hadoop_path(spark, f"{folder}/{source.getName()}")[1]
        ):
            raise OSError(f"{path} could not be moved to {folder}")


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file that Spark listed for ``df``, including empty files."""
    spark = df.sparkSession
    # Keep the list in the JVM; ``DataFrame.inputFiles`` would fetch it one name at a time.
    input_files = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    uris = spark._jsparkSession.createDataset(
        input_files, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uris.toDF(), spark).toDF("uri")


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.create(hadoop_path, False).close()


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file if it does not exist, and return whether this call created it."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.createNewFile(hadoop_path)


def create_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit, failing if it already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent``, and delete it when the context exits."""
    path = f"{parent}/{label}-{uuid.uuid4().hex}"
    create_temp_dir(spark, path)
    try:
        yield path
    finally:
        filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
        filesystem.delete(hadoop_path, True)
        filesystem.cancelDeleteOnExit(hadoop_path)


def get_task_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the PyArrow file system and path for a URI from ``qualify_path``, for Python code inside a task."""
    if uri.startswith("file:"):
        return arrow_fs.LocalFileSystem(), uri.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
