"""File and directory operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# NUL is a safe delimiter because it cannot appear in a path.
SEPARATOR = "\0"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        return []
    children = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    return sorted(child.rpartition("/")[2] for child in _texts(spark, children))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory. The path must exist."""
    fs, hadoop_path = locate(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def get_relative_input_files(df: DataFrame, base_dir: str) -> set[str]:
    """Return the input files of `df` as paths relative to `base_dir`, the directory it reads from."""
    fs, hadoop_path = locate(df.sparkSession, base_dir)
    root = fs.makeQualified(hadoop_path).toUri().getPath()
    uris = _texts(df.sparkSession, df._jdf.inputFiles())
    return {unquote(urlsplit(uri).path).removeprefix(root).lstrip("/") for uri in uris}


def get_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a file's size in bytes and its modification time in epoch milliseconds."""
    fs, hadoop_path = locate(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getLen(), status.getModificationTime()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = locate(spark, path)
    fs.create(hadoop_path, False).close()


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory to an unused path on the same file system."""
    fs, hadoop_path = locate(spark, path)
    if not fs.rename(hadoop_path, locate(spark, new_path)[1]):
        raise OSError(f"could not move {path} to {new_path}")


def make_temp_directory(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory under `parent` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _texts(spark: SparkSession, java_array) -> list[str]:
    """Convert a Java array to a list of strings in bulk, avoiding a Py4J round trip per element."""
    joined = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(java_array)
        .mkString(SEPARATOR)
    )
    return joined.split(SEPARATOR) if joined else []
