"""Read the files in a directory in place, regardless of their names.

Spark silently skips some file names, such as `_b.dat` and `b._COPYING_`, and fails on local paths that
contain a colon. Two reader settings work around these problems without routing data through the driver:

- Each file that Spark would skip gets a safe alias in a Hadoop ViewFS mount table. Executors read and
  split it through that alias like any other file.
- Local files are opened without looking up their checksum sidecar file, whose path cannot contain a colon.
"""

import re
from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.sources.filesystem import (
    child_names,
    is_directory,
    get_relative_input_files,
    locate,
)

READER_OPTIONS = {
    "recursiveFileLookup": "true",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

DIGITS_PER_LEVEL = 200

# Marker and metadata files that tools write alongside the data.
MARKER_NAME_PATTERN = re.compile(r"_SUCCESS|_COMPLETE|\.DS_Store|\..*\.crc", re.DOTALL)

# Spark never reads files with these names, even if it lists them. Matching directories hold in-progress output.
PRIVATE_NAME_PATTERN = re.compile(r"\..*|_[^=]*", re.DOTALL)

COMPRESSION_SUFFIX_PATTERN = re.compile(r"(\.(gz|bz2|deflate|lz4|snappy|zst))?\Z")


def read_files(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read a file, or all non-marker files under a directory. Use `file_name` for the original names."""
    mount_table = f"m{uuid4().hex}"
    mount_links = {}
    aliases = []
    for index, hidden_file in enumerate(list_hidden_files(spark, path)):
        fs, hadoop_path = locate(spark, hidden_file)
        alias = f"/{_encode_partition_path(hidden_file.rpartition('/')[2])}/part-{index}{COMPRESSION_SUFFIX_PATTERN.search(hidden_file)[0]}"
        mount_links[f"fs.viewfs.mounttable.{mount_table}.link.{alias}"] = str(
            fs.makeQualified(hadoop_path).toUri()
        )
        aliases.append(f"viewfs://{mount_table}{alias}")
    return spark.read.options(**READER_OPTIONS, **mount_links).load(
        [path, *aliases], file_format
    )


def list_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Return the `path`, `length` and `modificationTime` of the files at `path` that Spark does not skip."""
    return spark.read.options(**READER_OPTIONS).load(path, "binaryFile")


def list_hidden_files(spark: SparkSession, path: str) -> list[str]:
    """List the files under a directory that Spark would skip, excluding markers and private directories.

    Compares whole directory listings, so regular files need no per-file JVM or file system call.
    """
    if not is_directory(spark, path):
        return []
    listed_files = get_relative_input_files(list_files(spark, path), path)

    def walk(prefix: str) -> Iterator[str]:
        for name in child_names(spark, f"{path}/{prefix}"):
            child = f"{path}/{prefix}{name}"
            is_private = PRIVATE_NAME_PATTERN.fullmatch(name)
            if MARKER_NAME_PATTERN.fullmatch(name) or (
                prefix + name in listed_files and not is_private
            ):
                continue
            if not is_directory(spark, child):
                yield child
            elif not is_private:
                yield from walk(f"{prefix}{name}/")

    return list(walk(""))


def file_name() -> Column:
    """Return each row's source file name, decoded from its hex-encoded partition path if it has one."""
    path = F.col("_metadata.file_path")
    parent = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    hex_chunks = F.regexp_extract_all(
        F.substring_index(path, "/name0", -1), F.lit("=x([0-9A-Fa-f]*)/"), 1
    )
    basename = F.url_decode(
        F.replace(F.substring_index(path, "/", -1), F.lit("+"), F.lit("%2B"))
    )
    return F.when(
        parent.like("name%=x%"), F.unhex(F.concat_ws("", hex_chunks)).cast("string")
    ).otherwise(basename)


def _encode_partition_path(name: str) -> str:
    hex_name = name.encode().hex()
    starts = range(0, len(hex_name), DIGITS_PER_LEVEL)
    return "/".join(
        f"name{level}=x{hex_name[start : start + DIGITS_PER_LEVEL]}"
        for level, start in enumerate(starts)
    )
