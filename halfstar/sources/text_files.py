"""Read UTF-8 input files as `(file_name, raw_line)` rows.

An input file is either a plain file or a directory of part files, which avoids writing a large file
from a single task. The directory path hex-encodes the original file name across as many partition
levels as needed: `name0=x6162/name1=x`.
"""

import hashlib
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from halfstar.operators.ranking import add_row_numbers
from halfstar.sources.filesystem import (
    child_names,
    exists,
    is_directory,
    make_directory,
    rename,
    get_size_and_mtime,
)
from halfstar.sources.plain_files import (
    DIGITS_PER_LEVEL,
    READER_OPTIONS,
    file_name,
    list_hidden_files,
    list_files,
    read_files,
)
from halfstar.sources.scratch import materialize, new_scratch_path
from halfstar.sources.tables import read_table

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# By default, a file stream ignores files more than a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


def find_raw_files_path(spark: SparkSession, data_dir: str, kind: str) -> str | None:
    """Return the path of the raw `rating` or `movie` files, or None if the input is a table of lines.

    All jobs use the same order of precedence: the table `<kind>_lines`, the directory `<kind>_files`,
    then the file `<kind>s.dat`.
    """
    table_path, *raw_paths = (
        f"{data_dir}/{kind}{suffix}" for suffix in ("_lines.parquet", "_files", "s.dat")
    )
    if exists(spark, table_path):
        return None
    for path in raw_paths:
        if exists(spark, path):
            return path
    raise FileNotFoundError(
        f"no {kind}s were delivered: there is none of {', '.join([table_path, *raw_paths])}"
    )


def delivered_lines(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the lines of the `rating` or `movie` files, regardless of name. Table input is exported to files first."""
    if path := find_raw_files_path(spark, data_dir, kind):
        return _lines(read_files(spark, path, "text"))
    export_dir = new_scratch_path(spark, f"{kind}-files")
    return read_lines(
        spark,
        write_lines_as_files(read_table(spark, data_dir, f"{kind}_lines"), export_dir),
    )


def read_numbered_lines(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the table `<kind>_lines`, or else `delivered_lines` with a 1-based `line_id` in file and line order."""
    if not find_raw_files_path(spark, data_dir, kind):
        return read_table(spark, data_dir, f"{kind}_lines")
    sort_key = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    lines = delivered_lines(spark, data_dir, kind).withColumn("place", sort_key)
    return add_row_numbers(lines, ["file_name", "place"], "line_id")[0].select(
        "line_id", "file_name", "raw_line"
    )


def prepare_stream_source_dir(
    spark: SparkSession, data_dir: str, kind: str, landing_dir: str
) -> str:
    """Return the streaming source directory for the `rating` or `movie` files, which is stable across restarts.

    This is `<kind>_files`, unless the input is the table `<kind>_lines`, which is exported to `landing_dir`.
    Only files that are not already there are added, in a single rename.

    A file whose name starts with a dot or an underscore, or ends in `._COPYING_`, may be an in-progress
    upload. A stream would read it partially and then again under its final name, so this raises an error
    listing such files, and nothing is ingested until they are renamed.
    """
    if source_dir := find_raw_files_path(spark, data_dir, kind):
        if not is_directory(spark, source_dir):
            raise ValueError(
                f"a stream watches a folder: move {source_dir} into {data_dir}/{kind}_files"
            )
        if hidden_files := list_hidden_files(spark, source_dir):
            raise ValueError(
                f"rename these files, which look like unfinished uploads: {', '.join(hidden_files)}"
            )
        return source_dir
    lines = read_table(spark, data_dir, f"{kind}_lines")
    make_directory(spark, landing_dir)
    if child_names(spark, landing_dir):
        existing_files = (
            list_files(spark, landing_dir)
            .select(file_name().alias("file_name"))
            .distinct()
        )
        lines = lines.join(materialize(existing_files), "file_name", "left_anti")
    export_id = uuid4().hex
    rename(
        spark,
        write_lines_as_files(lines, f"{landing_dir}-{export_id}"),
        f"{landing_dir}/{export_id}",
    )
    return landing_dir


def compute_input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Return a fingerprint that changes whenever a rating or movie input file is added, removed or modified."""
    kinds = "rating", "movie"
    paths = [
        find_raw_files_path(spark, data_dir, kind) or f"{data_dir}/{kind}_lines.parquet"
        for kind in kinds
    ]
    visible_hash = (
        list_files(spark, paths)
        .agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
        .first()[0]
    )
    hidden_stats = [
        (file, get_size_and_mtime(spark, file))
        for path in paths
        for file in list_hidden_files(spark, path)
    ]
    return f"delivery-{hashlib.sha256(repr((visible_hash, hidden_stats)).encode()).hexdigest()[:16]}"


def write_lines_as_files(lines: DataFrame, output_dir: str) -> str:
    """Write `(file_name, raw_line)` rows as text files in a new `output_dir` and return its path."""
    line = F.col("raw_line")
    hex_name = F.hex(F.col("file_name").cast("binary"))
    has_bom = line.startswith(BYTE_ORDER_MARK)
    has_long_name = F.length(hex_name) > DIGITS_PER_LEVEL

    def write_partitioned(
        df: DataFrame, n_digits: int, mode: str = "append", **options: int
    ) -> None:
        partition_cols = {
            f"name{level}": F.concat(
                F.lit("x"), F.substring(hex_name, start + 1, DIGITS_PER_LEVEL)
            )
            for level, start in enumerate(range(0, n_digits, DIGITS_PER_LEVEL))
        }
        writer = (
            df.withColumns(partition_cols)
            .select(*partition_cols, line)
            .write.partitionBy(*partition_cols)
        )
        writer.mode(mode).options(**options).text(output_dir)

    by_file = lines.select("file_name", line).hint("rebalance", "file_name")
    stats = Observation()
    observed = by_file.observe(
        stats,
        F.bool_or(has_bom).alias("any_marked"),
        F.max(F.length(hex_name)).alias("longest"),
    )
    write_partitioned(
        observed.where(~has_bom & ~has_long_name), DIGITS_PER_LEVEL, "error"
    )
    max_hex_length = stats.get["longest"] or 0
    if max_hex_length > DIGITS_PER_LEVEL:
        write_partitioned(by_file.where(~has_bom & has_long_name), max_hex_length)
    if stats.get["any_marked"]:
        # Readers strip one BOM from the start of a file. Write each line that starts with a BOM
        # to its own part file with an extra BOM prepended, so that it round-trips unchanged.
        escaped_df = lines.where(has_bom).withColumn(
            "raw_line", F.concat(F.lit(BYTE_ORDER_MARK), line)
        )
        write_partitioned(escaped_df, max_hex_length, maxRecordsPerFile=1)
    return output_dir


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read all lines from the files, directories or globs at `path`."""
    return _lines(spark.read.text(path, recursiveFileLookup=True))


def file_stream(spark: SparkSession, max_batch_bytes: int) -> DataStreamReader:
    """Return a stream reader that processes each new file once, regardless of its modification time."""
    return spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge=MAX_FILE_AGE
    )


def stream_lines(
    spark: SparkSession, source_dir: str, max_batch_bytes: int
) -> DataFrame:
    """Stream lines from files as they arrive in `source_dir`, reading each file once."""
    return _lines(
        file_stream(spark, max_batch_bytes).options(**READER_OPTIONS).text(source_dir)
    )


def _lines(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        file_name().alias("file_name"), F.col("value").alias("raw_line")
    )
