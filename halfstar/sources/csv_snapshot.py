"""CSV snapshots that round-trip losslessly."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.sources.published import get_current_version, new_version

# RFC 4180 quoting: quotes are escaped by doubling, and there is no other escape character.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}

# Quoted values may span multiple lines, so the files are not splittable and must stay small.
ROWS_PER_FILE = 1_000_000


def write_snapshot(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Publish `df` as CSV with a header. Nulls are written as empty fields and empty strings as `""`.

    CSV has no dictionary encoding for repeated strings, so files are compressed unless `compression` is `none`.
    """
    writer = df.write.options(
        **CSV_OPTIONS,
        compression=compression,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    )
    with new_version(df.sparkSession, path) as version_dir:
        writer.csv(version_dir)


def read_snapshot(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the current snapshot, failing on any header or value that does not match `schema`."""
    # By default Spark also reads `""` as null. A random `nullValue` sentinel preserves empty strings.
    options = {**CSV_OPTIONS, "nullValue": uuid4().hex, "multiLine": True}
    reader = spark.read.schema(schema).options(
        **options, mode="FAILFAST", enforceSchema=False
    )
    return reader.csv(get_current_version(spark, path))
