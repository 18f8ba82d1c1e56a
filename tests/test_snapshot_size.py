"""Test the on-disk size of CSV snapshots."""

import gzip
from pathlib import Path

from halfstar.plans.ingest import csv_snapshot_round_trip
from tests.comparing import assert_same_rows


def test_compression_preserves_content_and_halves_snapshot_size(
    spark, small_dir, tmp_path
):
    compressed_df = csv_snapshot_round_trip(
        spark, small_dir, str(tmp_path / "compressed")
    )
    uncompressed_df = csv_snapshot_round_trip(
        spark, small_dir, str(tmp_path / "plain"), compression="none"
    )
    assert_same_rows(compressed_df, uncompressed_df)

    compressed_parts = [
        file.read_bytes()
        for file in Path(tmp_path, "compressed").rglob("part-*.csv.gz")
    ]
    uncompressed_parts = [
        file.read_bytes() for file in Path(tmp_path, "plain").rglob("part-*.csv")
    ]
    assert sorted(map(gzip.decompress, compressed_parts)) == sorted(uncompressed_parts)
    assert 2 * sum(map(len, compressed_parts)) < sum(map(len, uncompressed_parts))
