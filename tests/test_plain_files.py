"""Tests for ingesting raw text files. The malformed lines and unusual file names are synthetic."""

import gzip
from unittest.mock import patch

import pytest

from halfstar.plans import ingest
from halfstar.sources.plain_files import list_hidden_files, read_files
from halfstar.sources.published import read_published
from halfstar.sources.text_files import (
    delivered_lines,
    compute_input_fingerprint,
    read_numbered_lines,
)
from halfstar.streaming.jobs import stream_load_rating_files
from tests import made_up
from tests.comparing import assert_same_rows

VISIBLE_NAMES = [
    "a.dat",
    "r-2024-01-01T10:00:00.dat",
    "10:30/b.dat",
    "50%25 [x]{y}*?#.dat",
    "é ü+.dat",
    "_d=1.dat",
]
HIDDEN_NAMES = [
    "b._COPYING_",
    "_metadata.dat",
    "_10:00 %41#.dat",
    "10:30/.c:d",
    "in._COPYING_/e.dat",
]


def write_files(directory, contents):
    for name, text in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )


def base_names(paths):
    return [path.rpartition("/")[2] for path in paths]


@pytest.mark.parametrize(
    ("kind", "job", "line"),
    [
        ("rating", ingest.load_rating_files, "7::{}::3.5::4"),
        ("movie", ingest.load_movie_files, "{}::A: B (1999)::War"),
    ],
)
def test_loads_each_file_once_and_preserves_file_name(
    spark, tmp_path, output_dir, kind, job, line
):
    names = [*VISIBLE_NAMES, *HIDDEN_NAMES, "packed.gz", "_packed.gz"]
    write_files(
        tmp_path / f"{kind}_files",
        {name: f"{line.format(n)}\nbroken {n}\n" for n, name in enumerate(names)},
    )
    loaded_rows = job(spark, str(tmp_path), output_dir).collect()
    assert sorted(row["movie_id"] for row in loaded_rows) == list(range(len(names)))
    quarantine_df = read_published(spark, f"{output_dir}/{kind}_quarantine").select(
        "raw_line", "file_name"
    )
    assert dict(quarantine_df.collect()) == {
        f"broken {n}": name for n, name in enumerate(base_names(names))
    }


def test_ingestion_and_line_numbering_handle_unusual_file_names(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path, movies=[(1, "Old (1990)", "War")])
    names = VISIBLE_NAMES + HIDDEN_NAMES
    write_files(
        tmp_path / "rating_files",
        {name: f"7::{n}::3.5::4\n" for n, name in enumerate(names)},
    )
    write_files(
        tmp_path / "movie_files",
        {name: f"{n}::No. {n} (1999)::War\n" for n, name in enumerate(names)},
    )
    ingested_df = ingest.ingest_delivery(spark, data_dir).select("title", "file_name")
    assert dict(ingested_df.collect()) == {
        f"No. {n} (1999)": name for n, name in enumerate(base_names(names))
    }
    numbered_df = read_numbered_lines(spark, data_dir, "rating").select(
        "line_id", "file_name"
    )
    assert dict(numbered_df.collect()) == dict(
        enumerate(sorted(base_names(names)), start=1)
    )

    original_fingerprint = compute_input_fingerprint(spark, data_dir)
    assert compute_input_fingerprint(spark, data_dir) == original_fingerprint
    write_files(tmp_path / "movie_files", {"b._COPYING_": ""})
    assert compute_input_fingerprint(spark, data_dir) != original_fingerprint


def test_hidden_file_is_read_in_place_and_split_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    write_files(tmp_path, {"_large.dat": "old\n" * 2_000})
    lines_df = read_files(session, str(tmp_path), "text")
    write_files(tmp_path, {"_large.dat": "new\n" * 2_000})
    partition_counts = (
        lines_df.selectExpr("spark_partition_id() AS task", "value")
        .groupBy("task", "value")
        .count()
        .collect()
    )
    assert len(partition_counts) > 4 and {row["value"] for row in partition_counts} == {
        "new"
    }
    assert sum(row["count"] for row in partition_counts) == 2_000


def test_listing_hidden_files_makes_no_py4j_call_per_visible_file(spark, tmp_path):
    gateway_client = spark.sparkContext._gateway._gateway_client
    call_counts = []
    for n_files in (2, 500):
        write_files(
            tmp_path, {"day/_b.dat": "", **{f"day/{i}.dat": "" for i in range(n_files)}}
        )
        with patch.object(
            gateway_client, "send_command", wraps=gateway_client.send_command
        ) as send_spy:
            assert list_hidden_files(spark, str(tmp_path)) == [f"{tmp_path}/day/_b.dat"]
        call_counts.append(
            sum(not call.args[0].startswith("m") for call in send_spy.call_args_list)
        )
    assert 0 < call_counts[1] <= call_counts[0]


def test_jobs_prefer_tables_over_raw_files_when_both_exist(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path, rating_lines=[(1, "a.dat", "1::2::3::4"), (2, "a.dat", "broken")]
    )
    write_files(
        tmp_path,
        {"rating_files/other.dat": "5::6::1::8\n", "ratings.dat": "5::6::1::8\n"},
    )
    lines_df = read_numbered_lines(spark, data_dir, "rating").drop("line_id")
    assert_same_rows(delivered_lines(spark, data_dir, "rating"), lines_df)
    assert [
        tuple(row) for row in stream_load_rating_files(spark, data_dir).collect()
    ] == [("a.dat", 1, 1, 3.0, 4)]
    with pytest.raises(FileNotFoundError, match="movie_files"):
        delivered_lines(spark, data_dir, "movie")


def test_stream_loads_unusual_file_names_and_rejects_incomplete_upload(
    spark, tmp_path, output_dir
):
    input_dir = tmp_path / "rating_files"
    write_files(
        input_dir, dict.fromkeys([*VISIBLE_NAMES, "late._COPYING_"], "1::2::3::4\n")
    )
    with pytest.raises(ValueError, match="late._COPYING_"):
        stream_load_rating_files(spark, str(tmp_path), output_dir)
    (input_dir / "late._COPYING_").rename(input_dir / "late")
    load_stats_df = stream_load_rating_files(spark, str(tmp_path), output_dir).select(
        "file_name", "n_loaded"
    )
    assert dict(load_stats_df.collect()) == dict.fromkeys(
        [*base_names(VISIBLE_NAMES), "late"], 1
    )
