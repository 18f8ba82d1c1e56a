import random
import time
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from halfstar.operators.upsert import merge_ratings
from halfstar.plans import ingest
from halfstar.sources.csv_snapshot import read_snapshot, write_snapshot
from halfstar.sources.delimited import RATING_LINE_FORMAT
from halfstar.sources.filesystem import exists
from halfstar.sources.published import (
    is_published,
    publish,
    publish_tables,
    read_published,
)
from halfstar.sources.scratch import (
    SHUFFLE_CLEANUP_CONF_KEY,
    materialize,
    prompt_shuffle_cleanup,
    release,
    get_shared_dir,
)
from halfstar.sources.tables import read_table, create_small_dataframe
from halfstar.sources.text_files import (
    compute_input_fingerprint,
    write_lines_as_files,
    read_lines,
)
from tests import made_up
from tests.comparing import assert_same_rows


def make_failing_df(spark):
    return spark.range(100, numPartitions=4).selectExpr(
        "if(id = 99, raise_error('disk full'), id) AS id"
    )


def test_republishing_replaces_table(spark, output_dir):
    assert not is_published(spark, output_dir)
    first_df = publish(spark.range(3), output_dir)
    publish(first_df.where("id > 0"), output_dir)
    assert read_published(spark, output_dir).count() == 2


def test_failed_write_keeps_previous_table_versions(spark, output_dir):
    publish_tables({"a": spark.range(1), "b": spark.range(2)}, output_dir)
    with pytest.raises(Exception, match="disk full"):
        publish_tables({"a": spark.range(5), "b": make_failing_df(spark)}, output_dir)
    assert [read_published(spark, output_dir, name).count() for name in "ab"] == [1, 2]


def test_table_is_not_published_if_validation_fails(spark, output_dir):
    def fail_validation(written_df):
        raise ValueError(f"{written_df.count()} rows are too few")

    with pytest.raises(ValueError, match="3 rows"):
        publish(spark.range(3), output_dir, check=fail_validation)
    with pytest.raises(FileNotFoundError):
        read_published(spark, output_dir)


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for _ in range(2):
        publish(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_materialize_writes_to_shared_dir(spark):
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(9)).inputFiles()
    )


def test_release_deletes_only_intermediate_tables(spark, output_dir):
    intermediate_df = materialize(spark.range(9))
    published_df = publish(spark.range(9), output_dir)
    files = [df.inputFiles()[0] for df in (intermediate_df, published_df)]
    release(intermediate_df.select("id"), published_df)
    assert all(exists(spark, path) for path in files)
    release(intermediate_df)
    assert [exists(spark, path) for path in files] == [False, True]


def test_shuffle_cleanup_deletes_files_and_restores_config(spark):
    local_dir = Path(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()[0]
    )
    files_before = set(local_dir.glob("*/shuffle_*"))
    original_conf = spark.conf.get(SHUFFLE_CLEANUP_CONF_KEY)
    with prompt_shuffle_cleanup(spark):
        assert len(materialize(spark.range(99).repartition(3)).collect()) == 99
    time.sleep(1)
    assert (
        set(local_dir.glob("*/shuffle_*")) <= files_before
        and spark.conf.get(SHUFFLE_CLEANUP_CONF_KEY) == original_conf
    )


def test_cluster_requires_configured_shared_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))


def test_text_file_round_trip_preserves_lines_and_file_names(
    spark, awkward_dir, output_dir
):
    lines_df = read_table(spark, awkward_dir, "rating_lines")
    assert_same_rows(
        read_lines(spark, write_lines_as_files(lines_df, output_dir)),
        lines_df.drop("line_id"),
    )


def test_rejection_reason_is_first_failed_rule(spark):
    # Synthetic malformed lines.
    expected = {
        "  ": "blank",
        "x::y": "field_count",
        "x::y::9::z": "user_id",
        "1::y::9::z": "movie_id",
    }
    expected |= {"1::2::9::z": "rating", "1::2::4.5::z": "rated_at"}
    lines_df = create_small_dataframe(
        spark, [(line,) for line in [*expected, "01::2::4::003"]], "raw_line string"
    )
    assert dict(RATING_LINE_FORMAT.rejected(lines_df).collect()) == expected
    assert [tuple(row) for row in RATING_LINE_FORMAT.accepted(lines_df).collect()] == [
        (1, 2, 4.0, 3)
    ]


def test_loads_text_files_directly_from_directory(spark, tmp_path, output_dir):
    input_dir = tmp_path / "rating_files"
    input_dir.mkdir()
    # The malformed line is synthetic.
    (input_dir / "a b+c.dat").write_bytes(b"1::2::3.5::4\r\nbroken\r\n1::2::3.5::4")
    loaded_df = ingest.load_rating_files(spark, str(tmp_path), output_dir)
    assert [tuple(row) for row in loaded_df.collect()] == [(1, 2, 3.5, 4)] * 2
    rejected_df = read_published(spark, f"{output_dir}/rating_quarantine")
    assert tuple(rejected_df.first()) == ("a b+c.dat", "broken", "field_count")


def test_loads_hidden_data_files_and_skips_marker_files(spark, tmp_path, output_dir):
    file_names = ["a.dat", "_b.dat", ".c.dat", "_d=1.dat", "january/_" + "я" * 110]
    for name in [*file_names, "_SUCCESS", ".gone.dat.crc", "_temporary/e.dat"]:
        path = tmp_path / "rating_files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        # The malformed line is synthetic.
        path.write_text("1::2::3.5::4\nbroken\n")
    assert ingest.load_rating_files(spark, str(tmp_path), output_dir).count() == len(
        file_names
    )
    rejected_rows = read_published(spark, f"{output_dir}/rating_quarantine").collect()
    assert {row["file_name"] for row in rejected_rows} == {
        name.rpartition("/")[2] for name in file_names
    }

    (tmp_path / "movies.dat").write_text("")
    original_fingerprint = compute_input_fingerprint(spark, str(tmp_path))
    (tmp_path / "rating_files" / "_b.dat").write_text("")
    assert compute_input_fingerprint(spark, str(tmp_path)) != original_fingerprint


def test_permissive_jobs_give_same_result_for_text_files_and_line_tables(
    spark, awkward_dir, tmp_path
):
    tables = made_up.build_edge_case_tables()
    data_dir = made_up.write_tables(tmp_path, movies=tables["movies"])
    for entity in ("rating", "movie"):
        (tmp_path / f"{entity}s.dat").write_text(
            "".join(f"{line}\n" for *_, line in tables[f"{entity}_lines"]), "utf-8"
        )
    for job in (
        ingest.cast_rating_fields,
        ingest.quarantine_rating_lines,
        ingest.upsert_movies,
        ingest.ingest_delivery,
    ):
        expected = job(spark, awkward_dir).drop("file_name")
        if "line_id" in expected.columns:
            expected = expected.withColumn("line_id", expected["line_id"] + 1)
        assert_same_rows(job(spark, data_dir).drop("file_name"), expected)


def test_ingest_delivery_is_idempotent(spark, awkward_dir, output_dir):
    first_df, second_df = (
        ingest.ingest_delivery(spark, awkward_dir, output_dir) for _ in range(2)
    )
    assert_same_rows(second_df, first_df)
    assert_same_rows(read_published(spark, f"{output_dir}/ingested_ratings"), first_df)
    movies = read_published(spark, f"{output_dir}/current_movies")
    assert_same_rows(
        movies.where("outcome = 'kept'").drop("outcome"),
        ingest.upsert_movies(spark, awkward_dir).drop("outcome"),
    )
    quarantined_df = read_published(spark, f"{output_dir}/rating_quarantine").drop(
        "raw_line"
    )
    assert_same_rows(quarantined_df, first_df.select("file_name", "reason").dropna())
    assert read_published(spark, f"{output_dir}/rejected_movie_lines").count() == 5


def test_rerun_loads_or_quarantines_each_line_exactly_once(
    spark, awkward_dir, output_dir
):
    for _ in range(2):
        ingest.load_rating_files(spark, awkward_dir, output_dir)
    loaded_df, rejected_df = (
        read_published(spark, f"{output_dir}/{name}")
        for name in ("ratings", "rating_quarantine")
    )
    assert (
        loaded_df.count() + rejected_df.count()
        == read_table(spark, awkward_dir, "rating_lines").count()
    )
    assert_same_rows(
        rejected_df, ingest.quarantine_rating_lines(spark, awkward_dir).drop("line_id")
    )


def test_invalid_movie_lines_are_quarantined(spark, awkward_dir, output_dir):
    ingest.load_movie_files(spark, awkward_dir, output_dir)
    reason_counts = Counter(
        row["reason"]
        for row in read_published(spark, f"{output_dir}/movie_quarantine").collect()
    )
    assert reason_counts == {"field_count": 2, "movie_id": 2, "blank": 1}


def test_snapshot_round_trip_preserves_arbitrary_strings(spark, output_dir):
    rng = random.Random(1)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        " ",
        "\t",
        "\n",
        "\r",
        "\r\n",
        "\0",
        "#",
        "a",
        "é",
        "\U0001f3ac",
        "null",
        "\\N",
    ]
    texts = [
        None,
        "",
        *tokens,
        *("".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(3_000)),
    ]
    df = create_small_dataframe(
        spark,
        zip(texts, range(len(texts)), reversed(texts)),
        "a string, id bigint, b string",
    )
    write_snapshot(df, output_dir)
    assert_same_rows(read_snapshot(spark, output_dir, df.schema), df)


def test_read_snapshot_fails_on_header_schema_mismatch(spark, output_dir):
    write_snapshot(
        spark.range(3).selectExpr("id AS user_id", "id AS movie_id"), output_dir
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_snapshot(spark, output_dir, "movie_id bigint, user_id bigint").collect()


@pytest.mark.parametrize("job", [ingest.upsert_ratings, ingest.upsert_movies])
def test_upsert_is_idempotent(spark, awkward_dir, output_dir, job):
    first_df, second_df = (job(spark, awkward_dir, output_dir) for _ in range(2))
    assert_same_rows(second_df.drop("outcome"), first_df.drop("outcome"))
    assert {row["outcome"] for row in first_df.collect()} == {
        "inserted",
        "updated",
        "kept",
    }
    assert {row["outcome"] for row in second_df.collect()} == {"kept"}


def test_upsert_handles_out_of_order_event_batches(
    spark, awkward_dir, tmp_path, output_dir
):
    tables = made_up.build_edge_case_tables()
    events = sorted(tables["rating_events"], key=lambda event: -event[0])
    for batch in (events[:150], events[150:]):
        data_dir = made_up.write_tables(
            tmp_path, ratings=tables["ratings"], rating_events=batch
        )
        merged_df = ingest.upsert_ratings(spark, data_dir, output_dir)
    assert_same_rows(
        merged_df.drop("outcome"),
        ingest.upsert_ratings(spark, awkward_dir).drop("outcome"),
    )


def test_incremental_merge_gives_same_result_with_and_without_broadcast(
    spark, awkward_dir, request
):
    events = read_table(spark, awkward_dir, "rating_events")
    target_df = materialize(
        merge_ratings(
            read_table(spark, awkward_dir, "ratings"), events.where("event_id < 150")
        )
    )
    broadcast_result = merge_ratings(target_df, events).toArrow()
    request.getfixturevalue("no_broadcast")
    assert_same_rows(merge_ratings(target_df, events), broadcast_result)
