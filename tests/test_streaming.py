import random

import pytest
from pyspark.sql import functions as F

from halfstar.sources import published
from halfstar.streaming import jobs, jobs_sql
from halfstar.streaming.feed import STATE_STORE_CONFIG_KEY
from halfstar.streaming.running_table import RunningTable
from tests import made_up
from tests.comparing import assert_same_rows, run_duckdb_sql

FEED_JOBS = {
    jobs.stream_enrich_ratings: jobs_sql.ENRICHED_EVENTS_SQL,
    jobs.stream_latest_ratings: jobs_sql.LATEST_RATINGS_SQL,
    jobs.stream_movie_effects: jobs_sql.CURRENT_MOVIE_EFFECTS_SQL,
    jobs.stream_daily_rmse: jobs_sql.DAILY_RMSE_SQL,
    jobs.stream_weekly_top_titles: jobs_sql.WEEKLY_TOP_TITLES_SQL,
}


def crash_after_writing(monkeypatch, run):
    """Stop a job at the worst moment: its output is written but the batch is not recorded as done."""
    add = RunningTable.add

    def add_and_stop(table, rows, batch_id):
        add(table, rows, batch_id)
        raise InterruptedError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(RunningTable, "add", add_and_stop)
        run()


@pytest.mark.parametrize("job", FEED_JOBS, ids=lambda job: job.__name__)
def test_order_old_files_and_a_crash_leave_the_result_alone(
    spark, awkward_dir, tmp_path, output_dir, monkeypatch, job
):
    tables = made_up.build_edge_case_tables()
    events = random.Random(1).sample(
        tables["rating_events"], len(tables["rating_events"])
    )
    data_dir = made_up.write_tables(
        tmp_path, ratings=tables["ratings"], movies=tables["movies"]
    )

    def deliver(piece):
        made_up.write_rows(
            tmp_path / "rating_events.parquet" / f"{piece}.parquet",
            "rating_events",
            events[piece::3],
        )

    def run():
        return job(spark, data_dir, output_dir, max_batch_bytes=1)

    deliver(0)
    run()
    # Later runs must not depend on the stored log.
    made_up.write_tables(tmp_path, ratings=[])
    deliver(1)
    deliver(2)
    made_up.backdate_file(tmp_path / "rating_events.parquet" / "2.parquet")
    crash_after_writing(monkeypatch, run)
    assert_same_rows(run(), run_duckdb_sql(awkward_dir, FEED_JOBS[job]))
    assert STATE_STORE_CONFIG_KEY not in spark.conf.getAll


def test_each_file_of_a_growing_delivery_is_loaded_once(
    spark, awkward_dir, tmp_path, output_dir, monkeypatch
):
    lines = made_up.build_edge_case_tables()["rating_lines"]

    def run():
        return jobs.stream_load_rating_files(
            spark, str(tmp_path), output_dir, max_batch_bytes=12_000
        )

    made_up.write_tables(
        tmp_path, rating_lines=[line for line in lines if line[1] < "a"]
    )
    assert run().count() == 3
    made_up.write_tables(tmp_path, rating_lines=lines)
    crash_after_writing(monkeypatch, run)
    for _ in range(2):
        assert_same_rows(run(), run_duckdb_sql(awkward_dir, jobs_sql.FILE_LEDGER_SQL))
    kept = (f"{output_dir}/arrived_files/{name}" for name in ("ratings", "quarantine"))
    assert sum(
        RunningTable(spark, path, "file_name string").read().count() for path in kept
    ) == len(lines)


def test_plain_files_are_picked_up_as_they_arrive(spark, tmp_path, output_dir):
    folder = tmp_path / "rating_files"
    folder.mkdir()
    assert jobs.stream_load_rating_files(spark, str(tmp_path), output_dir).isEmpty()
    # The lines, one of them blank, are made up for the test.
    (folder / "monday.dat").write_text("1::2::3.5::40\n\n1::2::1::50\n")
    assert jobs.stream_load_rating_files(
        spark, str(tmp_path), output_dir
    ).collect() == [("monday.dat", 2, 1, 4.5, 50)]
    (folder / "backfill.dat").write_text("1::3::2::7\n")
    made_up.backdate_file(folder / "backfill.dat")
    ledger = jobs.stream_load_rating_files(spark, str(tmp_path), output_dir)
    assert sorted(ledger.collect()) == [
        ("backfill.dat", 1, 0, 2.0, 7),
        ("monday.dat", 2, 1, 4.5, 50),
    ]

    (folder / "_b.dat").write_text("1::3::2::7\n")
    with pytest.raises(ValueError, match="/_b.dat"):
        jobs.stream_load_rating_files(spark, str(tmp_path), output_dir)


def test_long_names_in_other_scripts_come_back_unchanged_in_the_ledger(
    spark, tmp_path, output_dir
):
    names = ["a", "я" * 100, "я" * 100 + "/評" * 90]
    data_dir = made_up.write_tables(
        tmp_path,
        rating_lines=[(at, name, "1::2::3::4") for at, name in enumerate(names)],
    )
    for _ in range(2):
        ledger = jobs.stream_load_rating_files(spark, data_dir, output_dir)
        assert sorted(ledger.select("file_name", "n_loaded").collect()) == [
            (name, 1) for name in names
        ]


def test_a_running_table_is_compacted_without_counting_a_repeated_batch_twice(
    spark, output_dir
):
    def add_up(rows):
        return rows.agg(F.sum("id").alias("id"))

    table = RunningTable(spark, output_dir, "id bigint", add_up, fan_in=2)
    table.start_from(lambda: spark.range(1_000, 1_001))
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.add(spark.range(batch_id + 1), batch_id)
        assert table.read().first()["id"] == 1_000 + sum(
            sum(range(done + 1)) for done in range(batch_id + 1)
        )
    parts = {path.split("/")[-3] for path in table.read().inputFiles()}
    assert parts == {
        "start",
        "batches-000000000-000000003",
        "batches-000000004-000000004",
    }


def test_reading_over_a_hundred_batches_visits_few_folders(
    spark, output_dir, monkeypatch
):
    table = RunningTable(spark, output_dir, "id bigint")
    visited = set()
    for batch_id in range(102):
        table.add(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    child_names = published.child_names
    monkeypatch.setattr(
        published,
        "child_names",
        lambda session, path: visited.add(path) or child_names(session, path),
    )
    rows = table.read()
    assert_same_rows(rows, spark.range(102))
    assert (
        len({path.split("/")[-3] for path in rows.inputFiles()}) == 3
        and len(visited) < 20
    )
