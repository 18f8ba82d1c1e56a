import pytest

from halfstar.cli import discover_jobs, main
from halfstar.plans.ingest_sql import LOADED_RATINGS_SQL
from halfstar.sources.published import is_published, read_published
from tests import made_up
from tests.comparing import run_duckdb_sql


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}\n" in help_text for name in discover_jobs())
    assert "stream_daily_rmse" in help_text and "tuned_cascade" not in help_text


def test_job_writes_result_and_side_outputs(spark, small_dir, output_dir):
    main(["load_movie_files", "--input", small_dir, "--output", output_dir])
    assert read_published(spark, f"{output_dir}/results/load_movie_files").columns == [
        "movie_id",
        "title",
        "genres",
    ]
    assert is_published(spark, f"{output_dir}/movie_quarantine")


def test_prepare_model_tables_converts_raw_files_for_downstream_jobs(
    spark, awkward_dir, tmp_path, output_dir
):
    tables = made_up.build_edge_case_tables()
    for kind in ("rating", "movie"):
        (tmp_path / f"{kind}s.dat").write_text(
            "".join(f"{line}\n" for *_, line in tables[f"{kind}_lines"]), "utf-8"
        )
    main(["prepare_model_tables", "--input", str(tmp_path), "--output", output_dir])
    main(
        [
            "mean_model_rmse",
            "--input",
            f"{output_dir}/model_tables",
            "--output",
            output_dir,
        ]
    )

    sizes_df = read_published(spark, f"{output_dir}/results/prepare_model_tables")
    n_ratings = dict(sizes_df.select("dataset", "n_ratings").collect())
    assert (
        sum(n_ratings.values())
        == run_duckdb_sql(awkward_dir, LOADED_RATINGS_SQL).num_rows
    )
    metrics = read_published(spark, f"{output_dir}/results/mean_model_rmse").first()
    assert (metrics["n_train"], metrics["n_scored"]) == (
        n_ratings["ratings"],
        n_ratings["validation_ratings"],
    )
    holdout_df = read_published(
        spark, f"{output_dir}/model_tables", "holdout_ratings.parquet"
    )
    assert holdout_df.columns[-2:] == ["release_year", "years_since"]


def test_prints_result_without_output_dir(spark, small_dir, capsys):
    main(["rating_frequencies", "--input", small_dir])
    assert "is_whole" in capsys.readouterr().out


def test_rejects_model_option_for_unsupported_job(capsys):
    with pytest.raises(SystemExit):
        main(["audit_ratings", "--input", "anywhere", "--model", "elsewhere"])
    assert "does not use a saved model" in capsys.readouterr().err
