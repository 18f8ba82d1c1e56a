import pytest

from halfstar.plans import workflows
from tests import made_up
from tests.comparing import assert_same_rows


def test_training_resumes_from_saved_splits_only_if_input_is_unchanged(
    spark, tmp_path, output_dir, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    tables = made_up.build_edge_case_tables()
    data_dir = made_up.write_tables(
        tmp_path, rating_lines=tables["rating_lines"], movie_lines=tables["movie_lines"]
    )
    uninterrupted_df = workflows.train_and_score_from_files(spark, data_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(workflows, "tuned_cascade", raise_interrupted)
        workflows.train_and_score_from_files(spark, data_dir, output_dir)

    monkeypatch.setattr(workflows, "load_rating_files", raise_interrupted)
    assert_same_rows(
        workflows.train_and_score_from_files(spark, data_dir, output_dir),
        uninterrupted_df,
    )
    made_up.write_tables(tmp_path, rating_lines=tables["rating_lines"][:100])
    with pytest.raises(InterruptedError):
        workflows.train_and_score_from_files(spark, data_dir, output_dir)
