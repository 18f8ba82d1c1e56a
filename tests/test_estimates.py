import numpy as np
import pandas as pd
import pytest

from halfstar.plans import estimates
from halfstar.sources.tables import read_non_null_ratings, read_table
from tests import made_up
from tests.comparing import assert_same_rows, spark_to_pandas


@pytest.fixture(scope="module")
def wide_dir(spark, tmp_path_factory):
    """Write ratings with more distinct IDs than any of the sketches can track exactly."""
    data_dir = tmp_path_factory.mktemp("wide")
    spark.range(400_000, numPartitions=6).selectExpr(
        "xxhash64(id % 150001) AS user_id",
        "bigint(pow(500000, pmod(hash(id), 1000003) / 1000003)) AS movie_id",
        "double(pmod(hash(id, 1), 11) / 2) AS rating",
        "nullif(bigint(pow(id, 1.5)), 0) AS rated_at",
    ).write.parquet(f"{data_dir}/ratings.parquet")
    return str(data_dir)


@pytest.fixture(params=["small_dir", "awkward_dir", "wide_dir"])
def log_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, log_dir):
    ratings_pdf = spark_to_pandas(read_non_null_ratings(spark, log_dir))
    years = (
        pd.to_datetime(ratings_pdf.rated_at, unit="s")
        .dt.strftime("%Y")
        .fillna("unknown")
    )
    by_period = pd.concat(
        [ratings_pdf.assign(period=years), ratings_pdf.assign(period="all")]
    ).groupby("period")
    actual = (
        spark_to_pandas(estimates.approx_distinct_counts(spark, log_dir))
        .set_index("period")
        .sort_index()
    )
    assert actual.n_ratings.to_dict() == by_period.size().to_dict()
    for estimate, exact in [
        (actual.n_users, by_period.user_id.nunique()),
        (actual.n_movies, by_period.movie_id.nunique()),
    ]:
        assert ((estimate - exact).abs() <= np.maximum(0.05 * exact, 2)).all()


def test_distinct_counts_ignore_duplicates_and_row_order(spark, log_dir, tmp_path):
    ratings_df = read_table(spark, log_dir, "ratings")
    ratings_df.union(ratings_df).repartition(1).sortWithinPartitions(
        "rating"
    ).write.parquet(f"{tmp_path}/ratings.parquet")
    original_df, duplicated_df = (
        estimates.approx_distinct_counts(spark, data_dir)
        for data_dir in (log_dir, tmp_path)
    )
    assert_same_rows(original_df.drop("n_ratings"), duplicated_df.drop("n_ratings"))


def test_percentile_rank_error_is_within_half_a_percent(spark, log_dir):
    ratings_pdf = spark_to_pandas(read_non_null_ratings(spark, log_dir))
    actual = spark_to_pandas(
        estimates.approx_activity_quantiles(spark, log_dir)
    ).sort_values("percentile")
    assert len(actual) == 24
    for measure, group in actual.groupby("measure"):
        entity, statistic = measure.split("_")
        values = ratings_pdf.groupby(f"{entity}_id").rating.agg(statistic)
        assert (
            group.estimate.is_monotonic_increasing and group.estimate.isin(values).all()
        )
        assert set(group.n_values) == {len(values)}
        for percentile, estimate in zip(group.percentile, group.estimate):
            assert (
                100 * (values < estimate).mean() - 0.5
                <= percentile
                <= 100 * (values <= estimate).mean() + 0.5
            )


def test_reports_all_heavy_hitters_and_no_infrequent_movies(spark, log_dir):
    counts = spark_to_pandas(
        read_non_null_ratings(spark, log_dir)
    ).movie_id.value_counts()
    actual = spark_to_pandas(
        estimates.approx_most_rated_movies(spark, log_dir)
    ).set_index("movie_id")
    total = counts.sum()
    assert (
        set(counts.index[counts >= 0.002 * total])
        <= set(actual.index)
        <= set(counts.index[counts >= 0.001 * total])
    )
    assert set(actual.n_total) == {total}
    assert (actual.n_ratings - counts[actual.index]).abs().max() <= max(
        0.0005 * total, 1
    )


def test_empty_input_has_no_heavy_hitters(spark, tmp_path):
    assert estimates.approx_most_rated_movies(
        spark, made_up.write_tables(tmp_path, ratings=[])
    ).isEmpty()
