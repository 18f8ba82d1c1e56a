"""Build the data for every figure and table of the analysis report in a single run."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.models.evaluation import top_titles_by_shrunken_effect, build_leaderboard
from halfstar.operators import figures, summaries
from halfstar.operators.unions import union_with_labels
from halfstar.plans.rankings import NUM_TOP_TITLES, top_titles_by_mean
from halfstar.plans.tuning import tuned_cascade
from halfstar.session import run_concurrently
from halfstar.sources.published import publish_tables
from halfstar.sources.scratch import materialize, resolve_output_dir
from halfstar.sources.tables import WITHHELD_TABLES, read_non_null_ratings, read_table

AGE_TREND_SPAN = 65


@dataclass(frozen=True)
class ReportSection:
    """A report table and the columns to plot. Rows are sorted by `order`, which defaults to `x`."""

    table: DataFrame
    x: str | None
    y: str
    label: str | None = None
    order: str | None = None

    def points(self, published_df: DataFrame) -> DataFrame:
        """Project the section's rows onto the common `(label, x, y, order)` schema."""
        column_mapping = {
            "label": self.label,
            "x": self.x,
            "y": self.y,
            "order": self.order or self.x,
        }
        exprs = {
            name: F.col(source_col) if source_col else F.lit(None)
            for name, source_col in column_mapping.items()
        }
        label = exprs.pop("label").cast("string").alias("label")
        return published_df.select(
            label, *(expr.cast("double").alias(name) for name, expr in exprs.items())
        )


def build_rating_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all report sections and return them as `(section, position, label, x, y)` rows.

    The descriptive sections use the union of the training and validation ratings. Also writes each
    section as a separate table under `report`, with its original column names.
    """
    section_groups = run_concurrently(
        spark,
        *(
            partial(builder, spark, data_dir)
            for builder in (_build_descriptive_sections, _build_model_sections)
        ),
    )
    sections = section_groups[0] | section_groups[1]
    tables = {name: section.table for name, section in sections.items()}
    published_tables = publish_tables(
        tables, f"{resolve_output_dir(spark, output_dir)}/report"
    )
    points = union_with_labels(
        "section",
        {
            name: section.points(published_tables[name])
            for name, section in sections.items()
        },
    )
    position = F.row_number().over(Window.partitionBy("section").orderBy("order"))
    return points.select("section", position.alias("position"), "label", "x", "y")


def _build_descriptive_sections(
    spark: SparkSession, data_dir: str
) -> dict[str, ReportSection]:
    ratings = read_non_null_ratings(spark, data_dir).unionByName(
        read_non_null_ratings(spark, data_dir, "validation_ratings")
    )
    user_totals, movie_totals, age_means = run_concurrently(
        spark,
        partial(materialize, summaries.aggregate_ratings(ratings, "user_id")),
        partial(materialize, summaries.aggregate_ratings(ratings, "movie_id")),
        partial(
            materialize,
            summaries.mean_by_age(ratings, read_table(spark, data_dir, "movies")),
        ),
    )
    curve = summaries.popularity_curve(movie_totals)
    counts = {
        "n_movies": movie_totals.selectExpr("1 AS step", "count(*) AS count"),
        "n_users": user_totals.selectExpr("2 AS step", "count(*) AS count"),
        "n_ratings": movie_totals.selectExpr("3 AS step", "sum(n_ratings) AS count"),
    }
    return {
        "profile_ratings": ReportSection(
            union_with_labels("measure", counts), None, "count", "measure", "step"
        ),
        "user_activity_histogram": ReportSection(
            figures.user_activity_histogram(user_totals), "centre", "n_users"
        ),
        "user_mean_histogram": ReportSection(
            figures.mean_rating_histogram(user_totals, "n_users"), "centre", "n_users"
        ),
        "movie_mean_histogram": ReportSection(
            figures.mean_rating_histogram(movie_totals, "n_movies"),
            "centre",
            "n_movies",
        ),
        "popularity_curve": ReportSection(curve, "n_ratings", "mean_rating"),
        "popularity_trend_spline": ReportSection(
            figures.popularity_trend(curve), "x", "fitted", order="idx"
        ),
        "mean_rating_by_age": ReportSection(age_means, "years_since", "mean_rating"),
        "age_trend_loess": ReportSection(
            figures.age_trend(age_means, [AGE_TREND_SPAN]), "x", "fitted", order="idx"
        ),
    }


def _build_model_sections(
    spark: SparkSession, data_dir: str
) -> dict[str, ReportSection]:
    movies = read_table(spark, data_dir, "movies")
    cascade = tuned_cascade(spark, data_dir)
    leaderboard = build_leaderboard(
        cascade,
        *(read_non_null_ratings(spark, data_dir, name) for name in WITHHELD_TABLES),
        movies,
    )
    title_plot_cols = ("n_ratings", "mean_rating", "title", "rank")
    return {
        "tune_movie_effect": ReportSection(cascade.stages[0].curve, "lam", "rmse"),
        "top_titles_by_mean": ReportSection(
            top_titles_by_mean(spark, data_dir), *title_plot_cols
        ),
        "top_titles_regularized": ReportSection(
            top_titles_by_shrunken_effect(cascade, movies, NUM_TOP_TITLES),
            *title_plot_cols,
        ),
        "model_leaderboard": ReportSection(
            leaderboard, "n_scored", "rmse", "model", "step"
        ),
    }
