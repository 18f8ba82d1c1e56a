"""The additive bias model: the global mean plus one regularized effect per factor."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.enrich import build_movie_lookup, with_movie_age
from halfstar.operators.joins import HotKeys, fits_broadcast, lookup, lookup_in_parcels
from halfstar.operators.unions import union_with_labels
from halfstar.sources.published import get_current_version, publish_tables
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import create_small_dataframe

# Supported factors and their SQL types. The id factors are already columns of the ratings table.
ID_FACTORS = {"movie_id": "bigint", "user_id": "bigint"}
CATALOGUE_FACTORS = {"genres": "string", "release_year": "int", "years_since": "int"}
FACTORS = ID_FACTORS | CATALOGUE_FACTORS

EFFECT_COLUMNS = {
    "movie_id": "b_movie",
    "user_id": "b_user",
    "genres": "b_genres",
    "release_year": "b_year",
    "years_since": "b_age",
}

PARAMETER_SCHEMA = "stage int, factor string, mu double, lam double"

UnseenPolicy = Literal["zero", "drop", "null"]


@dataclass(frozen=True)
class Effect:
    """A fitted factor. `levels` contains the factor column, `n`, `sums` and `effect`."""

    factor: str
    lam: float
    levels: DataFrame


@dataclass(frozen=True)
class BiasModel:
    """A fitted bias model. Its level tables grow with the user base, so they always stay distributed.

    `prefix` is prepended to its effect column names to distinguish them from those of other models.
    """

    mu: float
    effects: tuple[Effect, ...]
    prefix: str = ""

    def explain(
        self,
        df: DataFrame,
        movies: DataFrame | None = None,
        extra_columns: Sequence[str] = (),
        *,
        narrow: bool = False,
    ) -> DataFrame:
        """Add one effect column per factor, named as in `EFFECT_COLUMNS`. Unseen levels get null.

        `df` must have `user_id` and `movie_id`. Catalogue factors also require `movies`, and movie age
        requires `rated_at`. Catalogue columns in `extra_columns` are added by the same join. Set
        `narrow` if `df` has only a few numeric columns, to shuffle its rows in packed batches.
        """
        return explain_models([self], df, movies, extra_columns, narrow=narrow)

    @property
    def prediction(self) -> Column:
        """The unclipped prediction for the output of `explain`. Unseen levels contribute zero."""
        return sum((F.zeroifnull(column) for column in self._columns), F.lit(self.mu))

    @property
    def n_unseen(self) -> Column:
        """The number of unseen levels in each output row of `explain`."""
        return sum((F.isnull(column).cast("int") for column in self._columns), F.lit(0))

    def predict(
        self,
        df: DataFrame,
        movies: DataFrame | None = None,
        unseen: UnseenPolicy = "zero",
        *,
        narrow: bool = False,
    ) -> DataFrame:
        """Add `prediction` and `n_unseen`.

        A row with an unseen level is scored without that effect (`zero`), dropped (`drop`) or given
        a null prediction (`null`). See `explain` for `narrow`.
        """
        scored = self.explain(df, movies, narrow=narrow).select(
            *df.columns,
            self.prediction.alias("prediction"),
            self.n_unseen.alias("n_unseen"),
        )
        all_seen = F.col("n_unseen") == 0
        if unseen == "zero":
            return scored
        if unseen == "drop":
            return scored.where(all_seen)
        if unseen == "null":
            return scored.withColumn(
                "prediction", F.when(all_seen, F.col("prediction"))
            )
        raise ValueError(f"unknown policy for unseen levels: {unseen!r}")

    def pair_residuals(
        self, ratings: DataFrame, movies: DataFrame | None = None
    ) -> DataFrame:
        """Return the mean `residual` (rating minus prediction) for each user-movie pair in `ratings`."""
        residual = F.avg(F.col("rating") - F.col("prediction")).alias("residual")
        return (
            self.predict(ratings, movies).groupBy("user_id", "movie_id").agg(residual)
        )

    def all_levels(self) -> DataFrame:
        """Union all level tables, with columns `factor`, `level` (as a string), `n`, `sums` and `effect`."""
        tables = {
            effect.factor: effect.levels.select(
                F.col(effect.factor).cast("string").alias("level"),
                "n",
                "sums",
                "effect",
            )
            for effect in self.effects
        }
        return union_with_labels("factor", tables)

    def save(self, path: str) -> None:
        """Publish mu, the lambdas and all level tables as one version."""
        spark = self.effects[0].levels.sparkSession
        rows = [
            (stage, effect.factor, self.mu, effect.lam)
            for stage, effect in enumerate(self.effects, start=1)
        ]
        tables = {effect.factor: effect.levels for effect in self.effects}
        publish_tables(
            {
                "parameters": create_small_dataframe(spark, rows, PARAMETER_SCHEMA),
                **tables,
            },
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BiasModel":
        """Load the latest model saved at `path`."""
        version_dir = get_current_version(spark, path)
        stages = sorted(
            spark.read.schema(PARAMETER_SCHEMA)
            .parquet(f"{version_dir}/parameters")
            .collect()
        )
        effects = []
        for _, factor, _, lam in stages:
            schema = f"{factor} {FACTORS[factor]}, n bigint, sums double, effect double"
            effects.append(
                Effect(
                    factor,
                    lam,
                    spark.read.schema(schema).parquet(f"{version_dir}/{factor}"),
                )
            )
        return cls(stages[0]["mu"], tuple(effects))

    @property
    def _columns(self) -> list[str]:
        return [self.prefix + EFFECT_COLUMNS[effect.factor] for effect in self.effects]


def explain_models(
    models: Sequence[BiasModel],
    df: DataFrame,
    movies: DataFrame | None = None,
    extra_columns: Sequence[str] = (),
    *,
    narrow: bool = False,
) -> DataFrame:
    """Run `explain` for models with distinct prefixes, shuffling `df` no more often than for a single model."""
    effect_tables: dict[str, list[DataFrame]] = {}
    for model in models:
        for effect, column in zip(model.effects, model._columns):
            table = effect.levels.select(effect.factor, F.col("effect").alias(column))
            effect_tables.setdefault(effect.factor, []).append(table)
    movie_tables = effect_tables.pop("movie_id", [])
    user_tables = effect_tables.pop("user_id", [])
    missing_columns = [
        name
        for name in dict.fromkeys([*effect_tables, *extra_columns])
        if name not in df.columns
    ]
    genre_columns = {}
    if missing_columns:
        if movies is None:
            raise ValueError(f"the movies are needed to derive {missing_columns}")
        movie_lookup = build_movie_lookup(movies, *missing_columns).drop(
            *(set(df.columns) - {"movie_id"})
        )
        if "genres" in missing_columns and not all(
            map(fits_broadcast, effect_tables.get("genres", []))
        ):
            movie_lookup, genre_columns = _genre_effects_per_movie(
                movie_lookup, effect_tables.pop("genres")
            )
        movie_tables.append(movie_lookup)

    # Join on user first to keep the shuffled rows narrow: it adds one column, while the movie join adds up to four.
    lookup_by_id = (
        partial(lookup_in_parcels, counted=df)
        if narrow
        else partial(lookup, hot=HotKeys(df))
    )
    explained = lookup_by_id(
        lookup_by_id(df, "user_id", *user_tables), "movie_id", *movie_tables
    ).withColumns(genre_columns)
    if "years_since" in missing_columns:
        explained = with_movie_age(explained)
    hot_keys = HotKeys(explained)
    for factor, factor_tables in effect_tables.items():
        explained = lookup(
            explained, factor, *factor_tables, match_nulls=True, hot=hot_keys
        )
    effect_columns = [column for model in models for column in model._columns]
    return explained.select(
        *dict.fromkeys([*df.columns, *extra_columns]), *effect_columns
    )


def _genre_effects_per_movie(
    movie_lookup: DataFrame, genre_tables: list[DataFrame]
) -> tuple[DataFrame, dict[str, Column]]:
    """Join the genre effects onto the movie lookup table to avoid an extra shuffle of the ratings.

    Also return expressions to apply after the ratings join, which give unmatched movies the effect of null genres.
    """
    enriched_lookup = lookup(
        movie_lookup, "genres", *genre_tables, match_nulls=True
    ).withColumn("_listed", F.lit(True))
    columns = {}
    for effects in genre_tables:
        _, name = effects.columns
        null_genres_effect = effects.where(F.isnull("genres")).select(name).scalar()
        columns[name] = F.when(F.col("_listed"), F.col(name)).otherwise(
            null_genres_effect
        )
    return materialize(enriched_lookup), columns
