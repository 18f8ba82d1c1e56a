"""Ratings partitioned into blocks by user, for fits that alternate between user and movie effects.

The ratings are shuffled once. In each pass, a block receives one value per movie that it contains,
fits its users locally, and returns one value per movie. Movies are hash-partitioned into shards, whose
routing tables list the movies in each block, so messages carry only values and no movie ids.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.session import estimate_num_partitions
from halfstar.sources.scratch import materialize, release

# Larger blocks have more ratings per movie, which reduces the data shuffled per rating in each pass.
ROWS_PER_BLOCK = 3_000_000

# A block's arrays are stored in one row with a null shard. Each other row holds its movie `keys` for one shard.
ARRAY_DTYPES = {
    "users": np.int64,
    "n": np.int64,
    "totals": float,
    "codes": np.int32,
    "by_movie": float,
    "keys": np.int64,
}
PACKED_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "shard": pa.int32(),
        **dict.fromkeys(ARRAY_DTYPES, pa.binary()),
    }
)
MESSAGE_SCHEMA = pa.schema(
    {"block": pa.int32(), "shard": pa.int32(), "values": pa.binary()}
)


class UserBlocks:
    """Residuals packed into blocks by user and cached between passes.

    `rows` must have non-null `user_id`, `movie_id` and `residual`, and each user's ratings must fit in one block.
    The fit target is `scale` times the residual, minus the movie's `effect`. `movies` must cover every rated movie.
    """

    def __init__(self, rows: DataFrame, n_rows: int, lam: float):
        self._lam = lam
        self._n_tasks = estimate_num_partitions(
            rows.sparkSession, n_rows, ROWS_PER_BLOCK
        )
        self._n_blocks = self._n_tasks * math.ceil(
            n_rows / (self._n_tasks * ROWS_PER_BLOCK)
        )
        partitioned_df = self._dealt(
            rows.withColumn("block", self._hashed("user_id")), "block"
        )
        blocks = partitioned_df.withColumn("shard", self._hashed("movie_id")).groupBy(
            "block"
        )
        self._packed = materialize(
            blocks.applyInArrow(_pack_block, from_arrow_schema(PACKED_SCHEMA))
        )
        self._blocks = self._dealt(
            self._packed.where(F.isnull("shard")).drop("shard", "keys"), "block"
        ).persist()
        routes = self._packed.where(F.isnotnull("shard")).select(
            "block", "shard", "keys"
        )
        self._routes = self._dealt(routes, "shard").persist()

    def user_sums(self, movies: DataFrame, scale: float) -> DataFrame:
        """Return `(user_id, n, sums)`: each user's rating count and scaled residual sum, net of movie effects."""

        def sum_by_user(block: pa.Table, parcels: pa.Table) -> pa.Table:
            sums = _user_sums(block, parcels.sort_by("shard"), scale)
            return pa.table(
                {
                    "user_id": _decode_array(block, "users"),
                    "n": _decode_array(block, "n"),
                    "sums": sums,
                }
            )

        return self._in_blocks(
            movies, sum_by_user, "user_id bigint, n bigint, sums double"
        )

    def movie_sums(self, movies: DataFrame, scale: float) -> DataFrame:
        """Return `(movie_id, sums)`: each movie's scaled residual sum, net of the fitted user effects."""
        lam = self._lam

        def sum_by_movie(block: pa.Table, parcels: pa.Table) -> pa.Table:
            parcels, n = parcels.sort_by("shard"), _decode_array(block, "n")
            user_effects = _user_sums(block, parcels, scale) / (n + lam)
            sums = scale * _decode_array(block, "by_movie") - np.bincount(
                _decode_array(block, "codes"), np.repeat(user_effects, n)
            )
            payloads = np.split(
                sums,
                np.cumsum(
                    [len(values) for values in _decode_arrays(parcels["values"], float)]
                )[:-1],
            )
            return _build_messages(parcels, payloads)

        partial_sums = self._in_blocks(
            movies, sum_by_movie, from_arrow_schema(MESSAGE_SCHEMA)
        )
        shards = self._routes.groupBy("shard").cogroup(
            self._grouped(partial_sums, "shard")
        )
        return shards.applyInArrow(_gather_movie_sums, "movie_id bigint, sums double")

    def close(self) -> None:
        """Release the cached and materialized data."""
        self._blocks.unpersist()
        self._routes.unpersist()
        release(self._packed)

    def _in_blocks(self, movies: DataFrame, func: Callable, schema) -> DataFrame:
        effects = self._grouped(
            movies.withColumn("shard", self._hashed("movie_id")), "shard"
        )
        messages = (
            self._routes.groupBy("shard")
            .cogroup(effects)
            .applyInArrow(_scatter_movie_effects, from_arrow_schema(MESSAGE_SCHEMA))
        )
        return (
            self._blocks.groupBy("block")
            .cogroup(self._grouped(messages, "block"))
            .applyInArrow(func, schema)
        )

    def _hashed(self, key: str) -> Column:
        return F.pmod(F.hash(key), F.lit(self._n_blocks))

    def _dealt(self, df: DataFrame, partition_col: str) -> DataFrame:
        return df.repartitionById(self._n_tasks, F.col(partition_col))

    def _grouped(self, df: DataFrame, partition_col: str) -> GroupedData:
        return self._dealt(df, partition_col).groupBy(partition_col)


def _decode_array(block: pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(block[name][0].as_buffer(), ARRAY_DTYPES[name])


def _decode_arrays(column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), dtype) for value in column]


def _build_messages(routes: pa.Table, payloads: list[np.ndarray]) -> pa.Table:
    return pa.table(
        [routes["block"], routes["shard"], [payload.tobytes() for payload in payloads]],
        schema=MESSAGE_SCHEMA,
    )


def _pack_block(rows: pa.Table) -> pa.Table:
    """Pack a block's ratings, sorted by user, as indices into its movie list, which is sorted by shard."""
    block_id = rows["block"][0].as_py()
    residuals = rows["residual"].to_numpy()
    users, user_codes, n = np.unique(
        rows["user_id"].to_numpy(), return_inverse=True, return_counts=True
    )
    keys, codes = np.unique(rows["movie_id"].to_numpy(), return_inverse=True)
    shard_of_key = np.empty(len(keys), np.int32)
    shard_of_key[codes] = rows["shard"].to_numpy()
    order = np.argsort(shard_of_key, kind="stable")
    codes = np.argsort(order)[codes]
    arrays = (
        users,
        n,
        np.bincount(user_codes, residuals),
        codes[np.argsort(user_codes)],
        np.bincount(codes, residuals),
    )
    packed = {
        name: array.astype(ARRAY_DTYPES[name]).tobytes()
        for name, array in zip(ARRAY_DTYPES, arrays)
    }
    shards, offsets = np.unique(shard_of_key[order], return_index=True)
    routes = zip(shards.tolist(), np.split(keys[order], offsets[1:]))
    records = [
        packed,
        *(
            {"shard": shard, "keys": shard_keys.tobytes()}
            for shard, shard_keys in routes
        ),
    ]
    return pa.Table.from_pylist(
        [{"block": block_id, **record} for record in records], PACKED_SCHEMA
    )


def _scatter_movie_effects(routes: pa.Table, movies: pa.Table) -> pa.Table:
    """Build one message per block with the effects of its movies in this shard."""
    movies = movies.sort_by("movie_id")
    keys = movies["movie_id"].to_numpy()
    effects = movies["effect"].to_numpy()
    return _build_messages(
        routes,
        [
            effects[np.searchsorted(keys, block_keys)]
            for block_keys in _decode_arrays(routes["keys"], np.int64)
        ],
    )


def _user_sums(block: pa.Table, parcels: pa.Table, scale: float) -> np.ndarray:
    effects = np.concatenate(_decode_arrays(parcels["values"], float))
    n = _decode_array(block, "n")
    return scale * _decode_array(block, "totals") - np.add.reduceat(
        effects[_decode_array(block, "codes")], np.cumsum(n) - n
    )


def _gather_movie_sums(routes: pa.Table, parcels: pa.Table) -> pa.Table:
    """Aggregate the partial sums from all blocks for each movie in a shard."""
    all_keys = np.concatenate(_decode_arrays(routes.sort_by("block")["keys"], np.int64))
    keys, codes = np.unique(all_keys, return_inverse=True)
    values = np.concatenate(_decode_arrays(parcels.sort_by("block")["values"], float))
    return pa.table({"movie_id": keys, "sums": np.bincount(codes, values)})
