"""MinHash signatures of lines, over all their character shingles, in built-in functions only.

They use one-permutation hashing with rotation (Shrivastava and Li, 2014): every shingle is hashed
once into one of 32 bins, and each value of the signature is the least hash of a bin, or of the next
bin that has any. Two lines agree in a value with the probability of their Jaccard similarity.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.spans import let

# Characters are counted as Java counts them, in units of this encoding, where any is reached in constant time.
ENCODING = "UTF-16BE"
CHARACTER_BYTES = 2

N_BINS = 32
HASH_BITS, BITS_WITHIN_BIN = 24, 19

# Shingles that are hashed in one row. Few rows make the aggregation cheap, and small ones let it be compiled.
SHINGLES_PER_ROW = 16


@dataclass(frozen=True)
class MinHashConfig:
    """Lines are alike if their sets of `shingle` characters have a Jaccard similarity of `threshold` or more.

    They are compared if their signatures agree in all of one of `n_bands` equal bands. The defaults
    find over 98% of the pairs that lie just above the threshold.
    """

    threshold: float = 0.8
    shingle: int = 8
    n_bands: int = 8


def shingle_hashes(line: str, shingle: int) -> Column:
    """The 64-bit hashes of all shingles of a line. A shorter line is one shingle."""

    def of_encoded(encoded: Column) -> Column:
        starts = F.sequence(
            F.lit(1), _last_shingle_start(encoded, shingle), F.lit(CHARACTER_BYTES)
        )
        return F.transform(
            starts, lambda start: _shingle_hash_at(encoded, start, shingle)
        )

    return let(F.encode(line, ENCODING), of_encoded)


def band_buckets(lines: DataFrame, likeness: MinHashConfig) -> DataFrame:
    """For each distinct `line_id` and `line`, a row per `band`: its hash as `bucket`, and `n_copies`."""

    def value(own_bin: Column) -> Column:
        from_here = F.call_function(
            "shiftrightunsigned",
            F.expr(f"filled | shiftleft(filled, {N_BINS})"),
            own_bin,
        )
        n_empty = F.bit_count((from_here - 1).bitwiseAND(F.bitwise_not(from_here)))
        return F.get("minima", (own_bin + n_empty) % N_BINS)

    banded = _compute_bin_minima(lines, likeness.shingle).withColumn(
        "band", F.explode(F.lit(list(range(likeness.n_bands))))
    )
    values = [
        value(F.col("band") + number * likeness.n_bands)
        for number in range(N_BINS // likeness.n_bands)
    ]
    return banded.select(
        "line_id", "n_copies", "band", F.xxhash64("band", *values).alias("bucket")
    )


def _compute_bin_minima(lines: DataFrame, shingle: int) -> DataFrame:
    """Per `line_id`: the `minima` of its bins, a bitmap of those that are `filled`, and `n_copies`."""
    encoded = lines.select("line_id", F.encode("line", ENCODING).alias("bytes"))
    starts = F.explode(
        F.sequence(F.lit(1), "last", F.lit(SHINGLES_PER_ROW * CHARACTER_BYTES))
    )
    stretches = encoded.withColumn(
        "last", _last_shingle_start(F.col("bytes"), shingle)
    ).withColumn("start", starts)
    hashes = {}
    for number in range(SHINGLES_PER_ROW):
        start = F.least(F.col("start") + number * CHARACTER_BYTES, "last")
        hashes[f"hash_{number}"] = F.shiftrightunsigned(
            _shingle_hash_at(F.col("bytes"), start, shingle), 64 - HASH_BITS
        )
    bins = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({name}, {BITS_WITHIN_BIN})))"
            for name in hashes
        )
    )

    def minimum(own_bin: int) -> str:
        # Flipping the bin's bits makes its own hashes the least of the row.
        least = f"least({', '.join(f'{name} ^ {own_bin << BITS_WITHIN_BIN}' for name in hashes)})"
        return f"min(if(bins & {1 << own_bin}L = 0, {2**HASH_BITS}, {least}))"

    minima = [minimum(own_bin) for own_bin in range(N_BINS)]
    hashed = stretches.withColumns(hashes).withColumn("bins", bins)
    return hashed.groupBy("line_id").agg(
        F.expr(f"array({', '.join(minima)}) AS minima"),
        F.bit_or("bins").alias("filled"),
        F.count_if(F.col("start") == 1).alias("n_copies"),
    )


def _last_shingle_start(encoded: Column, shingle: int) -> Column:
    return F.greatest(F.length(encoded) - shingle * CHARACTER_BYTES + 1, F.lit(1))


def _shingle_hash_at(encoded: Column, start: Column, shingle: int) -> Column:
    return F.xxhash64(F.substring(encoded, start, shingle * CHARACTER_BYTES))
