"""Small test corpora. All texts, names, numbers and credentials are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.sources.tables import create_small_dataframe

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "finding finding_key word bits spans line_id number fingerprint component_id hits turn ticket start end score"
    " n_words items block trigram term root a.b `q`"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\n ",
    "x",
    "﻿École 😀 naïve café İstanbul\r\nzweite Zeile\x00ende",
    None,
    "",
]


def prose(generator: random.Random, n_words: int) -> str:
    """Generate random words from a vocabulary large enough that no phrase repeats by chance."""
    return " ".join(
        "".join(
            generator.choices("bcdfghjklmnpqrstvwzaeiouéß", k=generator.randint(2, 8))
        )
        for _ in range(n_words)
    )


def junk(generator: random.Random, n_words: int) -> str:
    """Generate low-quality text with excessive symbols, all caps or a single repeated word."""
    words = prose(generator, n_words).split()
    return generator.choice(
        ["$$$ ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * n_words)]
    )


def table(spark, rows, schema: str = "doc_id bigint, text string") -> DataFrame:
    """Create a multi-partition DataFrame from `rows`, with an extra column for each of `CONFLICTING_COLUMN_NAMES`."""
    df = create_small_dataframe(spark, rows, schema).coalesce(3)
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def build_rows_with_edge_cases(texts: list[str]) -> list[tuple]:
    """Assign large and negative ids to the texts, and add edge-case texts, a duplicate row and a null-id row."""
    rows = [
        ((index - 3) * 2**33 + index, text)
        for index, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    return [*rows, rows[0], (None, texts[0])]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` as tuples, sorted so that the order does not depend on partitioning."""
    return sort_rows(tuple(row) for row in df.select(*columns).collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
