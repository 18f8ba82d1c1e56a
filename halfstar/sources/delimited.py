"""Parsers for the `::`-delimited rating and movie formats, which have no header and no quoting.

All parsers take a batch or streaming DataFrame with a `raw_line` column.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = "::"
ID_PATTERN = "[0-9]{1,18}"

# Patterns that `cast_leniently` accepts for each numeric type.
LENIENT_PATTERNS = {"bigint": "-?[0-9]{1,18}", "double": r"-?[0-9]{1,18}(\.[0-9]+)?"}


@dataclass(frozen=True)
class Field:
    """A field in a delimited line. A field without a pattern is free text and parses to null when empty."""

    name: str
    type: str
    pattern: str | None = None


@dataclass(frozen=True)
class LineFormat:
    """The schema of a delimited line, as an ordered tuple of fields."""

    fields: tuple[Field, ...]

    def accepted(self, lines: DataFrame, *keep_cols: str) -> DataFrame:
        """Parse the valid lines, returning `keep_cols` followed by the typed fields."""
        parsed_cols = []
        for position, field in enumerate(self.fields):
            raw_value = F.get("parts", position)
            value = (
                raw_value.try_cast(field.type)
                if field.pattern
                else F.nullif(raw_value, F.lit(""))
            )
            parsed_cols.append(value.alias(field.name))
        return _with_split_fields(lines.where(self._is_valid())).select(
            *keep_cols, *parsed_cols
        )

    def rejected(self, lines: DataFrame) -> DataFrame:
        """Return the invalid lines with a `reason`: `blank`, `field_count` or the name of the first invalid field."""
        reason = self._reason(F.col("parts"))
        return _with_split_fields(lines.where(~self._is_valid())).select(
            *lines.columns, reason.alias("reason")
        )

    def with_reason(self, lines: DataFrame) -> DataFrame:
        """Add the `reason` column from `rejected` to every line. It is null for valid lines."""
        return lines.withColumn(
            "reason", F.when(~self._is_valid(), self._reason(_split_raw_line()))
        )

    def cast_leniently(self, lines: DataFrame, *keep_cols: str) -> DataFrame:
        """Parse every line into `n_fields` and its trimmed, typed fields. Malformed values become null."""
        parsed_cols = []
        for position, field in enumerate(self.fields):
            raw_value = F.trim(F.get("parts", position))
            if field.type in LENIENT_PATTERNS:
                raw_value = F.when(
                    _full_match(raw_value, LENIENT_PATTERNS[field.type]), raw_value
                )
            parsed_cols.append(raw_value.try_cast(field.type).alias(field.name))
        return _with_split_fields(lines).select(
            *keep_cols, F.size("parts").alias("n_fields"), *parsed_cols
        )

    def _is_valid(self) -> Column:
        # Fast path: without free-text fields, one regex validates the line, so most lines skip the per-field checks.
        if all(field.pattern for field in self.fields):
            return _full_match(
                F.col("raw_line"),
                SEPARATOR.join(f"(?:{field.pattern})" for field in self.fields),
            )
        return self._reason(_split_raw_line()).isNull()

    def _reason(self, parts: Column) -> Column:
        reason = F.when(F.trim("raw_line") == "", "blank")
        reason = reason.when(F.size(parts) != len(self.fields), "field_count")
        for position, field in enumerate(self.fields):
            if field.pattern:
                reason = reason.when(
                    ~_full_match(F.get(parts, position), field.pattern), field.name
                )
        return reason


RATING_LINE_FORMAT = LineFormat(
    (
        Field("user_id", "bigint", ID_PATTERN),
        Field("movie_id", "bigint", ID_PATTERN),
        Field("rating", "double", r"[0-4](\.[05])?|5(\.0)?"),
        Field("rated_at", "bigint", "[0-9]{1,10}"),
    )
)
MOVIE_LINE_FORMAT = LineFormat(
    (
        Field("movie_id", "bigint", ID_PATTERN),
        Field("title", "string"),
        Field("genres", "string"),
    )
)


def parse_movies(lines: DataFrame) -> DataFrame:
    """Parse movies and deduplicate by `movie_id`, keeping the first valid line in code-point order."""
    movies = MOVIE_LINE_FORMAT.accepted(lines, "raw_line")
    first_record = F.min_by(F.struct("title", "genres"), "raw_line").alias("first")
    return movies.groupBy("movie_id").agg(first_record).select("movie_id", "first.*")


def _with_split_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("parts", _split_raw_line())


def _split_raw_line() -> Column:
    # Splitting on a single character avoids compiling a regex per row. Newline is safe because no line contains one.
    return F.split(F.replace("raw_line", F.lit(SEPARATOR), F.lit("\n")), "\n")


def _full_match(column: Column, pattern: str) -> Column:
    return column.rlike(rf"\A(?:{pattern})\z")
