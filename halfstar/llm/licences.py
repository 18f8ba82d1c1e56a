"""Detect licence statements, including edited ones, by streaming texts through a suffix automaton of templates.

The scan is map-only and needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from halfstar.llm.licence_templates import DEFAULT_TEMPLATES, Template
from halfstar.llm.suffix_automaton import SuffixAutomaton
from halfstar.llm.words import ALPHANUMERIC_TABLE, Words, bounded_slices

SPAN_TYPE = "struct<start:int,end:int,first_word:bigint,end_word:bigint,template:int,label:string,coverage:double>"
UNKNOWN = -1

# Down-weights short spans: one of this many words is as likely to be ordinary prose as a licence statement.
SCORE_SMOOTHING_WORDS = 4


@dataclass(frozen=True)
class ChainingConfig:
    """Thresholds for chaining exact matches into an approximate template match.

    Matches of at least `min_match` words are chained across gaps of up to `max_gap` words in both text and
    template. A chain is reported if it covers at least `min_coverage` of its template. A template of fewer
    than twice `min_match` words is too short to contain a gap and must match in full.
    """

    min_match: int = 4
    max_gap: int = 10
    min_coverage: float = 0.7


class Chain(NamedTuple):
    """Ordered matches that span the word range [`start`, `end`) of a text and cover `n_covered` template words."""

    start: int
    end: int
    template_end: int
    n_covered: int


def scan_licences(
    documents: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    chaining: ChainingConfig = ChainingConfig(),
) -> DataFrame:
    """Detect licences, returning `doc_id`, `n_words`, the matching `spans`, `labels` and `score` for each input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, and A-Z is lower-cased. A span
    has `start` and `end` in code points, `first_word` and `end_word`, the index and `label` of its
    `template`, and the `coverage` of that template. Spans are ordered by word range and then by
    template, and spans of different templates may overlap. `labels` are distinct and sorted.
    `score` is the highest span score: `coverage * n / (n + SCORE_SMOOTHING_WORDS)` for a span of `n` words.

    Null and empty texts have no words, no labels and score 0. Long texts are never truncated.
    Duplicate rows are preserved, ids may be null or non-unique, other columns are ignored, and empty
    input produces empty output.
    """
    scanner = _LicenceScanner(templates, chaining)
    schema = StructType.fromDDL(f"n_words bigint, spans array<{SPAN_TYPE}>")
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                result
                for chunk in bounded_slices(texts)
                for result in scanner.scan(texts[chunk])
            ],
            arrow_type,
        )

    scanned = documents.select("doc_id", scan("text").alias("found")).select(
        "doc_id", "found.*"
    )
    score = F.coalesce(F.array_max(F.transform("spans", _span_score)), F.lit(0.0))
    return scanned.withColumns(
        {"labels": F.sort_array(F.array_distinct("spans.label")), "score": score}
    )


def _span_score(span: Column) -> Column:
    n_words = span["end_word"] - span["first_word"]
    return span["coverage"] * n_words / (n_words + SCORE_SMOOTHING_WORDS)


class _LicenceScanner:
    def __init__(self, templates: Sequence[Template], chaining: ChainingConfig):
        words = Words.of(
            pa.array([template.text for template in templates], pa.string()),
            ALPHANUMERIC_TABLE,
        )
        if not len(templates) or not words.counts.all():
            raise ValueError("give at least one template, and each at least one word")
        codes, self._vocabulary = words.coded()
        self._automaton = SuffixAutomaton(
            [
                template_codes.tolist()
                for template_codes in np.split(codes, words.firsts[1:-1])
            ]
        )
        self._labels = [template.label for template in templates]
        self._sizes = words.counts.tolist()
        self._needed = [
            size if size < 2 * chaining.min_match else chaining.min_match
            for size in self._sizes
        ]
        self._chaining = chaining

    def scan(self, texts: pa.Array) -> list[tuple[int, list[tuple]]]:
        """Return the word count and matching spans of each text."""
        words = Words.of(texts, ALPHANUMERIC_TABLE)
        spans = sorted(
            (
                text_idx,
                chain.start,
                chain.end,
                template_idx,
                chain.n_covered / self._sizes[template_idx],
            )
            for (text_idx, template_idx), matches in self._long_matches(words).items()
            for chain in self._chains(matches, self._sizes[template_idx])
        )
        text_indices, starts, ends = (
            np.array([span[:3] for span in spans], np.int64).reshape(-1, 3).T
        )
        text_offsets = words.firsts[text_indices]
        char_ranges = np.transpose(
            words.character_spans(text_offsets + starts, text_offsets + ends)
        ).tolist()
        results = [(n_words, []) for n_words in words.counts.tolist()]
        for char_range, (text_idx, start, end, template_idx, coverage) in zip(
            char_ranges, spans, strict=True
        ):
            results[text_idx][1].append(
                (
                    *char_range,
                    start,
                    end,
                    template_idx,
                    self._labels[template_idx],
                    coverage,
                )
            )
        return results

    def _long_matches(self, words: Words) -> dict[tuple[int, int], list[Chain]]:
        """Return the maximal exact matches that meet the minimum length, keyed by text and template index."""
        codes, vocabulary = words.coded()
        symbols = (
            pc.index_in(vocabulary, self._vocabulary)
            .fill_null(UNKNOWN)
            .to_numpy()[codes]
        )
        symbols = np.insert(symbols, words.firsts[1:], UNKNOWN)
        # An unknown word resets the automaton to its root, so any unknown words directly after it can be skipped.
        positions = np.flatnonzero(
            (symbols != UNKNOWN) | (np.roll(symbols, 1) != UNKNOWN)
        )
        text_offsets = words.firsts + np.arange(len(words.firsts))
        min_length = min(self._needed)
        maximal_matches = defaultdict(dict)
        for n_read, length, state in self._automaton.matching_statistics(
            symbols[positions].tolist(), min_length
        ):
            for (template_idx, template_end), size in self._automaton.occurrences(
                state, length, min_length
            ).items():
                if size >= self._needed[template_idx]:
                    text_idx = (
                        int(
                            np.searchsorted(
                                text_offsets, positions[n_read - 1], "right"
                            )
                        )
                        - 1
                    )
                    end = int(positions[n_read - 1] + 1 - text_offsets[text_idx])
                    match = Chain(end - size, end, template_end, size)
                    maximal_matches[text_idx, template_idx][
                        match.start, template_end - size
                    ] = match
        return {
            key: sorted(matches.values()) for key, matches in maximal_matches.items()
        }

    def _chains(self, matches: list[Chain], template_size: int) -> Iterator[Chain]:
        """Chain the matches and return the best chain for each start word, if it meets the minimum coverage."""
        max_gap, best_by_start, active_chains = self._chaining.max_gap, {}, []
        for match in matches:
            active_chains = [
                chain for chain in active_chains if match.start - chain.end <= max_gap
            ]
            candidates = [match]
            for chain in active_chains:
                advance = min(
                    match.end - chain.end, match.template_end - chain.template_end
                )
                if (
                    advance > 0
                    and match.template_end - match.n_covered - chain.template_end
                    <= max_gap
                ):
                    n_covered = chain.n_covered + min(advance, match.n_covered)
                    candidates.append(
                        match._replace(start=chain.start, n_covered=n_covered)
                    )
            chain = max(candidates, key=lambda c: c.n_covered)
            active_chains.append(chain)
            best_by_start[chain.start] = max(
                best_by_start.get(chain.start, chain), chain, key=lambda c: c.n_covered
            )
        return (
            chain
            for chain in best_by_start.values()
            if chain.n_covered >= self._chaining.min_coverage * template_size
        )
