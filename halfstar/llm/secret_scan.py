"""Detect and redact credentials in text, using a trigram index to prefilter the documents for each rule's regex."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.spans import find_match_spans, replace_spans
from halfstar.llm.sparse_joins import left_join_sparse
from halfstar.llm.trigrams import MATCH_ALL, build_index, candidates, derive_query


@dataclass(frozen=True)
class SecretRule:
    """A detection rule: a Java regex `pattern` whose capture `group` must have at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    def find(self, text: Column, should_scan: Column | None = None) -> Column:
        """Return the matching spans in `text`. Matches that are too short are dropped and not rescanned."""
        spans = find_match_spans(text, self.pattern, self.kind, should_scan)
        if not self.min_length:
            return spans
        return F.filter(
            spans,
            lambda span: F.length(
                F.regexp_extract(span["value"], self.pattern, self.group)
            )
            >= self.min_length,
        )


# Assignments to secret-like variable names, cloud access key ids and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Credentials that can be identified by their documented formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,32}-----)?",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{40,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("url_password", r"://[^\s/:@]{1,64}:[^\s/:@]{3,128}@"),
)

DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return `doc_id`, the secret `spans` and the `text` with each secret redacted as `[KIND]`, for each input row.

    A span has `start`, `end`, `kind` and `value`. Spans are sorted by start offset, then by rule order,
    and spans of different kinds may overlap. A rule's regex runs only on texts that match its trigram
    query, or on all texts if it has no required trigram. Pass the materialized result of
    `trigrams.build_index` as `index` to rescan the same documents without rebuilding the index.

    Null and empty texts have no spans and are returned unchanged. Texts are never truncated. Rows with
    a null id are not indexed, so every rule runs on them. Duplicate rows each get a result, as do
    different texts that share an id. Columns other than `doc_id` and `text` are ignored, and empty
    input produces empty output.
    """
    queries = {
        rule.kind: query
        for rule in rules
        if (query := derive_query(rule.pattern)) != MATCH_ALL
    }
    if len({rule.kind for rule in rules}) < len(rules) or not rules:
        raise ValueError("give at least one rule, and each its own kind")
    texts_df, scan_conditions = documents.select("doc_id", "text"), {}
    if queries:
        postings_df = build_index(texts_df) if index is None else index
        texts_df, kinds_col = left_join_sparse(
            texts_df, F.col("doc_id"), candidates(postings_df, queries)
        )
        scan_conditions = {
            kind: F.array_contains(kinds_col, kind) | F.col("doc_id").isNull()
            for kind in queries
        }
    spans = F.concat(
        *(rule.find(F.col("text"), scan_conditions.get(rule.kind)) for rule in rules)
    )
    scanned_df = texts_df.select(
        "doc_id",
        "text",
        F.array_sort(spans, lambda a, b: a["start"] - b["start"]).alias("spans"),
    )
    redacted = replace_spans(
        F.col("text"),
        F.col("spans"),
        lambda span: F.format_string("[%s]", F.upper(span["kind"])),
    )
    return scanned_df.select("doc_id", "spans", redacted.alias("text"))
