"""Removing personal data, and the words that would give it away again.

The criterion is that of Sánchez and Batet, "C-sanitized: a privacy model for document redaction
and sanitization" (2016). A term's disclosure of an entity is their pointwise mutual information as
a share of the entity's information content:

    disclosure = log(P(entity | term) / P(entity)) / -log P(entity)

It is 0 for a term that says nothing about the entity and 1 for a term that never occurs without it.
All probabilities are shares of the corpus's distinct texts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.spans import (
    FIXED_WIDTH_ENCODING,
    fixed_width_substring,
    let,
    find_match_spans,
    replace_spans,
)
from halfstar.llm.sparse_joins import (
    left_join_sparse,
    distinct_texts,
    prefilter_by_keys,
)
from halfstar.operators.joins import inner_lookup
from halfstar.sources.scratch import materialize, materialize_with, release

# The look-behinds and possessive repeats change no match. They keep the search linear in the text.
ENTITY_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
REMOVED, GENERALISED = "identifier", "hint"
SPAN_KINDS = (*ENTITY_PATTERNS, REMOVED, GENERALISED)

LETTER_PATTERN = r"[\p{L}\p{M}]"
TERM_PATTERN = f"{LETTER_PATTERN}++"


@dataclass(frozen=True)
class SanitisationPolicy:
    """When a term counts as giving an entity away.

    A term is suspect if it lies within `reach` characters of a mention of the entity in at least
    `min_documents` different texts. Its disclosure then decides, for which it counts anywhere in a text.
    """

    generalise_from: float = 0.9
    remove_from: float = 0.99
    reach: int = 120
    min_documents: int = 3


def find_entities(text: Column) -> Column:
    """The spans of valid e-mail addresses, IPv4 addresses, card numbers and phone numbers, kind after kind."""
    return F.concat(*(_find_entities_of_kind(text, kind) for kind in ENTITY_PATTERNS))


def sanitise(
    documents: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """One row per row of `documents`: `doc_id`, the `spans` to protect, and the sanitised `text`.

    A span has `start`, `end`, `kind` and `value`; they are ordered as `KINDS` and then by start.
    Entities become `[KIND]`. Where a term stands near an entity that it discloses, it is treated
    throughout that document: an `identifier` is removed, and a `hint` is generalised to `[NAME]` if
    capitalised and else to `[TERM]`. A document without entities is never changed.

    All counts are taken over all distinct texts, so copies are no evidence, and ids may be null or
    shared. Null and empty texts have no spans and stay as they are. Texts of any length are searched
    whole. Columns other than `doc_id` and `text` are ignored, and an empty table gives an empty one.
    """
    texts = documents.select("doc_id", "text")
    row_key = F.xxhash64("doc_id", "text")
    mentions = materialize(_extract_mentions(texts, row_key, policy.reach))
    holders, pairs = _find_frequent_entities(mentions, policy)
    risky = _find_disclosing_pairs(texts, holders, pairs, policy)
    exposed = inner_lookup(pairs.select("row_key", "pair", "term"), "pair", risky)
    worst = exposed.groupBy("row_key", "term").agg(
        F.max("disclosure").alias("disclosure")
    )
    kind = F.when(F.col("disclosure") >= policy.remove_from, REMOVED).otherwise(
        GENERALISED
    )
    findings = worst.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("term", kind)))
    )
    marked, treatment = left_join_sparse(texts, row_key, findings)
    release(mentions, holders, pairs, risky)

    found = marked.withColumn("entities", find_entities(F.col("text")))
    spans = F.concat(
        "entities", _term_spans(F.col("text"), F.col("entities"), F.col(treatment))
    )
    cleaned = replace_spans(F.col("text"), F.col("spans"), _replacement_text)
    return found.withColumn("spans", spans).select(
        "doc_id", "spans", cleaned.alias("text")
    )


def _find_entities_of_kind(text: Column, kind: str) -> Column:
    telltale = {"email": text.contains("@"), "phone": text.contains("+")}.get(kind)
    return F.filter(
        find_match_spans(text, ENTITY_PATTERNS[kind], kind, telltale),
        lambda span: _is_valid(kind, span["value"]),
    )


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(
            F.split(value, r"\."),
            lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
        )
    if kind == "card":
        return F.when(
            F.length(_extract_digits(value)).between(16, 19),
            _passes_luhn(_extract_digits(value)),
        ).otherwise(False)
    return (
        F.length(_extract_digits(value)).between(8, 15)
        if kind == "phone"
        else F.lit(True)
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    from_last = F.regexp_extract_all(F.reverse(digits), F.lit("."), 0).cast(
        "array<int>"
    )
    weighted = F.transform(from_last, lambda digit, place: digit * (1 + place % 2))
    return (
        F.aggregate(
            weighted,
            F.lit(0),
            lambda total, own: total + F.when(own > 9, own - 9).otherwise(own),
        )
        % 10
        == 0
    )


def _mask_entities(text: Column, entities: Column) -> Column:
    """`text` with spaces in place of its entities, so that their parts are not taken for terms."""

    def blank(current: Column, kind: Column) -> Column:
        own = F.filter(entities, lambda span: span["kind"] == kind)
        return replace_spans(
            current, own, lambda span: F.repeat(F.lit(" "), span["end"] - span["start"])
        )

    return F.aggregate(F.lit(list(ENTITY_PATTERNS)), text, blank)


def _extract_terms(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def _extract_mentions(texts: DataFrame, row_key: Column, reach: int) -> DataFrame:
    """A row per mention of an `entity`: the `terms` near it, its `row_key`, and the `digest` of its text."""
    # As the output of a generator, the search is not repeated for the filter below.
    entities = F.explode(F.array(find_entities(F.col("text"))))
    found = texts.select(row_key.alias("row_key"), "text", entities.alias("all"))
    margin = F.lit(" " * (reach + 1))
    padded = F.encode(
        F.concat(margin, _mask_entities(F.col("text"), F.col("all")), margin),
        FIXED_WIDTH_ENCODING,
    )

    def describe(fixed_width: Column, span: Column) -> Column:
        around = fixed_width_substring(
            fixed_width, span["start"], span["end"] + 2 * (reach + 1)
        )
        whole_words = F.regexp_replace(
            around, rf"\A{TERM_PATTERN}|(?<!{LETTER_PATTERN}){TERM_PATTERN}\z", ""
        )
        value = F.when(
            span["kind"].isin("card", "phone"), _extract_digits(span["value"])
        ).otherwise(F.lower(span["value"]))
        terms = F.array_distinct(_extract_terms(whole_words))
        entity = F.xxhash64(span["kind"], value)
        return F.struct(entity.alias("entity"), terms.alias("terms"))

    described = let(
        padded,
        lambda fixed_width: F.transform(
            "all", lambda span: describe(fixed_width, span)
        ),
    )
    return found.where(F.size("all") > 0).select(
        "row_key", _text_digest(), F.inline(described)
    )


def _text_digest() -> Column:
    return F.xxhash64("text").alias("digest")


def _uses(texts: DataFrame) -> DataFrame:
    return texts.select(
        "digest", F.explode(F.array_distinct(_extract_terms("text"))).alias("term")
    )


def _find_frequent_entities(
    mentions: DataFrame, policy: SanitisationPolicy
) -> tuple[DataFrame, DataFrame]:
    """For the entities in enough texts, those texts' digests, and a row for each mention and `term` near it."""
    counts = mentions.groupBy("entity").agg(
        F.count_distinct("digest").alias("n_entity")
    )
    common = materialize(counts.where(F.col("n_entity") >= policy.min_documents))
    supported = inner_lookup(mentions, "entity", common)
    near = supported.withColumn("term", F.explode("terms")).withColumn(
        "pair", F.xxhash64("entity", "term")
    )
    stored = materialize(supported.select("digest", "entity").distinct()), materialize(
        near.drop("terms")
    )
    release(common)
    return stored


def _find_disclosing_pairs(
    texts: DataFrame, holders: DataFrame, pairs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """The stored `disclosure` of each suspect `pair` of an entity and a term, if the policy calls for treating it.

    Texts with both are counted only for the terms that are rare enough to disclose the entity at all.
    """
    support = pairs.groupBy("pair", "entity", "term", "n_entity").agg(
        F.count_distinct("digest").alias("n_near")
    )
    suspects, of_suspects = materialize_with(
        support.where(F.col("n_near") >= policy.min_documents), n=F.count("*")
    )
    census, of_corpus = materialize_with(
        texts.groupBy(_text_digest()).count(), n=F.count("*")
    )
    corpus = distinct_texts(texts, census.where("count > 1")).select(
        _text_digest(), "text"
    )
    # One further text without the entity keeps its information content above zero.
    prior = F.col("n_entity") / (of_corpus["n"] + 1)

    def disclosing(counted: DataFrame, n_both: Column) -> DataFrame:
        judged = counted.withColumn(
            "disclosure", F.log(n_both / F.col("n_term") / prior) / -F.log(prior)
        )
        return judged.where(F.col("disclosure") >= policy.generalise_from)

    uses = prefilter_by_keys(_uses(corpus), "term", suspects, of_suspects["n"])
    frequencies = materialize(uses.groupBy("term").agg(F.count("*").alias("n_term")))
    at_most = disclosing(
        inner_lookup(suspects, "term", frequencies), F.least("n_entity", "n_term")
    )
    possible, of_possible = materialize_with(at_most, n=F.count("*"))
    uses = prefilter_by_keys(
        _uses(prefilter_by_keys(corpus, "digest", holders, holders.count())),
        "term",
        possible,
        of_possible["n"],
    )
    together = uses.join(possible, "term").join(
        holders, ["digest", "entity"], "left_semi"
    )
    counted = together.groupBy("pair", "n_entity", "n_term").count()
    risky = materialize(
        disclosing(counted, F.col("count")).select("pair", "disclosure")
    )
    release(suspects, census, frequencies, possible)
    return risky


def _term_spans(text: Column, entities: Column, treatment: Column) -> Column:
    terms = find_match_spans(
        _mask_entities(text, entities), TERM_PATTERN, GENERALISED, treatment.isNotNull()
    )
    judged = F.transform(
        terms, lambda term: term.withField("kind", treatment[F.lower(term["value"])])
    )

    def of_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    return let(
        judged,
        lambda spans: F.concat(of_kind(spans, REMOVED), of_kind(spans, GENERALISED)),
    )


def _replacement_text(span: Column) -> Column:
    general = F.when(span["value"].rlike(r"^\p{Lu}"), "[NAME]").otherwise("[TERM]")
    by_kind = F.when(span["kind"] == REMOVED, "").when(
        span["kind"] == GENERALISED, general
    )
    return by_kind.otherwise(F.format_string("[%s]", F.upper(span["kind"])))
