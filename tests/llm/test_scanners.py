"""Secrets, personal data and licences. All credentials, addresses and numbers are made up for the tests."""

import math
import random
import re
from collections import Counter
from functools import cache
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.llm.licence_templates import NOTICES, Template
from halfstar.llm.licences import scan_licences
from halfstar.llm.personal_data import ENTITY_PATTERNS, sanitise
from halfstar.llm.secret_scan import DEFAULT_RULES, GENERIC_RULES, scan_secrets
from halfstar.llm.suffix_automaton import SuffixAutomaton
from halfstar.llm.trigrams import MATCH_ALL, build_index, candidates, derive_query
from halfstar.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpora import (
    sort_rows,
    prose,
    collect_sorted_rows,
    table,
    build_rows_with_edge_cases,
)


def generate_random_texts(fragments, seed, n_texts=150):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(n_texts)
    ]


def collect_spans(df, kinds):
    return sort_rows(
        (
            row["doc_id"],
            [
                (span["kind"], span["start"], span["end"])
                for span in row["spans"]
                if span["kind"] in kinds
            ],
        )
        for row in df.collect()
    )


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(part, text) for part in query.parts
    )


REGEX_TEMPLATES = ["{}{}", "(?:{}|{})", "(?:{})?{}", "(?:{}){{2,}}{}", "({})*{}"]
PATTERNS = st.recursive(
    st.sampled_from(
        [
            "a",
            "B",
            "abc",
            "cab",
            "[ab]",
            "[^a]",
            ".",
            "é",
            r"\b",
            r"\w",
            "(?=a)",
            "(?!b)",
        ]
    ),
    lambda inner: st.builds(str.format, st.sampled_from(REGEX_TEMPLATES), inner, inner),
    max_leaves=6,
)


@settings(max_examples=500, deadline=None)
@given(
    PATTERNS,
    st.lists(st.sampled_from(["a", "B", "b", "abc", "cab", "é", " "]), max_size=7).map(
        "".join
    ),
)
def test_trigram_query_has_no_false_negatives(pattern, text):
    assert not re.search(pattern, text) or matches_query(derive_query(pattern), text)


def test_only_patterns_without_required_trigrams_need_full_scan():
    assert [
        rule.kind for rule in DEFAULT_RULES if derive_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert derive_query("(?i)API_?key=").trigrams() == {
        "api",
        "pi_",
        "i_k",
        "_ke",
        "pik",
        "ike",
        "key",
        "ey=",
    }
    assert (
        derive_query(r"key\p{L}+")
        == derive_query("key[a[b]]")
        == derive_query("key|ab")
        == MATCH_ALL
    )


def test_trigram_index_selects_candidate_documents_per_rule(spark):
    rows = [
        (-70, "AKIA" + "Z" * 16),
        (1, "kia aki"),
        (2, "akin"),
        (64, "TOKEN: abcdefgh"),
    ]
    documents = table(spark, rows)
    index = materialize(build_index(documents))
    queries = {rule.kind: derive_query(rule.pattern) for rule in GENERIC_RULES[:2]}
    assert sorted(candidates(index, queries).collect()) == [
        (-70, ["access"]),
        (1, ["access"]),
        (64, ["assign"]),
    ]
    scanned = scan_secrets(documents, GENERIC_RULES, index.where("block >= 0"))
    assert collect_sorted_rows(
        scanned.where(F.size("spans") > 0), "doc_id", "text"
    ) == [(64, "[ASSIGN]")]


def test_secrets_match_brute_force_on_edge_cases(
    spark, no_broadcast, only_built_in_functions
):
    fragments = [
        "Token",
        "api_KEY",
        "paſſwd",
        "secret",
        " ",
        "=",
        ":",
        '"',
        "abc123",
        "0f" * 8,
        "AKIA",
        "QRST5678",
        "😀",
        "\n",
    ]
    rows = build_rows_with_edge_cases(
        [
            "é token = '" + "ab" * 20,
            "😀 secret=12345678 " * 5_000,
            "f" * 300_000,
            *generate_random_texts(fragments, 1),
        ]
    )
    rows += [(7, "passwd: madeUp123"), (7, "another text under that id")]
    expected = sort_rows(
        (doc_id, brute_force.generic_secrets(text)) for doc_id, text in rows
    )
    assert (
        collect_spans(
            scan_secrets(table(spark, rows), GENERIC_RULES), {"assign", "access", "hex"}
        )
        == expected
    )


def test_known_credential_formats_are_redacted(spark):
    samples = {
        "PRIVATE_KEY": "-----BEGIN RSA PRIVATE KEY-----\nmadeUp+Key==\n-----END RSA PRIVATE KEY-----",
        "GITHUB": "ghp_" + "x" * 36,
        "SLACK": "xoxb-" + "x" * 12,
        "STRIPE": "sk_live_" + "x" * 16,
        "GOOGLE": "AIza" + "x" * 35,
        "JWT": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
        "URL_PASSWORD": "://someone:madeup@",
    }
    documents = table(spark, [(1, f"é {sample} é") for sample in samples.values()])
    assert collect_sorted_rows(scan_secrets(documents), "text") == sort_rows(
        (f"é [{kind}] é",) for kind in samples
    )


def test_entities_match_brute_force_on_edge_cases(spark, only_built_in_functions):
    fragments = [
        "a",
        "_",
        "@",
        "b.org",
        ".",
        "+",
        "1",
        "25",
        "300",
        "10.0.",
        " ",
        "-",
        "(",
        "4111 1111 1111 1111",
        "é",
        "0000",
    ]
    long_texts = [
        "7" * 5_000,
        "1 " * 100_000,
        "x@y" + ".z" * 50_000,
        " ".join(f"m{i}@b.org says" for i in range(3_000)),
    ]
    rows = build_rows_with_edge_cases(
        [
            "😀 a@b.c_d@e.f 0000000000001.2.3.4",
            *long_texts,
            *generate_random_texts(fragments, 2, 400),
        ]
    )
    expected = sort_rows((doc_id, brute_force.entities(text)) for doc_id, text in rows)
    assert collect_spans(sanitise(table(spark, rows)), ENTITY_PATTERNS) == expected


def test_terms_are_removed_or_generalised_by_disclosure_score(spark, no_broadcast):
    # The email address has a prior of 1% in about 1,000 texts. "Quillfeather" always co-occurs with it, so its
    # disclosure is 1. "Brookhollow" co-occurs in 10 of 12 texts: log(10/12 / 0.01) / log(100) = 0.96.
    # The three copies of the "Rarelyseen" text count once, which is below the minimum support.
    disclosing_texts = [
        f"Write to Quillfeather of Brookhollow at q@example.org, note {i}"
        for i in range(10)
    ]
    other_texts = ["Brookhollow is a place", "Brookhollow is far"] + [
        "Rarelyseen has r@example.org"
    ] * 3
    other_texts += [f"Write a note to one of us at home, {i}" for i in range(985)]
    texts = dict(
        sanitise(table(spark, enumerate(disclosing_texts + other_texts)))
        .select("doc_id", "text")
        .collect()
    )
    assert [texts[i] for i in range(10)] == [
        f"Write to  of [NAME] at [EMAIL], note {i}" for i in range(10)
    ]
    assert [texts[i] for i in range(10, 1_000)] == [
        text.replace("r@example.org", "[EMAIL]") for text in other_texts
    ]


def find_reference_disclosing_spans(texts):
    """Map each distinct text to the term spans that the default policy removes, followed by those it generalises."""
    terms = {}
    vocabularies = {}
    nearby_pairs = {}
    spans = {}
    for text in texts:
        mentions = [
            (text[start:end].lower(), start, end)
            for _, start, end in brute_force.entities(text)
        ]
        words = [
            (match[0].lower(), *match.span())
            for match in re.finditer(r"[^\W\d_]+", text)
        ]
        terms[text] = [
            word
            for word in words
            if not any(start <= word[1] < end for _, start, end in mentions)
        ]
        vocabularies[text] = {token[0] for token in mentions + words}
        nearby_pairs[text] = {
            (entity, term)
            for (entity, start, end), (term, term_start, term_end) in product(
                mentions, terms[text]
            )
            if start - 120 <= term_start < term_end <= end + 120
        }
    support = Counter(pair for pairs in nearby_pairs.values() for pair in pairs)

    def compute_disclosure(entity, term):
        n_entity, n_term, n_both = (
            sum(map(tokens.issubset, vocabularies.values()))
            for tokens in ({entity}, {term}, {entity, term})
        )
        prior = n_entity / (len(vocabularies) + 1)
        return math.log(n_both / n_term / prior) / -math.log(prior)

    for text in vocabularies:
        max_disclosure = dict(
            sorted(
                (term, compute_disclosure(entity, term))
                for entity, term in nearby_pairs[text]
                if support[entity, term] >= 3
            )
        )
        spans[text] = [
            ("identifier", *span)
            for term, *span in terms[text]
            if max_disclosure.get(term, 0) >= 0.99
        ]
        spans[text] += [
            ("hint", *span)
            for term, *span in terms[text]
            if 0.9 <= max_disclosure.get(term, 0) < 0.99
        ]
    return spans


def test_disclosing_terms_match_brute_force_with_injected_names(
    spark, only_built_in_functions
):
    rng, texts = random.Random(5), []
    common_words = prose(rng, 150).split()
    names = prose(rng, 14).title().split()
    for _ in range(400):
        words = rng.choices(common_words, k=rng.randrange(10, 70))
        person_id = rng.randrange(60)
        if person_id < len(names):
            words += [names[person_id]] * rng.randrange(1, 3) + [
                f"p{person_id}@example.org"
            ] * (rng.random() < 0.85)
        texts.append(" ".join(rng.sample(words, len(words))))
    rows = list(enumerate(texts + texts[:80] * 2))
    expected = find_reference_disclosing_spans(texts)
    assert {span[0] for spans in expected.values() for span in spans} == {
        "identifier",
        "hint",
    }
    actual = collect_spans(sanitise(table(spark, rows)), {"identifier", "hint"})
    assert actual == sort_rows((doc_id, expected[text]) for doc_id, text in rows)


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=8), max_size=3),
    st.lists(st.integers(0, 3), max_size=12),
)
def test_suffix_automaton_finds_all_common_substrings(sequences, text):
    automaton = SuffixAutomaton(sequences)
    expected = {}
    for end in range(1, len(text) + 1):
        for sequence_id, sequence in enumerate(sequences):
            for sequence_end in range(1, len(sequence) + 1):
                for length in range(1, min(end, sequence_end) + 1):
                    if (
                        text[end - length : end]
                        == sequence[sequence_end - length : sequence_end]
                    ):
                        expected.setdefault(end, {})[sequence_id, sequence_end] = length
    statistics = automaton.matching_statistics(text, 1)
    assert {
        end: automaton.occurrences(state, length, 1)
        for end, length, state in statistics
    } == expected


def test_finds_all_phrase_occurrences_on_edge_cases(spark):
    fragments = ["CC", "by", "ÇC", "-", " ", "\n", "_", "all rights", "reserved", "é"]
    rows = build_rows_with_edge_cases(
        [
            "😀 cc cc BY by",
            "ends in cc",
            "by starts",
            "cc by, " * 20_000,
            *generate_random_texts(fragments, 3),
        ]
    )
    scanned = scan_licences(
        table(spark, rows), [Template("a", "cc by"), Template("b", "by by")]
    ).collect()
    texts = dict(rows)
    labels = {("cc", "by"): "a", ("by", "by"): "b"}
    assert len(scanned) == len(rows)
    for doc_id, n_words, spans, actual_labels, score in scanned:
        words = brute_force.extract_normalized_words(texts[doc_id])
        expected = [
            (pos, labels[ngram])
            for pos, ngram in enumerate(brute_force.build_ngrams(words, 2))
            if ngram in labels
        ]
        assert [(span["first_word"], span["label"]) for span in spans] == expected
        assert (n_words, actual_labels) == (
            len(words),
            sorted({label for _, label in expected}),
        )
        assert score == pytest.approx(2 / (2 + 4) if expected else 0)
        for span in spans:
            assert (
                labels[
                    tuple(
                        brute_force.extract_normalized_words(
                            texts[doc_id][span["start"] : span["end"]]
                        )
                    )
                ]
                == span["label"]
            )


def test_edited_notice_matches_are_chained_into_one_span(spark):
    mit_words = brute_force.extract_normalized_words(
        next(notice.text for notice in NOTICES if notice.label == "mit")
    )
    edited = " ".join(
        [*mit_words[:20], "of", "Acme", "Widgets", *mit_words[22:45], *mit_words[48:]]
    )
    filler = prose(random.Random(4), 30)
    scattered = f" {filler} ".join(
        " ".join(mit_words[i : i + 10]) for i in range(0, len(mit_words), 10)
    )
    reordered = " ".join(mit_words[33:] + mit_words[:33])
    texts = [f"{filler} {edited} {filler} {' '.join(mit_words)}", scattered, reordered]
    matched_row, *unmatched_rows = (
        scan_licences(table(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [texts[0][span["start"] : span["end"]] for span in matched_row["spans"]] == [
        edited,
        " ".join(mit_words),
    ]
    assert [span["coverage"] for span in matched_row["spans"]] == pytest.approx(
        [1 - 5 / len(mit_words), 1]
    )
    assert matched_row["labels"] == ["mit"] and [
        row["labels"] for row in unmatched_rows
    ] == [[], []]


def compute_reference_max_coverage(words, template):
    """Return the largest fraction of `template` covered by a chain of common substrings, using exhaustive search."""
    matches = []
    for start, template_start in product(range(len(words)), range(len(template))):
        if not (
            start
            and template_start
            and words[start - 1] == template[template_start - 1]
        ):
            size = [
                *(
                    word == template_word
                    for word, template_word in zip(
                        words[start:], template[template_start:]
                    )
                ),
                False,
            ].index(False)
            matches += [(start + size, template_start + size, size)] * (size >= 4)

    @cache
    def max_gain_after(end, template_end):
        gains = [0]
        for next_end, next_template_end, size in matches:
            steps = next_end - end, next_template_end - template_end
            if min(steps) > 0 and max(steps) - size <= 10:
                gains.append(
                    min(*steps, size) + max_gain_after(next_end, next_template_end)
                )
        return max(gains)

    return max(
        (size + max_gain_after(*ends) for *ends, size in matches), default=0
    ) / len(template)


def test_chain_coverage_is_optimal_and_longer_matches_score_higher(spark):
    rng, texts = random.Random(6), []
    template = rng.choices("abcdef", k=60)
    for _ in range(150):
        words = list(template)
        for pos in rng.sample(range(60), rng.randrange(7)):
            words[pos : pos + rng.randrange(5)] = rng.choices(
                "abcdefg", k=rng.randrange(13)
            )
        texts.append(" ".join(words))
    templates = [Template("long", " ".join(template)), Template("short", "cc by")]
    *notice_rows, phrase_row = sorted(
        scan_licences(table(spark, enumerate([*texts, "cc by"])), templates).collect()
    )
    max_coverages = [
        compute_reference_max_coverage(text.split(), template) for text in texts
    ]
    coverages = [
        max((span["coverage"] for span in row["spans"]), default=0)
        for row in notice_rows
    ]
    assert (
        coverages
        == pytest.approx(
            [coverage if coverage >= 0.7 else 0 for coverage in max_coverages]
        )
        and len(set(coverages)) > 10
    )
    assert all(
        0 < phrase_row["score"] < row["score"] < 1
        for row in notice_rows
        if row["spans"]
    )
