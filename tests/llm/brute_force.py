"""Brute-force reference implementations of the operators."""

import os
import re
import string
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, combinations, product

import numpy as np
import sentencepiece
import tokenizers
import xxhash

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_normalized_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )


def build_ngrams(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def generic_secrets(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", match)
        for match in re.finditer(assignment_pattern, text or "", re.I | re.A)
        if len(match[2]) >= 8
    ]
    matches += [
        ("access", match)
        for match in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(match[0]) >= 16
    ]
    matches += [
        ("hex", match)
        for match in re.finditer("[0-9a-f]+", text or "")
        if len(match[0]) >= 32
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def entities(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(digits):
        return (
            sum(
                sum(divmod(digit * (1 + pos % 2), 10))
                for pos, digit in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    detectors = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in detectors
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]


def remove_duplicate_ngrams(texts: dict, ngram_size):
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = split_on_whitespace(texts[doc_id]), set()
        for start, ngram in enumerate(build_ngrams(words, ngram_size)):
            if ngram in seen:
                removed_positions.update(range(start, start + ngram_size))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
    return deduplicated


@cache
def shingles(line, length=8):
    encoded = line.encode("utf-16-be")
    return {
        encoded[start : start + 2 * length]
        for start in range(0, max(len(encoded) - 2 * length, 0) + 1, 2)
    }


def jaccard_similarity(left, right):
    n_shared = len(shingles(left) & shingles(right))
    return n_shared / (len(shingles(left)) + len(shingles(right)) - n_shared)


@cache
def minhash_bands(line):
    """Return eight LSH bands of four values, each the minimum hash in its bin or in the next non-empty bin."""
    hashes = [xxhash.xxh64_intdigest(shingle, 42) >> 40 for shingle in shingles(line)]
    signature = [
        min((h - bin_index * 2**19) % 2**24 for h in hashes) % 2**19
        for bin_index in range(32)
    ]
    return {(band, *signature[band::8]) for band in range(8)}


def remove_duplicate_lines(texts: dict, is_duplicate):
    lines = {
        line
        for text in texts.values()
        for line in (text or "").split("\n")
        if split_on_whitespace(line)
    }
    roots = components(
        lines, (pair for pair in combinations(lines, 2) if is_duplicate(*pair))
    )
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        retained_lines = []
        for line in (text or "").split("\n"):
            if line not in roots or roots[line] not in seen:
                retained_lines.append(line)
            seen.add(roots.get(line))
        deduplicated[doc_id] = None if text is None else "\n".join(retained_lines)
    return deduplicated


def simhash(text, shingle_size=4):
    words = split_on_whitespace((text or "").translate(ASCII_LOWERCASE_MAP))
    shingles = build_ngrams(words, min(shingle_size, len(words))) if words else []
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_similar_vector_pairs(rows, threshold=0.98):
    """Return the id pairs of (id, vector, label) rows with equal labels and cosine similarity >= `threshold`."""
    valid_vectors = {
        vec_id: (np.array(vector, float), label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and np.isfinite(np.array(vector, float)).all()
        and any(vector)
    }
    return [
        (left_id, right_id)
        for (left_id, (left_vec, left_label)), (
            right_id,
            (right_vec, right_label),
        ) in combinations(valid_vectors.items(), 2)
        if (left_label, len(left_vec)) == (right_label, len(right_vec))
        and left_vec
        @ right_vec
        / np.sqrt((left_vec @ left_vec) * (right_vec @ right_vec))
        >= threshold
    ]


def build_benchmark_ngram_index(items, ngram_size=13):
    """Build an inverted index from each n-gram to the ids of the items containing it, grouped by n-gram length."""
    ngram_index = {}
    for item_id, text in items:
        if words := extract_normalized_words(text):
            for ngram in build_ngrams(words, min(ngram_size, len(words))):
                ngram_index.setdefault(len(ngram), {}).setdefault(ngram, set()).add(
                    item_id
                )
    return ngram_index


def measure_contamination(text, ngram_index):
    """Return the word count, matched word count, matched item ids, and whether the text is contaminated."""
    words = extract_normalized_words(text)
    hit_positions = set()
    item_ids = set()
    for length, items_by_ngram in ngram_index.items():
        for start, ngram in enumerate(build_ngrams(words, length)):
            if ngram in items_by_ngram:
                hit_positions.update(range(start, start + length))
                item_ids |= items_by_ngram[ngram]
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def extract_latin_words(text):
    return [
        word.translate(ASCII_LOWERCASE_MAP)
        for word in re.findall("[A-Za-z\u00c0-\u00ff]+", text or "")
    ]


def generate_single_edits(word, alphabet):
    splits = [(word[:pos], word[pos:]) for pos in range(len(word) + 1)]
    return {
        head + char + tail[n_deleted:]
        for head, tail in splits
        for char in ["", *alphabet]
        for n_deleted in (0, 1)
    } - {word}


def group_spelling_variants(words, min_length=5, min_count=3):
    """Return rows of (word, preferred form, root, count, number of single-edit neighbors, preferred form's count)."""
    counts = {
        word: n
        for word, n in Counter(words).items()
        if word and len(word) >= min_length and n >= min_count
    }
    alphabet = set("".join(counts))
    preferred_forms = {}
    n_neighbors = {}
    rows = []
    for word, n in counts.items():
        neighbors = sorted(
            generate_single_edits(word, alphabet) & counts.keys(),
            key=lambda other: (-counts[other], other),
        )
        preferred_forms[word], n_neighbors[word] = (
            neighbors[0] if neighbors and counts[neighbors[0]] >= 2 * n else None
        ), len(neighbors)
    for word, form in preferred_forms.items():
        root = word
        while preferred_forms[root]:
            root = preferred_forms[root]
        rows.append(
            (word, form, root, counts[word], n_neighbors[word], counts.get(form))
        )
    return rows


@cache
def _load_tokenizers():
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    tokenizer_a = tokenizers.Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    tokenizer_a.encode_special_tokens = True
    printable_bytes = [
        code
        for code in range(256)
        if chr(code) in tokenizers.pre_tokenizers.ByteLevel.alphabet()
    ]
    symbols = sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet())
    symbol_to_byte = dict(
        zip(symbols, printable_bytes + sorted(set(range(256)) - set(printable_bytes)))
    )
    return (
        tokenizer_a,
        symbol_to_byte,
        sentencepiece.SentencePieceProcessor(
            model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
        ),
    )


def token_groups(text):
    """Split the full text at token boundaries shared by tokenizers A and B, and return each group's A and B ids."""
    tokenizer_a, symbol_to_byte, tokenizer_b = _load_tokenizers()

    def piece_to_bytes(piece):
        is_byte = re.fullmatch("<0x[0-9A-F]{2}>", piece)
        return (
            bytes([int(piece[1:5], 16)])
            if is_byte
            else piece.replace("\u2581", " ").encode()
        )

    a_encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text or "")
    token_bytes = [
        bytes(map(symbol_to_byte.get, token)) for token in a_encoding.tokens
    ], list(map(piece_to_bytes, tokenizer_b.id_to_piece(b_ids)))
    if not text or any(
        b"".join(tokens) != f" {text}".encode() for tokens in token_bytes
    ):
        return []
    end_offsets = [list(accumulate(map(len, tokens))) for tokens in token_bytes]
    shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
    groups = [([], []) for _ in shared_boundaries]
    for side, ids in enumerate((a_encoding.ids, b_ids)):
        group_index = 0
        for token_id, end in zip(ids, end_offsets[side]):
            groups[group_index][side].append(token_id)
            group_index += end in shared_boundaries
    return groups


def compute_token_alignments(texts):
    """Return per text: counts of A tokens, B tokens, groups, links and best links, the count sum, and serialized groups."""
    groups_per_text = list(map(token_groups, texts))
    links_per_text = []
    max_counts = defaultdict(int)
    rows = []
    for groups in groups_per_text:
        links_per_text.append(
            Counter(pair for group in groups for pair in product(*group))
        )
    counts = Counter(pair for links in links_per_text for pair in links)
    for (a_id, _), n in counts.items():
        max_counts[a_id] = max(max_counts[a_id], n)
    for groups, links in zip(groups_per_text, links_per_text):
        n_tokens = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        n_best = sum(
            n for pair, n in links.items() if counts[pair] == max_counts[pair[0]]
        )
        count_sum = sum(n * counts[pair] for pair, n in links.items())
        serialized_groups = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        rows.append(
            (
                *n_tokens,
                len(groups),
                links.total(),
                n_best,
                count_sum,
                serialized_groups,
            )
        )
    return rows
