"""Brute-force reference implementations used to verify the corpus operators."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import xxhash

WHITE_SPACE = " \t\n\x0b\x0c\r"


def words(text):
    return re.findall(f"[^{WHITE_SPACE}]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def remove_duplicate_runs(texts, min_lines=3, min_words=50):
    """Remove repeated runs of lines by exhaustive search, keeping the first occurrence.

    Only runs with at least `min_lines` non-blank lines or `min_words` words are removed.
    """
    seen, results = set(), {}
    for doc_id in sorted(texts):
        lines = (texts[doc_id] or "").split("\n")
        non_blank = [
            (n, line.strip(WHITE_SPACE)) for n, line in enumerate(lines) if words(line)
        ]
        word_counts, dup_indices = [len(words(line)) for _, line in non_blank], set()
        for start in range(len(non_blank)):
            for stop in range(
                start + 1, min(start + 2 * min_lines, len(non_blank)) + 1
            ):
                run = tuple(line for _, line in non_blank[start:stop])
                if run in seen and (
                    len(run) >= min_lines or sum(word_counts[start:stop]) >= min_words
                ):
                    dup_indices.update(range(start, stop))
                seen.add(run)
        removed_indices = {non_blank[n][0] for n in dup_indices}.union(
            *(
                range(non_blank[n][0], non_blank[n + 1][0])
                for n in dup_indices
                if n + 1 in dup_indices
            )
        )
        results[doc_id] = "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )
    return results


def shingles(text, shingle_size=5):
    tokens = words(lower(text))
    return {
        tuple(tokens[n : n + shingle_size])
        for n in range(max(len(tokens) - shingle_size, 0) + 1)
        if tokens
    }


def find_similar_pairs(texts, threshold=Fraction(4, 5), shingle_size=5):
    """Return the Jaccard similarity of each document pair at or above `threshold`."""
    shingle_sets = {
        doc_id: doc_shingles
        for doc_id, text in texts.items()
        if (doc_shingles := shingles(text, shingle_size))
    }
    similarities = {}
    for (left_id, a), (right_id, b) in combinations(sorted(shingle_sets.items()), 2):
        if min(len(a), len(b)) >= threshold * max(len(a), len(b)) and (
            n_shared := len(a & b)
        ):
            similarities[left_id, right_id] = Fraction(
                n_shared, len(a) + len(b) - n_shared
            )
    return {pair: value for pair, value in similarities.items() if value >= threshold}


def simhash(text, shingle_size=4):
    tokens = words(lower(text))
    ngrams = [
        tokens[n : n + shingle_size]
        for n in range(max(len(tokens) - shingle_size, 0) + 1)
        if tokens
    ]
    hashes = [
        xxhash.xxh64(" ".join(ngram).encode(), seed=42).intdigest() for ngram in ngrams
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_hamming_pairs(fingerprints, max_distance=4):
    pairs = combinations(fingerprints.items(), 2)
    return [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in pairs
        if (a ^ b).bit_count() <= max_distance
    ]


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def compute_base_counts(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for `text`."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[n : n + 3]) for n in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    dup_indices = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(dup_indices),
    )
