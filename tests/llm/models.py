"""Brute-force reference implementations of the operators, and synthetic text generators for testing them."""

import random
import re
from collections import Counter
from itertools import combinations

DOCS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ka lo mi ren tus pa del vor in sha be qua on ti ux".split()


def prose(seed, n_words, syllables=SYLLABLES):
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    words[::9], words[8::9] = map(str.title, words[::9]), [
        f"{word}." for word in words[8::9]
    ]
    return " ".join(words)


def junk(seed, n_words):
    """Generate low-quality text by corrupting `prose` output in one of four ways, chosen by `seed`."""
    words = prose(seed, n_words).split()
    return " ".join(
        [f"{word}###", f"{word.upper()}!!", f"{word} |", words[1]][seed % 4]
        for word in words
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def remove_repeated_spans(docs, length):
    """Map each document ID to its removed spans and remaining bytes."""
    seen, result = set(), {}
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is None, doc[0])):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                mask[start : start + length] = b"\x01" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\x01+", mask)]
        result[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
    return result


def near_duplicate_groups(docs, shingle_size, threshold_pct=80):
    shingles = {}
    for doc_id, text in docs:
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
        } - {()}
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    return sorted(
        (doc_id, len(shingles[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in components(shingles, edges).items()
    )


def base_quality_metrics(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_source_targets(sizes, weights, budget_fraction, max_epochs):
    """Allocate the budget by weight, redistributing the excess until no source exceeds `max_epochs`."""
    targets, budget, uncapped = {}, budget_fraction * sum(sizes.values()), set(sizes)
    while uncapped:
        scale = budget / sum(weights[source] for source in uncapped)
        over_cap = {
            source
            for source in uncapped
            if scale * weights[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
        budget, uncapped = (
            budget - sum(targets[source] for source in over_cap),
            uncapped - over_cap,
        )
    return targets
