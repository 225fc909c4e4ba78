"""Brute-force reference implementations of the operators."""

import re
from collections import Counter

import xxhash


def remove_repeats(text):
    return (text or "").encode().lower()


def without_repeats(docs, length):
    """Yield the id, removed byte ranges and remaining bytes for each (id, text) pair."""
    docs = [
        (float("inf") if n is None else n, n, (text or "").encode()) for n, text in docs
    ]
    earliest_rank = {}
    for rank, _, data in sorted(docs, key=lambda doc: doc[0]):
        for start in range(len(data) - length + 1):
            earliest_rank.setdefault(data[start : start + length], rank)
    for rank, doc_id, data in docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if earliest_rank[data[start : start + length]] < rank:
                removal_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def benchmark_words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", remove_repeats(text))


def contamination(text, items, window):
    """Return a text's word count, its contaminated word positions and the ids of the matching benchmark items."""
    words = benchmark_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = benchmark_words(item)
        width = min(window, len(item))
        ngrams = {
            tuple(item[start : start + width]) for start in range(len(item) - width + 1)
        } - {()}
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


def fingerprint(text, width=4):
    words = remove_repeats(text).split()
    shingles = (
        [
            words[start : start + width]
            for start in range(max(1, len(words) - width + 1))
        ]
        if words
        else []
    )
    hashes = Counter(
        xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles
    )
    bit_counts = [
        sum(count for value, count in hashes.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def connected_components(fingerprints, max_distance=4):
    """Map each id to the smallest id in its connected component, given unsigned fingerprints keyed by id."""
    components = {}
    for root in sorted(fingerprints):
        frontier = [] if root in components else [root]
        components.setdefault(root, root)
        while frontier:
            current = fingerprints[frontier.pop()]
            neighbors = [
                n
                for n in fingerprints
                if n not in components
                and (current ^ fingerprints[n]).bit_count() <= max_distance
            ]
            components.update(dict.fromkeys(neighbors, root))
            frontier += neighbors
    return components


def source_targets(sizes, weights, budget=1.5, epochs=2):
    """Allocate the budget by weight, repeatedly capping sources at the epoch limit and redistributing the excess."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: epochs * sizes[source]
            for source in uncapped
            if shares[source] > epochs * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def find_base_secrets(text, whole_matches=False):
    """Return (kind, start, end) per regex match. Assignment spans cover only the value unless `whole_matches` is set."""
    text, group = text or "", 0 if whole_matches else 2
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span(group))
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])
