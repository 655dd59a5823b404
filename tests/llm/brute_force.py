"""Brute-force reference implementations that give the expected output of the exact operators."""

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate

import xxhash

Documents = list[tuple[int | None, str | None]]


def _lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_normalized(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower_ascii(text))


def sliding_windows(items, size: int) -> list:
    return [items[start : start + size] for start in range(len(items) - size + 1)]


def remove_duplicate_ngrams(docs: Documents, size: int) -> list[tuple]:
    """Remove n-grams that also occur under a lower id; return ``doc_id, n_words, n_removed, text``."""
    doc_ids_by_ngram = defaultdict(list)
    for doc_id, text in docs:
        if doc_id is not None:
            for ngram in sliding_windows(tuple(tokenize_on_whitespace(text)), size):
                doc_ids_by_ngram[ngram].append(doc_id)
    min_doc_id = {ngram: min(ids) for ngram, ids in doc_ids_by_ngram.items()}
    results = []
    for doc_id, text in docs:
        words, removed = tuple(tokenize_on_whitespace(text)), set()
        for start, ngram in enumerate(sliding_windows(words, size)):
            if doc_id is not None and min_doc_id[ngram] < doc_id:
                removed.update(range(start, start + size))
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results.append((doc_id, len(words), len(removed), deduped_text))
    return results


def remove_duplicate_byte_spans(docs: Documents, size: int) -> list[tuple]:
    """Remove every occurrence of a repeated byte span; return ``doc_id, n_bytes, n_spans, kept``."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(
        window for _, body in encoded_docs for window in sliding_windows(body, size)
    )
    results = []
    for doc_id, body in encoded_docs:
        removed_mask = bytearray(len(body))
        for start, window in enumerate(sliding_windows(body, size)):
            if counts[window] > 1:
                removed_mask[start : start + size] = b"\1" * size
        deduped_body = bytes(
            byte for byte, is_removed in zip(body, removed_mask) if not is_removed
        )
        results.append(
            (doc_id, len(body), len(re.findall(b"\1+", removed_mask)), deduped_body)
        )
    return results


def simhash(text: str | None) -> int:
    words = tokenize_on_whitespace(_lower_ascii(text))
    shingles = sliding_windows(words, 3) or ([words] if words else [])
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(fingerprints: list[int], radius: int) -> list[int]:
    """Return the lowest index in each fingerprint's connected component."""
    components: dict[int, int] = {}
    for root in range(len(fingerprints)):
        stack = [] if root in components else [root]
        components.setdefault(root, root)
        while stack:
            current = fingerprints[stack.pop()]
            for index, other in enumerate(fingerprints):
                if index not in components and (current ^ other).bit_count() <= radius:
                    components[index] = root
                    stack.append(index)
    return [components[index] for index in range(len(fingerprints))]


def simhash_components(docs: Documents, radius: int = 3) -> list[tuple]:
    """Return ``doc_id, fingerprint, component_id`` for each document, with unsigned fingerprints."""
    docs = sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0))
    fingerprints = [simhash(text) for _, text in docs]
    roots = find_connected_components(fingerprints, radius)
    return [
        (doc[0], fingerprint, docs[root][0])
        for doc, fingerprint, root in zip(docs, fingerprints, roots)
    ]


def compute_contamination(docs: Documents, items: Documents, size: int) -> list[tuple]:
    """Return each document's benchmark overlap as ``doc_id, n_words, n_hit, item_ids``."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tuple(tokenize_normalized(text)):
            for ngram in sliding_windows(words, size) or [words]:
                item_ids_by_ngram[ngram].add(item_id)
    results = []
    for doc_id, text in docs:
        words = tuple(tokenize_normalized(text))
        hit_positions = set()
        item_ids = set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start, ngram in enumerate(sliding_windows(words, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, item_ids - {None})),
            )
        )
    return results


def compute_mix_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Return each source's target size for cyclic weights 1, 2, 3, capped at three epochs."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sources)}
    targets, remaining = {}, sum(sizes.values())
    while True:
        shares = {
            source: remaining * weights[source] / sum(weights.values())
            for source in weights
        }
        capped_sources = [
            source for source, share in shares.items() if share > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            remaining -= targets[source]
            del weights[source]


def _spark_xxhash64(*values: bytes | None) -> int:
    """Reproduce Spark's ``xxhash64``, which seeds each value's hash with the previous hash."""
    seed = 42
    for value in values:
        seed = seed if value is None else xxhash.xxh64(value, seed).intdigest()
    return seed - (seed >> 63 << 64)


def _int_to_bytes(number: int | None, size: int) -> bytes | None:
    return None if number is None else number.to_bytes(size, "little", signed=True)


def _shuffled_epoch_indices(docs: list[tuple], source: str | None) -> list[int]:
    """Return the indices of a source's documents in shuffled order over three epochs."""
    sort_keys, duplicate_counts = [], Counter()
    for index, (doc_id, text, doc_source) in enumerate(docs):
        if doc_source == source:
            text_hash = _int_to_bytes(_spark_xxhash64((text or "").encode()), 8)
            source_bytes = None if source is None else source.encode()
            duplicate_index = duplicate_counts[doc_id, text or ""]
            row_key = (
                _int_to_bytes(doc_id, 8),
                text_hash,
                source_bytes,
                _int_to_bytes(duplicate_index, 8),
            )
            duplicate_counts[doc_id, text or ""] += 1
            sort_keys += [
                (
                    epoch,
                    _spark_xxhash64(bytes(4), _int_to_bytes(epoch, 4), *row_key),
                    index,
                )
                for epoch in range(3)
            ]
    return [index for *_, index in sorted(sort_keys)]


def _continued_fraction(numerator: int, denominator: int) -> list[int]:
    return (
        [
            numerator // denominator,
            *_continued_fraction(denominator, numerator % denominator),
        ]
        if denominator
        else []
    )


def select_mix_word_counts(docs: list[tuple], block_words: int) -> list[int]:
    """Return the word count sampled from each ``doc_id, text, source`` row by the golden-ratio schedule."""
    sizes = [len(tokenize_on_whitespace(text)) for _, text, _ in docs]
    source_sizes = Counter()
    for size, (*_, source) in zip(sizes, docs):
        source_sizes[source] += size
    targets = compute_mix_targets(source_sizes)
    sources = sorted(targets, key=lambda source: (source is not None, source))
    bounds = list(accumulate(math.floor(targets[source] + 0.5) for source in sources))
    total = bounds[-1]
    ideal_stride = round(total * (math.sqrt(5) - 1) / 2)
    strides = (
        s
        for s in range(ideal_stride - 100, ideal_stride + 101)
        if s > 0 and math.gcd(s, total) == 1
    )
    stride = min(strides, key=lambda stride: sum(_continued_fraction(total, stride)))
    points = (slot * stride % total for slot in range(math.ceil(total / block_words)))
    sampled_words = [0] * len(docs)
    for source, slot_count in Counter(
        sources[bisect_right(bounds, point)] for point in points
    ).items():
        remaining = slot_count * block_words
        for index in _shuffled_epoch_indices(docs, source):
            sampled_words[index] += (word_count := min(sizes[index], remaining))
            remaining -= word_count
    return sampled_words


def _match_url_rule(url: str | None, rules) -> tuple:
    """Return ``host, path, rule, verdict``; the last two are ``None`` if no rule matches."""
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = _lower_ascii(host)
    matching_rules = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def url_verdicts(pages: Documents, rules, links: list[tuple[str, str]]) -> list[tuple]:
    """Return ``page_id, host, path, rule, verdict``, propagating blocks across the alias pairs in ``links``."""
    aliases = defaultdict(set)
    for a, b in links:
        aliases[a].add(b)
        aliases[b].add(a)
    stack = [url for url in aliases if _match_url_rule(url, rules)[3] == "block"]
    blocked_urls = set(stack)
    while stack:
        unvisited = aliases[stack.pop()] - blocked_urls
        blocked_urls |= unvisited
        stack += unvisited
    results = []
    for page_id, url in pages:
        *parts, verdict = _match_url_rule(url, rules)
        results.append(
            (page_id, *parts, verdict or ("block" if url in blocked_urls else "allow"))
        )
    return results


def count_phrases(text: bytes, sample: bytes) -> int:
    """Count the phrases in a greedy longest-match parse of ``text`` against ``sample``."""
    phrase_count = start = 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in sample:
            stop += 1
        phrase_count, start = phrase_count + 1, stop
    return phrase_count


def languages(texts: list[str], training_rows: list[tuple[str, str]]) -> list[tuple]:
    """Return ``lang_pred, score, entropy`` for each text, given ``text, lang`` training rows."""

    def normalize(text: str) -> bytes:
        return " ".join(re.findall(r"[^\x00-\x60\x7B-\x7F]+", text.lower())).encode()

    samples = {
        name: b"\xff".join(
            normalize(text) for text, lang in set(training_rows) if lang == name
        )
        for name in sorted({lang for _, lang in training_rows})
    }
    costs = {name: math.log2(len(sample)) + 8 for name, sample in samples.items()}
    results = []
    for text in map(normalize, texts):
        bits = {
            name: count_phrases(text, samples[name]) * cost
            for name, cost in costs.items()
        }
        best_lang, mean_cost = min(bits, key=bits.get), sum(costs.values()) / len(costs)
        normalizer = sum(
            2 ** ((bits[best_lang] - lang_bits) / mean_cost)
            for lang_bits in bits.values()
        )
        results.append((best_lang, 1 / normalizer, bits[best_lang] / len(text)))
    return results


def _fit_tree(
    indices: list[int], depth: int, splits: list[tuple], examples, derivatives
) -> tuple | float:
    """Return a leaf value, or the best of ``splits`` as ``feature, threshold, left, right``."""

    def sum_derivatives(subset: list[int]) -> tuple[float, float]:
        return sum(derivatives[i][0] for i in subset), sum(
            derivatives[i][1] for i in subset
        )

    def apply_split(split: tuple) -> list[list[int]]:
        return [
            [i for i in indices if (examples[i][split[0]] > split[1]) == is_right]
            for is_right in (0, 1)
        ]

    def score_nodes(nodes: list[list[int]]) -> float:
        totals = list(map(sum_derivatives, nodes))
        return sum(g * g / (h + 1) for g, h in totals) * all(
            h >= 0.01 for _, h in totals
        )

    best_split = (
        max(splits, key=lambda split: round(score_nodes(apply_split(split)), 9))
        if depth
        else None
    )
    if best_split is None or score_nodes(apply_split(best_split)) <= score_nodes(
        [indices]
    ):
        gradient, hessian = sum_derivatives(indices)
        return -0.2 * gradient / (hessian + 1)
    return *best_split, *(
        _fit_tree(child, depth - 1, splits, examples, derivatives)
        for child in apply_split(best_split)
    )


def boosted_scores(
    examples: list[list], labels: list[float], feature_subsets: list[list]
) -> list[float]:
    """Score ``examples`` with gradient-boosted trees of depth 4, fitting one tree per feature subset."""
    margins = [math.log((sum(labels) + 1) / (len(labels) - sum(labels) + 1))] * len(
        labels
    )
    for features in feature_subsets:
        probabilities = [1 / (1 + math.exp(-margin)) for margin in margins]
        derivatives = [
            (p - label, p * (1 - p)) for p, label in zip(probabilities, labels)
        ]
        splits = [
            (feature, value)
            for feature in features
            for value in sorted({row[feature] for row in examples})
        ]
        tree = _fit_tree(list(range(len(labels))), 4, splits, examples, derivatives)
        for index, example in enumerate(examples):
            node = tree
            while isinstance(node, tuple):
                node = node[2 + (example[node[0]] > node[1])]
            margins[index] += node
    return [1 / (1 + math.exp(-margin)) for margin in margins]
