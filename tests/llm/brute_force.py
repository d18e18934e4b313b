"""Brute-force reference implementations of the corpus operators, used as test oracles."""

import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, groupby

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
BEGIN, END = "< begin >", "< end >"


def words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def connected_components(ids, edges):
    """Map each id to the smallest id in its connected component."""
    groups = {i: {i} for i in ids}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return {i: min(group) for i, group in groups.items()}


def jaccard_groups(texts, threshold_percent=80, shingle_size=5):
    """Map each id in `texts` to its shingle count and near-duplicate component id."""
    shingles = {}
    for i, text in texts.items():
        tokens = words(text)
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingles[i] = {tuple(tokens[start : start + shingle_size]) for start in starts}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= threshold_percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return {
        i: (len(shingles[i]), component)
        for i, component in connected_components(shingles, edges).items()
    }


def repeats(texts, length):
    """Return each text's duplicate substring spans and the bytes left after removing them."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    results = []
    for text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results.append(
            (spans, bytes(byte for byte, removed in zip(text, mask) if not removed))
        )
    return results


class KatzBackoff:
    """Reference implementation of an n-gram language model with Katz backoff."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self._events(text):
                for start in range(order):
                    self.followers[context[start:]][word] += 1
        self.frequencies = {
            length: Counter(
                n for context in contexts for n in self.followers[context].values()
            )
            for length, contexts in groupby(sorted(self.followers, key=len), len)
        }
        self._seen, self._weight = cache(self._seen), cache(self._weight)

    def score(self, text):
        return sum(math.log10(self.probability(*ngram)) for ngram in self._events(text))

    def probability(self, context, word):
        if word in self._seen(context):
            return self._seen(context)[word]
        return self._weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def _events(self, text):
        tokens = (BEGIN,) * (self.order - 1) + (*words(text), END)
        return [
            (tokens[i : i + self.order - 1], w)
            for i, w in enumerate(tokens[self.order - 1 :])
        ]

    def _seen(self, context):
        counts = self.followers.get(context, Counter())
        total = counts.total() + all(count > 5 for count in counts.values())
        return {
            word: self._discounted(n, len(context)) / total
            for word, n in counts.items()
        }

    def _weight(self, context):
        seen_probs = self._seen(context)
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in seen_probs)
            if context
            else 0
        )
        return (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def _discounted(self, count, length):
        if count > 5:
            return count
        n = self.frequencies[length]
        if n[1] and n[1] != 6 * n[6]:
            correction = 6 * n[6] / n[1]
            discount = (
                (count + 1) * n[count + 1] / (count * n[count]) - correction
            ) / (1 - correction)
            if 0 < discount < 1:
                return count * discount
        return count - 0.5


def periodic_runs(items, min_length=24, min_repeats=3):
    """Return `(start, length, period)` for each run, checking every period at every position."""
    periods = {}
    for period in range(1, len(items) // min_repeats + 1):
        match_mask = bytes(a == b for a, b in zip(items, items[period:]))
        for match in re.finditer(b"\1+", match_mask):
            if (length := len(match[0]) + period) >= max(
                min_length, min_repeats * period
            ):
                periods.setdefault((match.start(), length), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def remove_repeats(items, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [item for i, item in enumerate(items) if i not in dropped]


def mix_targets(sizes, weights, total, max_epochs=3):
    """Allocate `total` by weight, capping sources at `max_epochs` and redistributing the excess."""
    targets, uncapped = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if weights.get(source)
    }
    while uncapped:
        rate = total / sum(weights[source] for source in uncapped)
        targets |= {
            s: min(rate * weights[s], float(max_epochs * sizes[s])) for s in uncapped
        }
        if not (
            capped := {s for s in uncapped if rate * weights[s] > max_epochs * sizes[s]}
        ):
            break
        uncapped, total = uncapped - capped, total - sum(
            targets[source] for source in capped
        )
    return targets


def sha256(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return sha256(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def merkle_tree(leaves, arity):
    """Return the root hash and each leaf's proof: the left and right siblings at every level."""
    nodes, proofs, leaves_per_node = list(leaves), [[] for _ in leaves], 1
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index // leaves_per_node
            start = node_index - node_index % arity
            proof.append(
                (nodes[start:node_index], nodes[node_index + 1 : start + arity])
            )
        nodes = [sha256(*nodes[i : i + arity]) for i in range(0, len(nodes), arity)]
        leaves_per_node *= arity
    return nodes[0], proofs


def manifest(rows, arity=3):
    """Return `(row, leaf, subroot, root, proof)` per row. Rows must start with id and source."""
    by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf(row))):
        by_source[row[1]].append(row)
    sources = sorted(by_source, key=lambda source: (source is not None, source))
    trees = [
        merkle_tree([leaf(row) for row in by_source[source]], arity)
        for source in sources
    ]
    root, source_proofs = merkle_tree([subroot for subroot, _ in trees], arity)
    return [
        (row, leaf(row), subroot, root, row_proof + source_proof)
        for source, (subroot, row_proofs), source_proof in zip(
            sources, trees, source_proofs
        )
        for row, row_proof in zip(by_source[source], row_proofs)
    ]
