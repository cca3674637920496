"""Brute-force reference implementations in plain Python, used to verify the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations


def lower(text):
    return (text or "").encode().lower().decode()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text):
    tokens = words(lower(text))
    return {
        tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))
    } - {()}


def find_near_duplicates(rows, threshold_pct):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2):
        n_common = len(left_set & right_set)
        is_similar = n_common and 100 * n_common >= threshold_pct * (
            len(left_set) + len(right_set) - n_common
        )
        if (
            is_similar
            and None not in (left_id, right_id)
            and right_id not in components[left_id]
        ):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingle_set),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id, shingle_set in shingle_sets
    ]


def extract_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def _contains_subsequence(tokens, subsequence):
    remaining = iter(tokens)
    return all(word in remaining for word in subsequence)


def compute_contamination(rows, items, ngram_size=10, slop=0):
    """Yield (doc_id, word count, matched word count, matched item ids) for each document."""
    ngrams_by_first_word = defaultdict(set)
    for item_id, text in items:
        tokens = extract_normalized_words(text)
        for offset in range(max(bool(tokens), len(tokens) - ngram_size + 1)):
            ngrams_by_first_word[tokens[offset]].add(
                (item_id, tuple(tokens[offset : offset + ngram_size]))
            )
    for doc_id, text in rows:
        tokens = extract_normalized_words(text)
        matched_positions = set()
        matched_ids = set()
        for start, word in enumerate(tokens):
            for item_id, ngram in ngrams_by_first_word.get(word, ()):
                for length in range(len(ngram), len(ngram) + slop + 1):
                    span = tokens[start : start + length]
                    subspans = span[1:], span[:-1]
                    if _contains_subsequence(span, ngram) and not any(
                        _contains_subsequence(s, ngram) for s in subspans
                    ):
                        matched_positions.update(range(start, start + len(span)))
                        matched_ids.add(item_id)
        yield doc_id, len(tokens), len(matched_positions), ",".join(
            sorted(map(str, matched_ids - {None}))
        )


def compute_text_counts(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_unigram_scores(train_counts, text):
    """Return (n_tokens, n_known, train_tokens, base_score), given a Counter of training tokens."""
    tokens = [*words(lower(text)), None]
    total = train_counts.total()
    smoothed_total = total + 0.1 * (len(train_counts) + 1)
    score = math.fsum(
        math.log10((train_counts[token] + 0.1) / smoothed_total) for token in tokens
    )
    return len(tokens), sum(token in train_counts for token in tokens), total, score


def _get_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, reversed context, bit) for the text and its end marker."""
    padded = b"\xff" * depth + lower(text).encode() + b"\xff"
    for offset in range(depth, len(padded)):
        bits = f"{padded[offset]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], padded[offset - depth : offset][::-1], int(
                bits[bit_index]
            )


@cache
def _kt_estimate(zeros, ones):
    numerator = math.prod(range(1, 2 * zeros, 2)) * math.prod(range(1, 2 * ones, 2))
    return Fraction(numerator, 2 ** (zeros + ones) * math.factorial(zeros + ones))


@cache
def _weighted_probability(events):
    """Return the textbook context tree weighting (CTW) probability of (context, bit) pairs."""
    ones = sum(bit for _, bit in events)
    node_estimate = _kt_estimate(len(events) - ones, ones)
    if not events or not events[0][0]:
        return node_estimate
    children = defaultdict(list)
    for context, bit in events:
        children[context[0]].append((context[1:], bit))
    return (
        node_estimate
        + math.prod(_weighted_probability(tuple(child)) for child in children.values())
    ) / 2


def context_tree_score(training_texts, text, depth):
    """Return the text's log10 probability, scoring each bit as P(training data + bit) / P(training data)."""
    trees = defaultdict(tuple)
    for training_text in training_texts:
        for prefix, context, bit in _get_bit_contexts(training_text, depth):
            trees[prefix] += ((context, bit),)
    return sum(
        math.log10(
            _weighted_probability((*trees[prefix], (context, bit)))
            / _weighted_probability(trees[prefix])
        )
        for prefix, context, bit in _get_bit_contexts(text, depth)
    )
