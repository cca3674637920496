"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995), fitted from counts.

Each byte is decomposed into eight binary decisions, identified by their bit prefixes. Each decision
has its own context tree over the 0 to ``depth`` preceding bytes. A node's weighted probability is
the mean of its Krichevsky-Trofimov (KT) estimate and the product of its children's weighted
probabilities. Both depend only on counts, not on data order, so the tree can be fitted in parallel.

An n-gram packs a byte and its context into one integer, with the most recent byte in the lowest
position. The subtrees under each two-byte context are independent and are weighted in separate
tasks. The top levels above them have at most 257 contexts. Both are bounded by the alphabet size,
regardless of corpus size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from footfall.llm.arrays import lengths_to_offsets, flatten_bytes, concat_ranges
from footfall.llm.tasks import map_groups
from footfall.llm.terms import Terms

# This byte never occurs in UTF-8. It pads the context at the start of a text and marks the end.
BOUNDARY_BYTE = 0xFF
SUBTREE_DEPTH = 2
MAX_DEPTH = 4


def byte_grams(texts: pa.Array, depth: int) -> Terms:
    """Return an n-gram per byte and end marker, with ``depth`` context bytes. Lowercases ASCII."""
    data, offsets = flatten_bytes(texts)
    pad_positions = np.repeat(offsets[:-1], depth)
    padded = np.insert(
        np.frombuffer(data.lower(), np.uint8),
        np.append(pad_positions, offsets[-1]),
        BOUNDARY_BYTE,
    )
    padded = np.concatenate([np.zeros(7 - depth, np.uint8), padded])
    sliding_windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=(1,))
    lengths = np.diff(offsets) + 1
    valid_mask = np.ones(len(sliding_windows), bool)
    ends = offsets[1:-1] + depth * np.arange(len(texts) - 1) + 1
    valid_mask[concat_ranges(ends, np.full(len(ends), depth - 1))] = False
    ngrams = sliding_windows.astype(np.int64)[valid_mask] & (256 ** (depth + 1) - 1)
    return Terms.of(pa.array(ngrams), lengths_to_offsets(lengths))


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma with Stirling's series, shifting the argument for about 1e-12 accuracy."""
    shifted = values + 16
    series = (1 / 12 - (1 / 360 - 1 / (1260 * shifted**2)) / shifted**2) / shifted
    rising_factorial = np.prod(values[..., None] + np.arange(16), axis=-1)
    return (
        (shifted - 0.5) * np.log(shifted)
        - shifted
        + math.log(2 * math.pi) / 2
        + series
        - np.log(rising_factorial)
    )


@dataclass(frozen=True)
class _Nodes:
    """Context tree nodes at one depth. ``counts`` has one row for zeros and one for ones."""

    counts: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    @classmethod
    def weigh(cls, counts: np.ndarray, log_children: np.ndarray | None) -> "_Nodes":
        lgamma_zeros, lgamma_ones, lgamma_total = _log_gamma(
            np.stack([*(counts + 0.5), counts.sum(axis=0) + 1.0])
        )
        log_kt = lgamma_zeros + lgamma_ones - lgamma_total - math.log(math.pi)
        if log_children is None:
            return cls(counts, log_kt, np.ones_like(log_kt))
        log_sum = np.logaddexp(log_kt, log_children)
        return cls(counts, log_sum - math.log(2), np.exp(log_kt - log_sum))

    def predict(
        self, node_ids: np.ndarray, bits: np.ndarray, child_probs: np.ndarray
    ) -> np.ndarray:
        """Mix each node's KT estimate of a bit with its child's prediction, by posterior weight."""
        kt_probs = (self.counts[bits, node_ids] + 0.5) / (
            self.counts[0, node_ids] + self.counts[1, node_ids] + 1
        )
        return (
            self.own_share[node_ids] * kt_probs
            + (1 - self.own_share[node_ids]) * child_probs
        )


def _get_binary_decision(
    ngrams: np.ndarray, bit_index: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the decision ID (1 to 255) and bit at ``bit_index`` of each n-gram's last byte."""
    with_sentinel_bit = ngrams & 0xFF | 0x100
    return (
        with_sentinel_bit >> (8 - bit_index),
        with_sentinel_bit >> (7 - bit_index) & 1,
    )


def _compute_subtree_weights(subtree: pa.RecordBatch, depth: int, bit_index: int):
    """Return the subtree's root keys, root nodes and per-n-gram probabilities for one bit index."""
    ngrams = subtree["term"].to_numpy()
    train_counts = subtree["marked"].to_numpy()
    decisions, bits = _get_binary_decision(ngrams, bit_index)
    keys, node_ids = np.unique(ngrams & ~0xFF | decisions, return_inverse=True)
    counts = np.stack(
        [np.bincount(node_ids, train_counts * (bits == bit)) for bit in (0, 1)]
    )
    nodes = _Nodes.weigh(counts, None)
    probs = nodes.predict(node_ids, bits, np.zeros(len(ngrams)))
    for level in range(depth - 1, SUBTREE_DEPTH - 1, -1):
        keys, parent_ids = np.unique(
            keys & (256 ** (level + 1) - 1), return_inverse=True
        )
        counts = np.stack([np.bincount(parent_ids, row) for row in nodes.counts])
        nodes, node_ids = (
            _Nodes.weigh(counts, np.bincount(parent_ids, nodes.log_weighted)),
            parent_ids[node_ids],
        )
        probs = nodes.predict(node_ids, bits, probs)
    return keys, nodes, probs


def _compute_top_level_weights(
    subtrees: DataFrame, depth: int
) -> tuple[_Nodes, _Nodes]:
    """Return the depth-1 nodes (by last byte and decision) and the root nodes (by decision)."""

    def summarize_subtree(subtree):
        roots_per_bit = [
            _compute_subtree_weights(subtree, depth, bit_index)[:2]
            for bit_index in range(8)
        ]
        zeros, ones = np.hstack([nodes.counts for _, nodes in roots_per_bit])
        parent_ids = np.concatenate([keys for keys, _ in roots_per_bit]) & 0xFFFF
        return (
            parent_ids,
            zeros,
            ones,
            np.concatenate([nodes.log_weighted for _, nodes in roots_per_bit]),
        )

    schema = "parent int, zeros double, ones double, log_weighted double"
    subtree_roots = map_groups(subtrees, ["subtree"], summarize_subtree, schema)
    sums = (
        subtree_roots.groupBy("parent").sum("zeros", "ones", "log_weighted").toArrow()
    )
    totals = np.zeros((3, 256 * 256))
    totals[:, sums["parent"].to_numpy()] = [
        column.to_numpy() for column in sums.columns[1:]
    ]
    depth1_nodes = _Nodes.weigh(totals[:2], totals[2])
    counts = depth1_nodes.counts.reshape(2, 256, 256).sum(axis=1)
    return depth1_nodes, _Nodes.weigh(
        counts, depth1_nodes.log_weighted.reshape(256, 256).sum(axis=0)
    )


def score_ngrams(ngrams: DataFrame, depth: int) -> DataFrame:
    """Compute each n-gram's ``score``, the log10 probability of its last byte given its context.

    ``ngrams`` has the columns ``term``, ``occurrences`` and ``marked`` (the count in the training
    data, which may be zero). For any context, the probabilities of all 256 bytes sum to one.
    """
    subtrees = ngrams.withColumn("subtree", shiftright("term", 8) % 256**SUBTREE_DEPTH)
    top_levels_broadcast = ngrams.sparkSession.sparkContext.broadcast(
        _compute_top_level_weights(subtrees, depth)
    )

    def score_subtree(subtree):
        depth1_nodes, root_nodes = top_levels_broadcast.value
        terms = subtree["term"].to_numpy()
        scores = np.zeros(len(subtree))
        for bit_index in range(8):
            decisions, bits = _get_binary_decision(terms, bit_index)
            probs = _compute_subtree_weights(subtree, depth, bit_index)[2]
            probs = depth1_nodes.predict(terms & 0xFF00 | decisions, bits, probs)
            scores += np.log10(root_nodes.predict(decisions, bits, probs))
        return terms, subtree["occurrences"], scores

    return map_groups(
        subtrees,
        ["subtree"],
        score_subtree,
        "term bigint, occurrences bigint, score double",
    )
