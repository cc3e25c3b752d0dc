"""A signature tree over token sets, whose nodes bound the overlap of all descendant pairs.

A set's signature is a bitmap with a bit set for each token. A node stores the OR of its sets'
signatures and the range of their sizes. Two sets share at most one token per common bit, plus the
*excess*: the number of tokens in one set that collide with a bit it has already set.

Each set is passed without the tokens unique to it, along with its original size.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

N_WORDS = 64
_FANOUT = 4
_PAIR_BATCH_SIZE = 256


class Nodes(NamedTuple):
    """One level of a tree. ``max_partner`` is an upper bound on the size of a similar set."""

    bitmap: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray
    max_excess: np.ndarray
    max_partner: np.ndarray

    @classmethod
    def of_sets(
        cls,
        sets: Sequence[np.ndarray],
        sizes: np.ndarray,
        n_unmatched: np.ndarray,
        threshold_pct: int,
    ) -> "Nodes":
        """Build the leaves. ``n_unmatched`` tokens per set are known to be in no similar set."""
        n_shared = np.array([len(tokens) for tokens in sets])
        bits = np.zeros((len(sets), 64 * N_WORDS), bool)
        bits[
            np.repeat(np.arange(len(sets)), n_shared),
            np.concatenate(sets) % bits.shape[1],
        ] = True
        bitmap = np.packbits(bits, axis=1).view(np.uint64)
        max_match_size = (100 + threshold_pct) * (
            n_shared - n_unmatched
        ) // threshold_pct - sizes
        return cls(bitmap, sizes, sizes, n_shared - bits.sum(axis=1), max_match_size)

    def merged(self, starts: np.ndarray) -> "Nodes":
        """Merge each run of consecutive nodes into one parent node."""
        combiners = (np.bitwise_or, np.minimum, np.maximum, np.maximum, np.maximum)
        return Nodes(
            *(
                combine.reduceat(field, starts)
                for combine, field in zip(combiners, self)
            )
        )

    def only(self, indices: np.ndarray) -> "Nodes":
        return Nodes(*(field[indices] for field in self))

    def may_link(self, a: np.ndarray, b: np.ndarray, threshold_pct: int) -> np.ndarray:
        """Check whether each node pair may hold two sets with a similarity of ``threshold_pct``."""
        common_bits = np.bitwise_count(self.bitmap[a] & self.bitmap[b]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            common_bits + np.minimum(self.max_excess[a], self.max_excess[b]),
            np.minimum(self.max_size[a], self.max_size[b]),
        )
        return (
            (
                (100 + threshold_pct) * max_overlap
                >= threshold_pct * (self.min_size[a] + self.min_size[b])
            )
            & (self.max_partner[a] >= self.min_size[b])
            & (self.max_partner[b] >= self.min_size[a])
        )


def may_link_sql(a: str, b: str, threshold_pct: int) -> str:
    """Return the SQL equivalent of :meth:`Nodes.may_link` for two struct columns."""
    bit_counts = f"zip_with({a}.bitmap, {b}.bitmap, (x, y) -> bit_count(x & y))"
    common_bits = f"aggregate({bit_counts}, 0, (n, m) -> n + m)"
    max_overlap = f"least({common_bits} + least({a}.max_excess, {b}.max_excess), {a}.max_size, {b}.max_size)"
    return (
        f"{a}.max_partner >= {b}.min_size AND {b}.max_partner >= {a}.min_size "
        f"AND {100 + threshold_pct} * {max_overlap} >= {threshold_pct} * ({a}.min_size + {b}.min_size)"
    )


def merged_sql(node: str) -> str:
    """Return the SQL equivalent of :meth:`Nodes.merged` as an aggregate over a struct column."""
    bitmap = ", ".join(f"bit_or({node}.bitmap[{word}])" for word in range(N_WORDS))
    bounds = ", ".join(
        f"{name[:3]}({node}.{name}) AS {name}" for name in Nodes._fields[1:]
    )
    return f"struct(array({bitmap}) AS bitmap, {bounds})"


def link_similar_sets(
    sets: Sequence[np.ndarray],
    leaves: Nodes,
    threshold_pct: int,
    labels: np.ndarray,
    origins: np.ndarray,
    pivot_index: int = 0,
) -> np.ndarray:
    """Label each connected component of similar sets with the minimum of its ``labels``.

    Runs a self-join over the tree. A node pair is pruned if it cannot contain a similar pair, if
    all its sets are already connected, or if they share an origin, meaning they have already been
    compared. The set at ``pivot_index`` is compared with all others first.
    """
    order = np.lexsort([leaves.min_size, [tokens[0] for tokens in sets], origins])
    labels = labels[order]
    origins = origins[order]
    levels = [leaves.only(order)]
    while len(levels[-1].bitmap) > 1:
        levels.append(levels[-1].merged(np.arange(0, len(levels[-1].bitmap), _FANOUT)))

    inverse_order = np.argsort(order)
    stack = [
        (len(levels) - 1, np.zeros((1, 2), int)),
        (
            0,
            np.column_stack(
                [np.full(len(sets), inverse_order[pivot_index]), inverse_order]
            ),
        ),
    ]
    while stack:
        height, pairs = stack.pop()
        for group_ids in (origins, labels):
            pairs = pairs[_have_mixed_labels(group_ids, pairs, _FANOUT**height)]
        pairs = pairs[levels[height].may_link(*pairs.T, threshold_pct)]
        if height:
            n_child_nodes = len(levels[height - 1].bitmap)
            for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
                stack.append(
                    (
                        height - 1,
                        _expand_child_pairs(
                            pairs[start:][:_PAIR_BATCH_SIZE], n_child_nodes
                        ),
                    )
                )
            continue
        for (a, b), (i, j) in zip(pairs.tolist(), order[pairs].tolist()):
            if labels[a] != labels[b]:
                overlap = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * overlap >= threshold_pct * (
                    leaves.min_size[i] + leaves.min_size[j] - overlap
                ):
                    min_label, max_label = sorted([labels[a], labels[b]])
                    labels[labels == max_label] = min_label
    return labels[inverse_order]


def _have_mixed_labels(
    labels: np.ndarray, pairs: np.ndarray, sets_per_node: int
) -> np.ndarray:
    starts = np.arange(0, len(labels), sets_per_node)
    min_labels = np.minimum.reduceat(labels, starts)
    max_labels = np.maximum.reduceat(labels, starts)
    return min_labels[pairs].min(axis=1) < max_labels[pairs].max(axis=1)


def _expand_child_pairs(pairs: np.ndarray, n_nodes: int) -> np.ndarray:
    offsets = np.indices((_FANOUT, _FANOUT)).reshape(2, -1).T
    children = (pairs[:, None] * _FANOUT + offsets).reshape(-1, 2)
    return children[(children[:, 0] <= children[:, 1]) & (children[:, 1] < n_nodes)]
