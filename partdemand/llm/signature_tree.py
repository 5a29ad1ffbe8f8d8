"""Set similarity self-join within one tile, using dual traversal of a signature tree.

Each token shared by at least two sets in the tile is assigned a bit. A node stores the bitwise OR
of its descendants' bitmaps and their range of set sizes, so the bits common to two nodes give an
upper bound on the overlap of any two sets under them. For two leaves, the bound is exact.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from partdemand.llm.batches import sizes_to_offsets
from partdemand.llm.words import group_equal_values


@dataclass(eq=False)
class Node:
    bitmap: int
    min_size: int
    max_size: int
    first_member: int
    children: tuple["Node", ...] = ()
    is_one_class: bool = False


class UnionFind:
    """Union-find over labels. Each component is represented by its smallest label."""

    def __init__(self):
        self._parents = {}

    def find(self, label: int) -> int:
        parents = self._parents
        while (parent := parents.get(label, label)) != label:
            parents[label] = label = parents.get(parent, parent)
        return label

    def unite(self, *labels: int) -> None:
        smaller, larger = sorted(map(self.find, labels))
        self._parents[larger] = smaller


def build_tree(sets: Sequence[np.ndarray], labels: Sequence[int]) -> Node:
    """Build a binary tree over non-empty sorted sets, placing similar sets in adjacent leaves."""
    tokens = np.concatenate(sets)
    first_indices, counts = group_equal_values(tokens)
    bit_positions = np.cumsum((counts > 1) & (first_indices == np.arange(len(tokens))))[
        first_indices
    ]
    leaves = []
    for member, (start, end) in enumerate(
        pairwise(sizes_to_offsets(list(map(len, sets))).tolist())
    ):
        flags = np.bincount(bit_positions[start:end][counts[start:end] > 1])
        bitmap = int.from_bytes(np.packbits(flags, bitorder="little"), "little")
        leaves.append(Node(bitmap, end - start, end - start, member, is_one_class=True))

    # MinHash: two sets have the same minimum token with probability equal to their Jaccard index.
    sort_keys = {}
    for token_set, label in zip(sets, labels):
        sort_keys[label] = min(
            sort_keys.get(label, (token_set[0], len(token_set))),
            (token_set[0], len(token_set)),
        )
    order = sorted(
        range(len(sets)), key=lambda i: (sort_keys[labels[i]], labels[i], len(sets[i]))
    )
    level = [leaves[member] for member in order]
    while len(level) > 1:
        level = [*map(_merge_nodes, level[::2], level[1::2]), *level[len(level) & ~1 :]]
    return level[0]


def _merge_nodes(left: Node, right: Node) -> Node:
    size_range = min(left.min_size, right.min_size), max(left.max_size, right.max_size)
    return Node(
        left.bitmap | right.bitmap, *size_range, left.first_member, (left, right)
    )


def find_similar_members(
    root: Node, labels: Sequence[int], min_percent: int, components: UnionFind
) -> Iterator[tuple[int, int, int]]:
    """Yield member pairs that meet the similarity threshold, along with their overlap.

    Pairs already in the same component are skipped. If the caller unions each pair as it is
    yielded, a group of n near-duplicates takes about n node comparisons.
    """

    def find_component(node: Node) -> int:
        return components.find(labels[node.first_member])

    def is_single_component(*nodes: Node) -> bool:
        if len(set(map(find_component, nodes))) > 1:
            return False
        for node in nodes:
            node.is_one_class = node.is_one_class or is_single_component(*node.children)
            if not node.is_one_class:
                return False
        return True

    stack = [(root, root)]
    while stack:
        a, b = stack.pop()
        overlap = min((a.bitmap & b.bitmap).bit_count(), a.max_size, b.max_size)
        if 100 * overlap < min_percent * (
            a.min_size + b.min_size - overlap
        ) or is_single_component(a, b):
            continue
        if a is b:
            left, right = a.children
            stack += [(left, right), (right, right), (left, left)]
        elif a.children or b.children:
            stack += [(x, y) for x in a.children or [a] for y in b.children or [b]]
        else:
            yield a.first_member, b.first_member, overlap
