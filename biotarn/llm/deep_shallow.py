"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004).

Multikey quicksort orders suffixes by their leading bytes, which separates nearly all unrelated
suffixes. Groups that are still tied at that shallow depth have long common prefixes, on which quicksort
would waste a pass per key. These are sorted with a blind trie, which inspects only the bytes at
branching positions and does one full comparison per suffix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

SHALLOW_DEPTH = 32

_KEY_BYTES = 16


class _TrieNode(NamedTuple):
    """An internal node of a blind trie. Each leaf is a list of indices of identical suffixes."""

    depth: int
    children: dict[bytes, _TrieNode | list[int]]


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix (LCP) of two byte strings."""
    length = min(len(left), len(right))
    left, right = left[:length], right[:length]
    if left == right:
        return length
    return (
        length - ((int.from_bytes(left) ^ int.from_bytes(right)).bit_length() + 7) // 8
    )


def _insert(root: dict, suffixes: Sequence[bytes], index: int) -> None:
    suffix = suffixes[index]
    leaf = root[b""]
    while isinstance(leaf, _TrieNode):
        leaf = leaf.children.get(suffix[leaf.depth : leaf.depth + 1]) or next(
            iter(leaf.children.values())
        )
    closest = suffixes[leaf[0]]
    if closest == suffix:
        leaf.append(index)
        return
    depth = common_prefix_length(suffix, closest)
    siblings, label = root, b""
    while isinstance(node := siblings[label], _TrieNode) and node.depth < depth:
        siblings = node.children
        label = suffix[node.depth : node.depth + 1]
    if not isinstance(node, _TrieNode) or node.depth > depth:
        node = siblings[label] = _TrieNode(depth, {closest[depth : depth + 1]: node})
    node.children[suffix[depth : depth + 1]] = [index]


def _blind_sort(suffixes: Sequence[bytes], indices: list[int]) -> Iterator[int]:
    root = {b"": indices[:1]}
    for index in indices[1:]:
        _insert(root, suffixes, index)
    stack = [root[b""]]
    while stack:
        node = stack.pop()
        if isinstance(node, _TrieNode):
            stack.extend(
                node.children[label] for label in sorted(node.children, reverse=True)
            )
        else:
            yield from node


def sort_suffixes(
    suffixes: Sequence[bytes], shallow_depth: int = SHALLOW_DEPTH
) -> tuple[list[int], list[int]]:
    """Return the suffix array, as indices into ``suffixes``, and the LCP length of each adjacent pair."""
    order: list[int] = []
    stack = [(list(range(len(suffixes))), 0)]
    while stack:
        indices, depth = stack.pop()
        if len(indices) < 2:
            order.extend(indices)
        elif depth >= shallow_depth:
            order.extend(_blind_sort(suffixes, indices))
        else:
            keys = [suffixes[index][depth : depth + _KEY_BYTES] for index in indices]
            pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
            less, equal, greater = [], [], []
            for index, key in zip(indices, keys):
                (equal if key == pivot else less if key < pivot else greater).append(
                    index
                )
            stack += (greater, depth), (equal, depth + _KEY_BYTES), (less, depth)
    return order, [
        common_prefix_length(suffixes[left], suffixes[right])
        for left, right in zip(order, order[1:])
    ]


def iter_lcp_intervals(lcp: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, end, depth)`` for each maximal suffix array range ``[start, end)`` with LCP length ``depth``."""
    stack: list[tuple[int, int]] = []
    for position, depth in enumerate([*lcp, -1]):
        start = position
        while stack and stack[-1][1] > depth:
            start, interval_depth = stack.pop()
            yield start, position + 1, interval_depth
        if not stack or stack[-1][1] < depth:
            stack.append((start, depth))
