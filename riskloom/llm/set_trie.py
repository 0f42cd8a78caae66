"""A trie for Jaccard similarity search over sets whose tokens follow a global order.

Sets with a common prefix share a path, so that prefix's overlap with the probe is computed once. A subtree is
pruned as soon as the current overlap plus the maximum remaining overlap cannot reach the similarity threshold.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, repeat
from os.path import commonprefix
from typing import NamedTuple


class OrderedSet(NamedTuple):
    """A set of ``size`` elements that stores only the elements it shares with other sets.

    ``tokens`` is sorted ascending, and each token represents one or more elements. ``rests[i]`` is the number of
    elements in ``tokens[i:]``, so its last entry is 0. Sets with the same ``group`` are already known to be connected.
    """

    group: int
    size: int
    tokens: list[int]
    rests: list[int]


class _TrieNode:
    """A node with the tokens on its incoming edge, the sets that end at it, and pruning bounds for its subtree."""

    __slots__ = ("edge", "ending", "children", "groups", "smallest", "reserve")


class SetTrie:
    """Finds the indexed sets whose Jaccard similarity with a probe is at least ``percent``.

    This is equivalent to ``(100 + percent) * overlap >= percent * (size + other size)``.
    """

    def __init__(self, sets: Sequence[OrderedSet], percent: int):
        self._percent = percent
        self._roots = []
        self.nodes_visited = 0
        stack = (
            [(self._roots, sorted(sets, key=lambda member: member.tokens), 0)]
            if sets
            else []
        )
        while stack:
            siblings, members, start = stack.pop()
            node = _TrieNode()
            node.edge = commonprefix(
                [members[0].tokens[start:], members[-1].tokens[start:]]
            )
            depth = start + len(node.edge)
            node.ending = [member for member in members if len(member.tokens) == depth]
            node.children = []
            node.groups = {member.group for member in members}
            node.smallest = min(member.size for member in members)
            node.reserve = max(
                (100 + percent) * member.rests[depth] - percent * member.size
                for member in members
            )
            siblings.append(node)
            for _, branch in groupby(
                members[len(node.ending) :], key=lambda member: member.tokens[depth]
            ):
                stack.append((node.children, list(branch), depth))

    def similar(
        self, probe: OrderedSet, find_root: Callable[[int], int]
    ) -> Iterator[OrderedSet]:
        """Yield sets similar to ``probe``, skipping those that ``find_root`` places in its component when visited."""
        percent = self._percent
        scale = 100 + self._percent
        weights = {
            token: current - following
            for token, current, following in zip(
                probe.tokens, probe.rests, probe.rests[1:]
            )
        }
        stack = [(node, 0, probe.rests[0]) for node in self._roots]
        while stack:
            node, overlap, remaining = stack.pop()
            threshold = percent * (probe.size + node.smallest)
            if (
                node.edge
                and scale
                * (overlap + probe.rests[bisect_right(probe.tokens, node.edge[0] - 1)])
                < threshold
            ):
                continue
            node.groups = set(map(find_root, node.groups))
            if node.groups == {find_root(probe.group)}:
                continue
            self.nodes_visited += 1
            if node.edge:
                overlap += sum(map(weights.get, node.edge, repeat(0)))
                remaining = probe.rests[bisect_right(probe.tokens, node.edge[-1])]
            if (
                scale * (overlap + remaining) < threshold
                or scale * overlap + node.reserve < percent * probe.size
            ):
                continue
            for member in node.ending:
                is_disconnected = find_root(member.group) != find_root(probe.group)
                if is_disconnected and scale * overlap >= percent * (
                    probe.size + member.size
                ):
                    yield member
            stack.extend((child, overlap, remaining) for child in node.children)


def merge_similar_groups(
    indexed_sets: Sequence[OrderedSet], probes: Sequence[OrderedSet], percent: int
) -> dict[int, int]:
    """Merge similar groups with union-find and map each non-root group to the smallest group id in its component."""
    parent = {}

    def find_root(group: int) -> int:
        while group in parent:
            parent[group] = parent.get(parent[group], parent[group])
            group = parent[group]
        return group

    trie = SetTrie(indexed_sets, percent)
    for probe in probes:
        for member in trie.similar(probe, find_root):
            min_root, max_root = sorted(
                (find_root(member.group), find_root(probe.group))
            )
            parent[max_root] = min_root
    return {group: find_root(group) for group in parent}
