"""An adaptive radix tree (Leis, Kemper and Neumann 2013) over byte strings.

A node represents the first ``depth`` bytes of its ``key``, so non-branching paths are compressed
and need no extra nodes. Children are stored in the smallest of four layouts that fits them. All
operations are iterative rather than recursive, since keys may be long.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np


class _SortedChildren:
    """Node4 and Node16 layouts: up to 4 or 16 children, sorted by key byte."""

    __slots__ = ("capacity", "labels", "nodes")

    def __init__(self, capacity: int = 4):
        self.capacity = capacity
        self.labels = bytearray()
        self.nodes = []

    def __len__(self) -> int:
        return len(self.nodes)

    def get(self, byte: int) -> Node | None:
        index = self.labels.find(byte)
        return None if index < 0 else self.nodes[index]

    def put(self, byte: int, node: Node) -> None:
        index = bisect_left(self.labels, byte)
        self.labels.insert(index, byte)
        self.nodes.insert(index, node)

    def items(self) -> Iterable[tuple[int, Node]]:
        return zip(self.labels, self.nodes)

    def larger(self) -> _SortedChildren | _IndexedChildren:
        return _SortedChildren(16) if self.capacity == 4 else _IndexedChildren()


class _IndexedChildren:
    """Node48 layout: up to 48 children, with a lookup table from key byte to child index."""

    __slots__ = ("nodes", "places")
    capacity = 48

    def __init__(self):
        self.places, self.nodes = bytearray(256), [None]

    def __len__(self) -> int:
        return len(self.nodes) - 1

    def get(self, byte: int) -> Node | None:
        return self.nodes[self.places[byte]]

    def put(self, byte: int, node: Node) -> None:
        self.places[byte] = len(self.nodes)
        self.nodes.append(node)

    def items(self) -> Iterable[tuple[int, Node]]:
        return (
            (byte, self.nodes[index]) for byte, index in enumerate(self.places) if index
        )

    def larger(self) -> _DirectChildren:
        return _DirectChildren()


class _DirectChildren:
    """Node256 layout: one child slot for each byte value."""

    __slots__ = ("filled", "nodes")
    capacity = 256

    def __init__(self):
        self.filled, self.nodes = 0, [None] * 256

    def __len__(self) -> int:
        return self.filled

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> None:
        self.filled += 1
        self.nodes[byte] = node

    def items(self) -> Iterable[tuple[int, Node]]:
        return ((byte, node) for byte, node in enumerate(self.nodes) if node)


class Node:
    """A node where keys branch or end, holding the ``values`` of the key that ends here."""

    __slots__ = ("children", "depth", "key", "values")

    def __init__(self, key: bytes, depth: int, values: list, children=None):
        self.key = key
        self.depth = depth
        self.values = values
        self.children = children

    def adopt(self, child: Node) -> None:
        """Add a child under an unused key byte, growing to a larger layout when full."""
        layout = self.children or _SortedChildren()
        if len(layout) == layout.capacity:
            layout = layout.larger()
            for byte, node in self.children.items():
                layout.put(byte, node)
        layout.put(child.key[self.depth], child)
        self.children = layout

    def split(self, depth: int) -> None:
        """Split the compressed path at ``depth``, moving values and children to a new child."""
        child = Node(self.key, self.depth, self.values, self.children)
        self.depth, self.values, self.children = depth, [], None
        self.adopt(child)


class RadixTree:
    """Maps byte strings to lists of values. A key may be a prefix of another key."""

    def __init__(self):
        self.root = Node(b"", 0, [])

    def insert(self, key: bytes, value: object) -> None:
        """Append ``value`` to the list stored under ``key``."""
        node = self.root
        while node.depth < len(key):
            child = node.children and node.children.get(key[node.depth])
            if not child:
                node.adopt(child := Node(key, len(key), []))
            elif not key.startswith(
                path := child.key[node.depth : child.depth], node.depth
            ):
                child.split(
                    node.depth
                    + common_prefix_length(path, key[node.depth : child.depth])
                )
            node = child
        node.values.append(value)

    def walk(self) -> Iterator[tuple[Node, int]]:
        """Yield the nodes in key order, each with its parent's index in that order.

        The root comes first and is its own parent.
        """
        stack, index = [(self.root, 0)], 0
        while stack:
            yield (entry := stack.pop())
            if children := entry[0].children:
                stack += reversed([(child, index) for _, child in children.items()])
            index += 1


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix."""
    length = min(len(left), len(right))
    mismatches = np.frombuffer(left, np.uint8, length) != np.frombuffer(
        right, np.uint8, length
    )
    return int(mismatches.argmax()) if mismatches.any() else length
