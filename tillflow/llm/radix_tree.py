"""An adaptive radix tree over byte strings, each of which may hold several ids.

A node keeps the bytes that all keys below it share, so a tree has fewer than two
nodes a key however long the keys are. Its children are kept in one of three layouts,
which it outgrows as they become more.
"""

from __future__ import annotations

from collections.abc import Iterator


class Few:
    """Up to 16 children, found by looking through their first bytes."""

    def __init__(self) -> None:
        self.first, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = self.first.find(byte)
        return self.nodes[at] if at >= 0 else None

    def add(self, byte: int, node: Node) -> Few | Some:
        if len(self.nodes) == 16:
            grown = Some()
            for b, n in zip(self.first, self.nodes):
                grown.add(b, n)
            return grown.add(byte, node)
        self.first.append(byte)
        self.nodes.append(node)
        return self


class Some:
    """Up to 48 children, with a table of where each first byte's child is."""

    def __init__(self) -> None:
        self.place, self.nodes = bytearray(256), []

    def get(self, byte: int) -> Node | None:
        at = self.place[byte]
        return self.nodes[at - 1] if at else None

    def add(self, byte: int, node: Node) -> Some | Every:
        if len(self.nodes) == 48:
            grown = Every()
            for b, at in enumerate(self.place):
                if at:
                    grown.add(b, self.nodes[at - 1])
            return grown.add(byte, node)
        self.nodes.append(node)
        self.place[byte] = len(self.nodes)
        return self


class Every:
    """A place for each of the 256 first bytes."""

    def __init__(self) -> None:
        self.slots: list[Node | None] = [None] * 256

    @property
    def nodes(self) -> list[Node]:
        return [n for n in self.slots if n is not None]

    def get(self, byte: int) -> Node | None:
        return self.slots[byte]

    def add(self, byte: int, node: Node) -> Every:
        self.slots[byte] = node
        return self


class Node:
    """``path`` holds the bytes from the parent's end to this node's own end; ``ids``
    those of the keys that end here."""

    __slots__ = ("path", "children", "ids")

    def __init__(self, path: bytes) -> None:
        self.path, self.children, self.ids = path, Few(), []

    def split(self, at: int) -> None:
        """End this node ``at`` bytes into its path, with the rest as its only child."""
        rest = Node(self.path[at:])
        rest.children, rest.ids = self.children, self.ids
        self.path, self.ids = self.path[:at], []
        self.children = Few().add(rest.path[0], rest)


def shared_length(a: bytes, b: bytes) -> int:
    """How many bytes ``a`` and ``b`` have in common at their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: Node, key: bytes, number: int) -> None:
    """Add ``number`` under ``key``."""
    node, at = root, 0
    while True:
        if not key.startswith(node.path, at):
            node.split(shared_length(key[at : at + len(node.path)], node.path))
        at += len(node.path)
        if at == len(key):
            node.ids.append(number)
            return
        below = node.children.get(key[at])
        if below is None:
            below = Node(key[at:])
            node.children = node.children.add(key[at], below)
        node = below


def children_first(root: Node) -> Iterator[tuple[Node, int]]:
    """Every node with the offset where its path starts, after all nodes below it."""
    waiting = [(root, 0, False)]
    while waiting:
        node, start, seen = waiting.pop()
        if seen:
            yield node, start
            continue
        waiting.append((node, start, True))
        end = start + len(node.path)
        waiting += [(child, end, False) for child in node.children.nodes]
