"""An adaptive radix tree over byte keys, for keys that may be prefixes of one another.

Inner nodes have one of four layouts, after how many children they have: up to 4 or 16
children in two parallel lists, up to 48 behind an index of 256 bytes, and 256 in a plain
table. A chain of nodes with one child is one node with a longer path.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator


class Few:
    """Up to 4 or 16 children: sorted bytes beside their nodes."""

    __slots__ = ("size", "bytes", "nodes")

    def __init__(self, size: int):
        self.size, self.bytes, self.nodes = size, bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = bisect_left(self.bytes, byte)
        return self.nodes[at] if at < len(self.bytes) and self.bytes[at] == byte else None

    def put(self, byte: int, node: Node) -> bool:
        """Store a child; false if there is no room."""
        at = bisect_left(self.bytes, byte)
        if at < len(self.bytes) and self.bytes[at] == byte:
            self.nodes[at] = node
        elif len(self.nodes) == self.size:
            return False
        else:
            self.bytes.insert(at, byte)
            self.nodes.insert(at, node)
        return True

    def items(self) -> Iterator[tuple[int, Node]]:
        return zip(self.bytes, self.nodes)


class Indexed:
    """Up to 48 children behind an index with one byte for each key byte."""

    __slots__ = ("index", "nodes")
    size = 48

    def __init__(self) -> None:
        self.index, self.nodes = bytearray(b"\xff" * 256), []

    def get(self, byte: int) -> Node | None:
        at = self.index[byte]
        return None if at == 255 else self.nodes[at]

    def put(self, byte: int, node: Node) -> bool:
        at = self.index[byte]
        if at != 255:
            self.nodes[at] = node
        elif len(self.nodes) == self.size:
            return False
        else:
            self.index[byte] = len(self.nodes)
            self.nodes.append(node)
        return True

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, self.nodes[at]) for byte, at in enumerate(self.index) if at != 255)


class Full:
    """A table with a place for each byte."""

    __slots__ = ("nodes",)

    def __init__(self) -> None:
        self.nodes: list[Node | None] = [None] * 256

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> bool:
        self.nodes[byte] = node
        return True

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, node) for byte, node in enumerate(self.nodes) if node is not None)


class Node:
    """``path`` is what the key holds between the parent's child byte and this node's end."""

    __slots__ = ("path", "children", "values")

    def __init__(self, path: bytes):
        self.path, self.children, self.values = path, None, []

    def child(self, byte: int) -> Node | None:
        return None if self.children is None else self.children.get(byte)

    def attach(self, byte: int, node: Node) -> None:
        if self.children is None:
            self.children = Few(4)
        if self.children.put(byte, node):
            return
        larger = {4: lambda: Few(16), 16: Indexed, 48: Full}[self.children.size]()
        for known, other in self.children.items():
            larger.put(known, other)
        larger.put(byte, node)
        self.children = larger

    def items(self) -> Iterator[tuple[int, Node]]:
        return iter(()) if self.children is None else self.children.items()


def shared_length(a: bytes, b: bytes) -> int:
    """How many bytes two strings have in common from their start."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


class RadixTree:
    """Keys and the values put under each of them."""

    def __init__(self) -> None:
        self.root = Node(b"")

    def put(self, key: bytes, value: object) -> None:
        node, at = self.root, 0
        while at < len(key):
            byte = key[at]
            child = node.child(byte)
            if child is None:
                child = Node(key[at + 1 :])
                node.attach(byte, child)
                node = child
                break
            rest = key[at + 1 : at + 1 + len(child.path)]
            same = shared_length(child.path, rest)
            if same < len(child.path):
                upper = Node(child.path[:same])
                upper.attach(child.path[same], child)
                child.path = child.path[same + 1 :]
                node.attach(byte, upper)
                child = upper
            node, at = child, at + 1 + same
        node.values.append(value)
