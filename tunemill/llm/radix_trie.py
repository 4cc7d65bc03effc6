"""A compressed radix (Patricia) trie over byte strings that supports spilling whole subtrees."""

from collections.abc import Callable, Iterator

# Estimated memory per node, including its value but excluding its label.
_NODE_BYTES = 400


class _Node[V]:
    """A trie node with the label of its incoming edge. Nodes with a value are terminal."""

    __slots__ = ("children", "label", "value")

    def __init__(self, label: bytes) -> None:
        self.label = label
        self.children: dict[int, _Node[V]] = {}
        self.value: V | None = None


class RadixTrie[V]:
    """Maps byte strings to values, merging the values of duplicate keys with ``combine``."""

    def __init__(self, combine: Callable[[V, V], V]) -> None:
        self.size_bytes = 0
        self._root: _Node[V] = _Node(b"")
        self._combine = combine

    def insert(self, key: bytes, value: V) -> None:
        """Insert ``value`` at ``key``, combining it with any existing value."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = _Node(key[depth:])
                self.size_bytes += _NODE_BYTES + len(child.label)
            elif not key.startswith(child.label, depth):
                child = self._fork(
                    child, _common_prefix_length(child.label, memoryview(key)[depth:])
                )
            node.children[key[depth]] = child
            node, depth = child, depth + len(child.label)
        node.value = value if node.value is None else self._combine(node.value, value)

    def spill(self, target_bytes: int, keep_prefix: bytes) -> Iterator[tuple[bytes, V]]:
        """Evict subtrees and yield their entries until the trie fits within ``target_bytes``.

        Keys that start with ``keep_prefix`` are never evicted.
        """
        node, depth = self._root, 0
        while node is not None and depth < len(keep_prefix):
            path, retained = keep_prefix[:depth], None
            for byte, child in list(node.children.items()):
                if keep_prefix.startswith(
                    child.label[: len(keep_prefix) - depth], depth
                ):
                    retained = child
                elif self.size_bytes <= target_bytes:
                    return
                else:
                    yield from self._drain(node.children.pop(byte), path)
            node = retained
            depth = depth + (len(retained.label) if retained else 0)

    def drain(self) -> Iterator[tuple[bytes, V]]:
        """Remove and yield all key-value pairs."""
        root, self._root = self._root, _Node(b"")
        yield from self._drain(root, b"")
        self.size_bytes = 0

    def _fork(self, child: _Node[V], prefix_length: int) -> _Node[V]:
        """Split the edge to ``child`` after ``prefix_length`` bytes and return the new parent."""
        parent: _Node[V] = _Node(child.label[:prefix_length])
        child.label = child.label[prefix_length:]
        parent.children[child.label[0]] = child
        self.size_bytes += _NODE_BYTES
        return parent

    def _drain(self, subtree: _Node[V], path: bytes) -> Iterator[tuple[bytes, V]]:
        stack = [(subtree, path)]
        while stack:
            node, prefix = stack.pop()
            key = prefix + node.label
            self.size_bytes -= _NODE_BYTES + len(node.label)
            if node.value is not None:
                yield key, node.value
            stack.extend((child, key) for child in node.children.values())


def _common_prefix_length(first: bytes, second: memoryview) -> int:
    pairs = enumerate(zip(first, second, strict=False))
    return next((i for i, (a, b) in pairs if a != b), min(len(first), len(second)))
