"""A compressed radix (Patricia) trie of byte strings that supports spilling whole subtrees."""

from __future__ import annotations

from collections.abc import Iterator

# Memory overhead per string, excluding its own bytes: one terminal node and at most one branch node.
NODE_BYTES = 500


class Node:
    """A trie node with the ``label`` of its incoming edge. Terminal nodes have ``copies`` and their smallest id as ``owner``."""

    __slots__ = ("label", "children", "owner", "copies", "n_bytes", "n_strings")

    def __init__(self, label: bytes, n_bytes: int = 0, n_strings: int = 0):
        self.label = label
        # Keyed by the first byte of each child's label. None marks a spilled child.
        self.children: dict[int, Node | None] = {}
        self.owner, self.copies = None, 0
        # Subtree totals.
        self.n_bytes, self.n_strings = n_bytes, n_strings


class OwnerTrie:
    """Store each distinct string once, sharing common prefixes. Strings are compared in full, and all operations are iterative."""

    def __init__(self):
        self._root = Node(b"")

    def __len__(self) -> int:
        return self._root.n_strings

    def __iter__(self) -> Iterator[tuple[bytes, Node]]:
        return _iter_terminals(b"", self._root)

    @property
    def n_bytes(self) -> int:
        return self._root.n_bytes

    def insert(
        self, string: bytes, owner: int | None, copies: int = 1
    ) -> list[int | None] | None:
        """Insert copies of a string and return the ids that become duplicates, or ``None`` if its subtree was spilled.

        The smallest id owns the string, with null ids ordered last.
        """
        path = [self._root]
        offset = 0
        added_bytes = NODE_BYTES
        while offset < len(string):
            children = path[-1].children
            first_byte = string[offset]
            if first_byte not in children:
                children[first_byte] = Node(string[offset:])
                added_bytes += len(string) - offset
            elif children[first_byte] is None:
                return None
            elif not string.startswith(children[first_byte].label, offset):
                children[first_byte] = _split_edge(children[first_byte], string, offset)
            path.append(children[first_byte])
            offset += len(path[-1].label)

        terminal, is_new = path[-1], not path[-1].copies
        terminal.copies += copies
        if is_new:
            for node in path:
                node.n_bytes += added_bytes
                node.n_strings += 1
        if terminal.owner is None or (owner is not None and owner < terminal.owner):
            terminal.owner, owner = owner, terminal.owner
        return [] if is_new else [owner]

    def spill(self) -> Iterator[tuple[bytes, Node]]:
        """Permanently evict a large subtree and return its strings. A trie with two or more strings keeps at least one."""
        node, path = self._root, []
        while node.n_strings == len(self) or 2 * node.n_bytes > self.n_bytes:
            largest_child = max(
                filter(None, node.children.values()),
                key=lambda child: child.n_bytes,
                default=None,
            )
            if largest_child is None:
                break
            path.append(node)
            node = largest_child
        path[-1].children[node.label[0]] = None
        for ancestor in path:
            ancestor.n_bytes -= node.n_bytes
            ancestor.n_strings -= node.n_strings
        return _iter_terminals(b"".join(ancestor.label for ancestor in path), node)


def _split_edge(child: Node, string: bytes, offset: int) -> Node:
    """Split the edge to ``child`` where its label diverges from ``string[offset:]`` and return the new parent node."""
    prefix_len, step = 1, 1
    while step:
        if string.startswith(
            child.label[prefix_len : prefix_len + step], offset + prefix_len
        ):
            prefix_len, step = prefix_len + step, 2 * step
        else:
            step //= 2
    parent = Node(child.label[:prefix_len], child.n_bytes, child.n_strings)
    child.label, child.n_bytes = child.label[prefix_len:], child.n_bytes - prefix_len
    parent.children[child.label[0]] = child
    return parent


def _iter_terminals(prefix: bytes, root: Node) -> Iterator[tuple[bytes, Node]]:
    stack = [(prefix, root)]
    while stack:
        prefix, node = stack.pop()
        string = prefix + node.label
        if node.copies:
            yield string, node
        stack.extend((string, child) for child in node.children.values() if child)
