"""Tracks the files written by this run, which are the only files the library ever deletes."""

import threading
from functools import reduce

# A directory is a dict of its entries keyed by name, and a file is an empty dict.
Tree = dict[str, "Tree"]


class PathTree:
    """Stores paths as a tree, so the cost of renaming a directory does not depend on its contents."""

    def __init__(self):
        self._root: Tree = {}
        self._lock = threading.Lock()

    def record(self, path: str, subtree: Tree) -> None:
        """Add a file, or a directory with all its contents."""
        *parents, name = filter(None, path.split("/"))
        with self._lock:
            reduce(lambda node, part: node.setdefault(part, {}), parents, self._root)[
                name
            ] = subtree

    def withdraw(self, path: str) -> Tree | None:
        """Remove a path and return its subtree, or ``None`` if it was not recorded."""
        *parents, name = filter(None, path.split("/"))
        with self._lock:
            return reduce(
                lambda node, part: node.get(part, {}), parents, self._root
            ).pop(name, None)


def covers(recorded: Tree, actual: Tree) -> bool:
    """Return whether every path in ``actual`` is also in ``recorded``."""
    return all(
        name in recorded and covers(recorded[name], subtree)
        for name, subtree in actual.items()
    )
