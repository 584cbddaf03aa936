"""Find the maximal periodic runs of a sequence using a suffix automaton with its suffix links in a link-cut tree.

Each state represents the substrings that share a set of end positions (Blumer et al., 1985), and its colour is the
latest of those positions. Appending a symbol assigns the new position to every state on the path from the new state
to the root. Each preferred path has a single colour, so this update is one link-cut tree access (Sleator and
Tarjan, 1983) and visits amortised O(log n) paths.

Entering a path of colour ``c`` at a state of length ``n`` means that the last ``n`` symbols are the longest suffix
whose previous occurrence ends at ``c``. If ``c`` is at most ``n`` positions back, the two occurrences are adjacent
or overlap, and so contain a square (tandem repeat). There is no occurrence between them, so their distance is the
square's smallest period.
"""

from collections.abc import Hashable, Iterable, Iterator

NONE, ROOT = 0, 1


class ColouredPaths:
    """Insert-only link-cut tree. Each preferred path is a splay tree whose root stores the path's colour."""

    def __init__(self):
        self._parent = [NONE, NONE]
        self._left = [NONE, NONE]
        self._right = [NONE, NONE]
        self._colour = [-1, -1]

    def add(self) -> int:
        """Allocate a detached node and return its id. Ids are sequential."""
        self._parent.append(NONE)
        self._left.append(NONE)
        self._right.append(NONE)
        self._colour.append(-1)
        return len(self._parent) - 1

    def add_above(self, node: int) -> int:
        """Insert a node between ``node`` and its parent, on the same path as ``node``, and return its id."""
        self._splay(node)
        new_node = self.add()
        left_child = self._left[node]
        self._left[node], self._parent[new_node] = new_node, node
        self._left[new_node], self._parent[left_child] = left_child, new_node
        return new_node

    def attach(self, leaf: int, parent: int, colour: int) -> list[tuple[int, int]]:
        """Link a new leaf to ``parent`` and make its path to the root a preferred path of the given colour.

        Returns the (entry node, previous colour) of each existing path visited.
        """
        right = self._right
        colours = self._colour
        visited_paths = []
        self._parent[leaf] = parent
        child, node = leaf, parent
        while node:
            self._splay(node)
            visited_paths.append((node, colours[node]))
            colours[right[node]] = colours[node]
            right[node] = child
            child, node = node, self._parent[node]
        self._splay(leaf)
        colours[leaf] = colour
        return visited_paths

    def _splay(self, node: int) -> None:
        parents = self._parent
        left = self._left
        right = self._right
        old_root = node
        while left[parent := parents[node]] == node or right[parent] == node:
            old_root, grandparent = parent, parents[parent]
            if left[grandparent] == parent or right[grandparent] == parent:
                old_root = grandparent
                self._rotate(
                    parent
                    if (left[grandparent] == parent) == (left[parent] == node)
                    else node
                )
            self._rotate(node)
        self._colour[node] = self._colour[old_root]

    def _rotate(self, node: int) -> None:
        parents = self._parent
        left = self._left
        right = self._right
        parent = parents[node]
        grandparent = parents[parent]
        if left[grandparent] == parent:
            left[grandparent] = node
        elif right[grandparent] == parent:
            right[grandparent] = node
        same_side, opposite_side = (
            (left, right) if left[parent] == node else (right, left)
        )
        inner_child = same_side[parent] = opposite_side[node]
        opposite_side[node] = parent
        parents[inner_child], parents[parent], parents[node] = parent, node, grandparent


def repeated_suffixes(symbols: Iterable[Hashable]) -> Iterator[list[tuple[int, int]]]:
    """After each symbol, yield the (length, previous end) of the longest suffix for each distinct previous end."""
    paths = ColouredPaths()
    lengths = [0, 0]
    suffix_links = [NONE, NONE]
    transitions = [{}, {}]
    last = ROOT
    for position, symbol in enumerate(symbols):
        state, last = last, paths.add()
        lengths.append(position + 1)
        suffix_links.append(ROOT)
        transitions.append({})
        while state and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        link = target = transitions[state][symbol] if state else ROOT
        if state and lengths[target] > lengths[state] + 1:
            link = paths.add_above(target)
            lengths.append(lengths[state] + 1)
            suffix_links.append(suffix_links[target])
            transitions.append(transitions[target].copy())
            suffix_links[target] = link
            while state and transitions[state][symbol] == target:
                transitions[state][symbol] = link
                state = suffix_links[state]
        suffix_links[last] = link
        yield [
            (lengths[state], end) for state, end in paths.attach(last, link, position)
        ]


def maximal_runs(symbols: Iterable[Hashable]) -> list[tuple[int, int, int]]:
    """Return the (start, length, period) of each maximal periodic span at least twice as long as its smallest period.

    Results are sorted by start, then period. A square is already left-maximal when detected, and each subsequent
    symbol that continues its period extends it to the right.
    """
    run_stops = {}
    for position, suffixes in enumerate(repeated_suffixes(symbols)):
        for length, previous_end in suffixes:
            if position - previous_end <= length:
                run_stops[previous_end + 1 - length, position - previous_end] = (
                    position + 1
                )
    return [
        (start, stop - start, period)
        for (start, period), stop in sorted(run_stops.items())
    ]
