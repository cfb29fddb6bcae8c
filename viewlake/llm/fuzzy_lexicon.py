"""Fuzzy lexicon lookup by edit distance.

The lexicon is stored as a trie and intersected with a Levenshtein automaton. Each state is the set
of trie nodes reachable from the input so far, with the minimum edit distance to each. The result
is compiled to a DFA once, so a lookup takes one transition per character and is vectorized across
words.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from viewlake.llm.texts import code_points

NO_ENTRY = -1

_DEAD, _START = 0, 1
_CODE_POINT_BITS = 21


class _Trie:
    """A trie rooted at node 0. A node's `budget` is the largest edit limit in its subtree."""

    def __init__(self, entries: Sequence[tuple[str, int]]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.budget = [max((max_edits for _, max_edits in entries), default=0)]
        self.entry_at: dict[int, int] = {}
        for entry_id, (word, max_edits) in enumerate(entries):
            node = 0
            for character in word:
                node = self.children[node].setdefault(character, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.budget.append(0)
                self.budget[node] = max(self.budget[node], max_edits)
            self.entry_at.setdefault(node, entry_id)

    def step(self, state: frozenset, character: str | None) -> frozenset:
        """Return the state after consuming a character as an insertion, match or substitution."""
        frontier = []
        for node, edits in state:
            frontier.append((node, edits + 1))
            edges = self.children[node].items()
            frontier += [
                (child, edits + (label != character)) for label, child in edges
            ]
        return self.close(frontier)

    def close(self, frontier: list[tuple[int, int]]) -> frozenset:
        """Compute the epsilon closure over deletions, pruning nodes that exceed their budget."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self.budget[node] + 1):
                min_edits[node] = edits
                if edits < self.budget[node]:
                    frontier += [
                        (child, edits + 1) for child in self.children[node].values()
                    ]
        return frozenset(min_edits.items())


class FuzzyLexicon:
    """A fuzzy matcher built from (word, maximum edit distance) entries."""

    def __init__(self, entries: Sequence[tuple[str, int]]) -> None:
        trie = _Trie(entries)
        states = [frozenset(), trie.close([(0, 0)])]
        state_ids = {state: state_id for state_id, state in enumerate(states)}

        def get_or_add_state(state: frozenset) -> int:
            if state_ids.setdefault(state, len(states)) == len(states):
                states.append(state)
            return state_ids[state]

        transitions, default_targets, matches = [], [], []
        for state_id, state in enumerate(states):
            for label in sorted(
                {label for node, _ in state for label in trie.children[node]}
            ):
                key = state_id << _CODE_POINT_BITS | ord(label)
                transitions.append((key, get_or_add_state(trie.step(state, label))))
            default_targets.append(get_or_add_state(trie.step(state, None)))
            terminals = [
                (edits, trie.entry_at[node])
                for node, edits in state
                if node in trie.entry_at
            ]
            accepted = [
                (edits, entry)
                for edits, entry in terminals
                if edits <= entries[entry][1]
            ]
            matches.append(min(accepted, default=(0, NO_ENTRY)))

        transitions.append((len(states) << _CODE_POINT_BITS, _DEAD))
        self._keys, self._targets = np.array(transitions).T.copy()
        self._otherwise = np.array(default_targets)
        self._edits, self._entries = np.array(matches).T

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest entry index (or `NO_ENTRY`) and its edit distance.

        Ties are broken by entry order.
        """
        characters, offsets = code_points(words)
        state = np.full(len(words), _START)
        active, pos = np.flatnonzero(np.diff(offsets)), 0
        while len(active):
            keys = state[active] << _CODE_POINT_BITS | characters[offsets[active] + pos]
            indices = np.searchsorted(self._keys, keys)
            found = self._keys[indices] == keys
            state[active] = np.where(
                found, self._targets[indices], self._otherwise[state[active]]
            )
            pos += 1
            active = active[
                (state[active] != _DEAD) & (offsets[active] + pos < offsets[active + 1])
            ]
        return self._entries[state], self._edits[state]
