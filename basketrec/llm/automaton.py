"""Vectorized fuzzy word matching using Levenshtein automata intersected with a lexicon trie."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from basketrec.llm.characters import Words

_DEAD, _START, _UNKNOWN = 0, 1, -1
_NO_PENDING_SWAP = -1

# The transition table is cleared and lazily rebuilt once it exceeds this many entries.
_MAX_TABLE_SIZE = 4_000_000


class Term(NamedTuple):
    """A lexicon entry: a word matched within ``max_edits`` edits, or a stem matched as a prefix."""

    spelling: str
    max_edits: int = 0
    is_stem: bool = False


class Matches(NamedTuple):
    """Indices of the matching words, with the closest term's index and edit distance for each."""

    words: np.ndarray
    terms: np.ndarray
    edits: np.ndarray


class LexiconAutomaton:
    """A lazy DFA whose states are the sets of (trie node, edit count, pending swap symbol) reachable from a prefix.

    An edit is an insertion, deletion, substitution or adjacent transposition. A trie branch is pruned once the edit
    count exceeds the limit of every term below it. States and transitions are built on first use and cached; after
    that, one array lookup per character advances all words.
    """

    def __init__(self, terms: Sequence[Term]):
        self._terms = list(terms)
        alphabet = sorted({ord(letter) for term in terms for letter in term.spelling})
        # Symbol 0 represents every character outside the lexicon's alphabet.
        self._symbols = np.zeros(max(alphabet, default=0) + 2, np.int32)
        self._symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        self._n_symbols = len(alphabet) + 1

        # Each stem gets an extra tail node with a self-loop that consumes any suffix.
        self._children = [{}]
        self._allowance = [0]
        self._ending = [[]]
        self._tails = {}
        for term_id, term in enumerate(terms):
            path = [0]
            for letter in term.spelling:
                path.append(self._child(path[-1], int(self._symbols[ord(letter)])))
            for node in path:
                self._allowance[node] = max(self._allowance[node], term.max_edits)
            self._ending[path[-1]].append(term_id)
            if term.is_stem and path[-1] not in self._tails:
                tail = self._new_node()
                self._tails |= {path[-1]: tail, tail: tail}
                self._ending[tail].append(term_id)
        self._forget()

    def match(self, words: Words) -> Matches:
        """Match each word to its closest term, breaking ties by lexicon order."""
        if len(self._states) * self._n_symbols > _MAX_TABLE_SIZE:
            self._forget()
        final_states = np.zeros(len(words.starts), np.int32)
        active = np.arange(len(final_states))
        pos = words.starts
        states = np.full(len(final_states), _START)
        while len(active):
            states = self._advance(
                states, self._symbols.take(words.codes[pos], mode="clip")
            )
            pos = pos + 1
            at_end = pos == words.ends[active]
            final_states[active[at_end]] = states[at_end]
            remaining = np.flatnonzero(~at_end & (states != _DEAD))
            active = active[remaining]
            pos = pos[remaining]
            states = states[remaining]
        matched = np.flatnonzero(self._accepted[final_states, 0] != _UNKNOWN)
        edits, terms = self._accepted[final_states[matched]].T
        return Matches(matched, terms, edits)

    def _child(self, node: int, symbol: int) -> int:
        if symbol not in self._children[node]:
            self._children[node][symbol] = self._new_node()
        return self._children[node][symbol]

    def _new_node(self) -> int:
        self._children.append({})
        self._allowance.append(0)
        self._ending.append([])
        return len(self._children) - 1

    def _forget(self) -> None:
        self._states, self._numbers = [], {}
        self._table = np.full((256, self._n_symbols), _UNKNOWN, np.int32)
        self._accepted = np.full((256, 2), _UNKNOWN, np.int32)
        self._number(frozenset())
        self._number(self._closed([(0, 0, _NO_PENDING_SWAP)]))

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        flat_indices = states * self._n_symbols + symbols
        for flat_index in np.unique(
            flat_indices[self._table.take(flat_indices) == _UNKNOWN]
        ).tolist():
            state, symbol = divmod(flat_index, self._n_symbols)
            next_state = self._number(
                self._closed(self._moves(self._states[state], symbol))
            )
            self._table[state, symbol] = next_state
        return self._table.take(flat_indices)

    def _moves(self, state: frozenset, symbol: int) -> list[tuple]:
        successors = []
        for node, edits, pending_swap in state:
            if pending_swap != _NO_PENDING_SWAP:
                successors += [(node, edits, _NO_PENDING_SWAP)] * (
                    pending_swap == symbol
                )
                continue
            if node in self._tails:
                successors.append((self._tails[node], edits, _NO_PENDING_SWAP))
            successors.append((node, edits + 1, _NO_PENDING_SWAP))
            for edge_symbol, child in self._children[node].items():
                successors.append(
                    (child, edits + (edge_symbol != symbol), _NO_PENDING_SWAP)
                )
                if edge_symbol != symbol and symbol in self._children[child]:
                    successors.append(
                        (self._children[child][symbol], edits + 1, edge_symbol)
                    )
        return successors

    def _closed(self, stack: list[tuple]) -> frozenset:
        """Return the epsilon closure of ``stack`` under deletions from the term, pruned to the edit limits."""
        min_edits = {}
        while stack:
            node, edits, pending_swap = stack.pop()
            if edits < min_edits.get((node, pending_swap), self._allowance[node] + 1):
                min_edits[node, pending_swap] = edits
                if pending_swap == _NO_PENDING_SWAP:
                    stack += [
                        (child, edits + 1, pending_swap)
                        for child in self._children[node].values()
                    ]
        return frozenset(
            (node, edits, pending_swap)
            for (node, pending_swap), edits in min_edits.items()
        )

    def _number(self, state: frozenset) -> int:
        if state not in self._numbers:
            state_id = self._numbers[state] = len(self._states)
            self._states.append(state)
            if state_id == len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _UNKNOWN)]
                )
                self._accepted = np.vstack(
                    [self._accepted, np.full_like(self._accepted, _UNKNOWN)]
                )
            resolved = [
                (node, edits)
                for node, edits, pending_swap in state
                if pending_swap == _NO_PENDING_SWAP
            ]
            candidates = [
                (edits, term_id)
                for node, edits in resolved
                for term_id in self._ending[node]
            ]
            matches = [
                (edits, term_id)
                for edits, term_id in candidates
                if edits <= self._terms[term_id].max_edits
            ]
            self._accepted[state_id] = min(matches, default=_UNKNOWN)
        return self._numbers[state]
