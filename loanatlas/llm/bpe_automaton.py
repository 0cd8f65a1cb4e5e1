"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA"
(2024). It starts from a single state with an arc for every byte. Each merge of ``left`` and
``right`` then adds a gadget: arcs for the merged token point to the target of ``right``, and arcs
for ``left`` are redirected to a copy of their target that has no arc for ``right``. In the final
DFA, every string corresponds to exactly one path. Encoding finds that path, and decoding
concatenates its arc labels.

All arcs for a token share a target state, so the transition table needs one bit per state and
token. Its rows are split into pages, which copied states share copy-on-write.
"""

import pickle
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import zstandard

from loanatlas.llm.arrays import lengths_to_offsets, concat_ranges

START_STATE = 0
NO_TOKEN = -1
# Longer words are encoded individually so that they do not stall a vectorised batch.
LONG_WORD_THRESHOLD = 96

_PAGE_BITS = 10
_PAGE = 1 << _PAGE_BITS
_DEAD_END, _ROOT = 0, 1


class Merge(NamedTuple):
    """A BPE merge rule: two adjacent tokens and the token they merge into."""

    left: int
    right: int
    merged: int


@dataclass(frozen=True)
class Automaton:
    """The DFA transition tables, plus a trie for prefix matching of token labels."""

    target: np.ndarray  # token -> target state of its arcs
    column: np.ndarray  # token -> bit index in a state's row
    rows: np.ndarray  # state, page index -> page
    pages: np.ndarray  # page -> bitmap of existing arcs
    label_bytes: np.ndarray
    label_starts: np.ndarray
    label_lengths: np.ndarray
    trie: np.ndarray  # 16 * node + nibble -> child node
    longest: np.ndarray  # node -> longest token on the path from the root
    shorter: np.ndarray  # token -> longest token that is a proper prefix of it

    @classmethod
    def compile(cls, labels: Sequence[bytes], merges: Sequence[Merge]) -> "Automaton":
        """Build the automaton from each token's bytes and the merge rules in priority order."""
        byte_tokens = {
            label: token for token, label in enumerate(labels) if len(label) == 1
        }
        defined_tokens = set(byte_tokens.values())
        for left, right, merged in merges:
            if merged in defined_tokens or not {left, right} <= defined_tokens:
                raise ValueError(
                    f"token {merged} is made twice, or before one of its parts"
                )
            defined_tokens.add(merged)
        if len(byte_tokens) < 256:
            raise ValueError("the vocabulary must have a token for every byte")
        *tables, reachable = _add_gadgets(
            len(labels), list(byte_tokens.values()), merges
        )
        lengths = np.array([len(label) for label in labels])
        label_arrays = (
            np.frombuffer(b"".join(labels), np.uint8),
            lengths_to_offsets(lengths)[:-1],
            lengths,
        )
        return cls(*tables, *label_arrays, *_build_label_trie(labels, reachable))

    def __getstate__(self) -> bytes:
        """Compress the tables for task serialization; their regularity gives a 10x reduction."""
        return zstandard.compress(pickle.dumps(vars(self)), level=1)

    def __setstate__(self, state: bytes) -> None:
        vars(self).update(pickle.loads(zstandard.decompress(state)))

    def has_arc(self, state: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Return whether an arc exists for each (state, token) pair."""
        column = self.column[token]
        page = self.rows[state, column >> _PAGE_BITS]
        return (self.pages[page, (column & _PAGE - 1) >> 3] >> (column & 7)) & 1 == 1

    def spell(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate the labels of each token sequence, returning flat bytes and offsets."""
        lengths = self.label_lengths[tokens]
        data = self.label_bytes[concat_ranges(self.label_starts[tokens], lengths)]
        return data, lengths_to_offsets(lengths)[offsets]

    def paths(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the accepting path for each non-empty word, returning flat tokens and offsets.

        The search takes the arc with the longest matching label and backtracks at dead ends. Only
        one path reaches any position in a word, so no position is visited twice.
        """
        token_by_end = np.full(len(data) + 1, NO_TOKEN)
        starts, ends = offsets[:-1], offsets[1:]
        is_long = ends - starts > LONG_WORD_THRESHOLD
        self._walk_together(data, starts[~is_long], ends[~is_long], token_by_end)
        for start, end in zip(starts[is_long], ends[is_long]):
            path = self._walk_alone(data[start:end].tobytes())
            token_by_end[start + np.cumsum(self.label_lengths[path])] = path
        token_ends = np.flatnonzero(token_by_end != NO_TOKEN)
        return token_by_end[token_ends].astype(np.int32), np.searchsorted(
            token_ends, offsets, side="right"
        )

    def _walk_alone(self, word: bytes) -> list[int]:
        path, pos = [], 0
        while pos < len(word):
            node, lookahead = _ROOT, pos
            while lookahead < len(word) and (
                child := self._child(node, word[lookahead])
            ):
                node, lookahead = child, lookahead + 1
            token = self.longest[node]
            while not self.has_arc(
                self.target[path[-1]] if path else START_STATE, token
            ):
                while (token := self.shorter[token]) == NO_TOKEN:
                    token = path.pop()
                    pos -= self.label_lengths[token]
            path.append(token)
            pos += self.label_lengths[token]
        return path

    def _walk_together(
        self,
        data: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
        token_by_end: np.ndarray,
    ) -> None:
        """Vectorised :meth:`_walk_alone`; stores tokens by end offset in ``token_by_end``."""
        pos = start.copy()
        token = self._longest_labels(data, pos, end)
        while len(pos):
            state = np.where(pos == start, START_STATE, self.target[token_by_end[pos]])
            arc_exists = self.has_arc(state, token)

            rejected = np.flatnonzero(~arc_exists)
            while len(rejected):
                token[rejected] = self.shorter[token[rejected]]
                rejected = rejected[token[rejected] == NO_TOKEN]
                token[rejected] = token_by_end[pos[rejected]]
                token_by_end[pos[rejected]] = NO_TOKEN
                pos[rejected] -= self.label_lengths[token[rejected]]

            advanced = np.flatnonzero(arc_exists)
            accepted_tokens = token[advanced]
            pos[advanced] = next_pos = (
                pos[advanced] + self.label_lengths[accepted_tokens]
            )
            token_by_end[next_pos] = accepted_tokens
            advanced = advanced[next_pos < end[advanced]]
            token[advanced] = self._longest_labels(data, pos[advanced], end[advanced])

            active = np.flatnonzero(pos < end)
            start = start[active]
            end = end[active]
            pos = pos[active]
            token = token[active]

    def _child(self, node: np.ndarray, byte: np.ndarray) -> np.ndarray:
        return self.trie[16 * self.trie[16 * node + (byte >> 4)] + (byte & 15)]

    def _longest_labels(
        self, data: np.ndarray, pos: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        deepest = np.full(len(pos), _ROOT)
        indices = np.arange(len(pos))
        node = deepest.copy()
        while len(indices):
            child = self._child(node, data[pos])
            has_child = child != _DEAD_END
            deepest[indices] = np.where(has_child, child, node)
            active = np.flatnonzero(has_child & (pos + 1 < end))
            indices = indices[active]
            node = child[active]
            pos = pos[active] + 1
            end = end[active]
        return self.longest[deepest]


def _assign_columns(
    vocab_size: int, byte_tokens: list[int], merges: Sequence[Merge]
) -> tuple[list[int], list[int]]:
    """Return each token's column and the exclusive end of its subtree's column range.

    A token's descendants are the tokens formed by extending it to the right. They directly follow
    it, latest merge first. Removing a token from a state also removes its later descendants, and
    this ordering keeps them in one contiguous bit range.
    """
    subtree_size = [1] * vocab_size
    for left, _, merged in reversed(merges):
        subtree_size[left] += subtree_size[merged]
    column = [0] * vocab_size
    free_end = [0] * vocab_size
    next_column = 0
    for token in byte_tokens:
        column[token], next_column = next_column, next_column + subtree_size[token]
        free_end[token] = next_column
    for left, _, merged in merges:
        free_end[merged] = free_end[left]
        column[merged] = free_end[left] = free_end[left] - subtree_size[merged]
    return column, [start + count for start, count in zip(column, subtree_size)]


def _add_gadgets(
    vocab_size: int, byte_tokens: list[int], merges: Sequence[Merge]
) -> tuple:
    """Apply all merges and return targets, columns, rows, pages and the tokens BPE can produce."""
    column, subtree_end = _assign_columns(vocab_size, byte_tokens, merges)
    pages = [0, (1 << _PAGE) - 1]
    rows = np.ones((len(merges) + 1, vocab_size // _PAGE + 1), np.int32)
    target = [START_STATE] * vocab_size
    reachable = set(byte_tokens)

    def remove_arcs(row: np.ndarray, start: int, end: int) -> None:
        for page_idx in range(start // _PAGE, -(-end // _PAGE)):
            low = max(start - page_idx * _PAGE, 0)
            high = min(end - page_idx * _PAGE, _PAGE)
            remaining = pages[row[page_idx]] & ~((1 << high) - (1 << low))
            row[page_idx] = len(pages) if remaining else 0
            if remaining:
                pages.append(remaining)

    # Reserve an extra column, with no arc in any state, for tokens that no merge can produce.
    remove_arcs(rows[START_STATE], vocab_size, vocab_size + 1)
    for new_state, (left, right, merged) in enumerate(merges, start=START_STATE + 1):
        page_idx, bit = divmod(column[right], _PAGE)
        if (
            left in reachable
            and right in reachable
            and pages[rows[target[left], page_idx]] >> bit & 1
        ):
            reachable.add(merged)
            rows[new_state] = rows[target[left]]
            remove_arcs(rows[new_state], column[right], subtree_end[right])
            target[merged], target[left] = target[right], new_state
        subtree_end[left] = column[merged]

    bits = b"".join(page.to_bytes(_PAGE // 8, "little") for page in pages)
    page_table = np.frombuffer(bits, np.uint8).reshape(len(pages), -1)
    column = [
        index if token in reachable else vocab_size
        for token, index in enumerate(column)
    ]
    return np.array(target), np.array(column), rows, page_table, reachable


def _build_label_trie(
    labels: Sequence[bytes], reachable: set[int]
) -> tuple[np.ndarray, ...]:
    children: dict[int, int] = {}
    longest = [NO_TOKEN, NO_TOKEN]
    shorter = np.full(len(labels), NO_TOKEN)
    for token in sorted(reachable, key=labels.__getitem__):
        node = _ROOT
        for nibble in (nibble for byte in labels[token] for nibble in divmod(byte, 16)):
            if (slot := 16 * node + nibble) not in children:
                children[slot] = len(longest)
                longest.append(longest[node])
            node = children[slot]
        shorter[token], longest[node] = longest[node], token
    trie = np.full(16 * len(longest), _DEAD_END, np.int32)
    trie[list(children)] = list(children.values())
    return trie, np.array(longest), shorter
