"""Greedy longest-match parsing of texts into phrases that occur in a reference text."""

import numpy as np

# Texts are split into lanes of this many bytes, so parsing can be vectorised across thousands of lanes.
LANE_BYTES = 256

# Two parses of prose that start at different offsets almost always converge within this many bytes.
_WARMUP_BYTES = 64

# Pads the last lane of a text. This byte never occurs in UTF-8.
_PADDING_BYTE = 0xFF


def to_lanes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one lane per column, and the index of each lane's source text."""
    lane_counts = [-(-len(text) // LANE_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(count * LANE_BYTES, bytes([_PADDING_BYTE]))
        for text, count in zip(texts, lane_counts)
    )
    lanes = np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES)
    return np.ascontiguousarray(lanes.T), np.repeat(np.arange(len(texts)), lane_counts)


class PhraseParser:
    """Suffix automaton of ``reference``, stored as a table in which every missing transition starts a new phrase.

    The table's first rows, one per symbol, are copies of the state reached from the root by that symbol.
    They are entered only at the start of a phrase, so the phrase count equals the number of visits to those rows.
    """

    def __init__(self, reference: bytes):
        self.known_bytes = len(reference)
        alphabet = sorted(set(reference))
        unknown_symbol = len(alphabet)
        padding_symbol = len(alphabet) + 1
        self._symbols = np.full(256, unknown_symbol, np.uint8)
        self._symbols[[*alphabet, _PADDING_BYTE]] = [
            *range(unknown_symbol),
            padding_symbol,
        ]
        self._width = padding_symbol + 1
        self._root = padding_symbol

        transitions = _build_automaton(
            self._symbols[np.frombuffer(reference, np.uint8)].tolist()
        )
        n_states = self._root + len(transitions)
        # By default, each symbol transitions to its phrase-start row, and padding to the root, which is not counted.
        table = np.tile(
            np.arange(self._width, dtype=np.min_scalar_type(n_states)), (n_states, 1)
        )
        for state, targets in enumerate(transitions, self._root):
            for symbol, target in targets.items():
                table[state, symbol] = self._root + target
        table[:unknown_symbol] = table[table[self._root, :unknown_symbol]]
        self._table = table.ravel()
        self._dead_end = unknown_symbol

    def phrases(self, lanes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Count the longest-match phrases that start in each lane. A byte not in the reference counts as one phrase.

        Each lane must start in the previous lane's end state. That state is predicted from a warm-up window,
        and the few mispredicted lanes are reparsed, so the counts match a sequential pass over the text.
        """
        symbols = self._symbols[lanes]
        initial_states = np.full(len(text_indices), self._dead_end)
        is_continuation = np.append(np.diff(text_indices, prepend=-1) == 0, False)
        start_states = np.where(
            is_continuation[:-1],
            np.roll(self._in_step(symbols[-_WARMUP_BYTES:], initial_states)[1], 1),
            initial_states,
        )
        counts, end_states = self._in_step(symbols, start_states)
        for lane in np.flatnonzero(
            is_continuation[:-1] & (start_states != np.roll(end_states, 1))
        ):
            while is_continuation[lane] and start_states[lane] != end_states[lane - 1]:
                start_states[lane] = end_states[lane - 1]
                counts[lane], end_states[lane] = self._alone(
                    symbols[:, lane].tobytes(), int(start_states[lane])
                )
                lane += 1
        return counts

    def _in_step(
        self, symbols: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Parse all lanes in one vectorised pass and return each lane's phrase count and end state."""
        visited = np.empty(symbols.shape, self._table.dtype)
        for row, next_states in zip(symbols, visited):
            table_indices = np.multiply(states, self._width, dtype=np.intp)
            table_indices += row
            states = self._table.take(table_indices, out=next_states, mode="clip")
        return (visited < self._root).sum(axis=0, dtype=np.uint16), states

    def _alone(self, symbols: bytes, state: int) -> tuple[int, int]:
        """Parse a single lane and return its phrase count and end state."""
        table, count = memoryview(self._table), 0
        for symbol in symbols:
            state = table[state * self._width + symbol]
            count += state < self._root
        return count, state


def _build_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Build each state's transitions using the online construction of Blumer et al. (1985). State 0 is the root."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if max_lengths[target] == max_lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        max_lengths.append(max_lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol] = clone
            state = suffix_links[state]
    return transitions
