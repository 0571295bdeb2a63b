"""Static range asymmetric numeral system over integer symbols, as array operations.

A block is coded by many interleaved lanes that share one stream of 32-bit words: lane k codes the symbols at
positions k, k + lanes, k + 2 * lanes and so on.  A block's lane states are all that its decoding starts from.
"""

from __future__ import annotations

import numpy as np

LOWEST = np.uint64(1 << 31)  # states lie between 2^31 and 2^63
WORD = np.uint64(32)
COUNTED_BY_VALUE = 1 << 22  # symbols below this have a place in plain tables by value


class FrequencyTable:
    """Frequencies of the distinct symbols, scaled to a power of two in which each has at least one part."""

    def __init__(self, symbols: np.ndarray, parts: np.ndarray):
        self.symbols, self.parts = symbols, parts.astype(np.uint64)
        self.bits = np.uint64(int(parts.sum()).bit_length() - 1)
        self.before = np.cumsum(self.parts) - self.parts
        self.places = None
        if symbols[-1] < COUNTED_BY_VALUE:
            self.places = np.zeros(int(symbols[-1]) + 1, np.int32)
            self.places[symbols] = np.arange(len(symbols))

    @classmethod
    def of(cls, ids: np.ndarray) -> FrequencyTable:
        if ids.max() < COUNTED_BY_VALUE:
            counts = np.bincount(ids)
            symbols = np.flatnonzero(counts)
            counts = counts[symbols]
        else:
            symbols, counts = np.unique(ids, return_counts=True)
        total = 1 << max(18, len(symbols).bit_length() + 2)
        parts = 1 + counts * (total - len(symbols)) // len(ids)
        parts[np.argmax(parts)] += total - parts.sum()
        return cls(symbols.astype("<u4"), parts.astype("<u4"))


def encode_block(ids: np.ndarray, table: FrequencyTable, lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """The lane states that decoding starts from, and the words."""
    index = table.places[ids] if table.places is not None else np.searchsorted(table.symbols, ids)
    parts, before = table.parts[index], table.before[index]
    full = parts << (np.uint64(63) - table.bits)
    states, words = np.full(lanes, LOWEST), []
    for at in reversed(range(0, len(ids), lanes)):
        here = slice(at, min(at + lanes, len(ids)))
        state = states[:here.stop - at]
        over = state >= full[here]
        words.append(state[over].astype("<u4"))
        state = np.where(over, state >> WORD, state)
        whole = state // parts[here]
        states[:here.stop - at] = (whole << table.bits) + (state - whole * parts[here]) + before[here]
    return states, np.concatenate(words[::-1]) if words else np.empty(0, "<u4")


def decode_block(states: np.ndarray, words: np.ndarray, n: int, table: FrequencyTable) -> np.ndarray:
    """The ``n`` ids of a block."""
    lanes, states, words = len(states), states.copy(), words.astype(np.uint64)
    owner = np.repeat(np.arange(len(table.parts)), table.parts.astype(np.int64))
    index, read, low = np.empty(n, np.int64), 0, np.uint64((1 << int(table.bits)) - 1)
    for at in range(0, n, lanes):
        here = slice(at, min(at + lanes, n))
        state = states[:here.stop - at]
        part = state & low
        index[here] = own = owner[part]
        state = table.parts[own] * (state >> table.bits) + part - table.before[own]
        under = np.flatnonzero(state < LOWEST)
        state[under] = (state[under] << WORD) | words[read:read + len(under)]
        read += len(under)
        states[:here.stop - at] = state
    return table.symbols[index]
