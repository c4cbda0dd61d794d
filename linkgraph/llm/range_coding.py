"""Static range asymmetric numeral systems over blocks of token ids.

One table of scaled frequencies serves all blocks that are coded with it. A
block is coded in ``LANES`` interleaved states, so that numpy advances thousands
of tokens at a time, and stands on its own: its final states open it.
"""

from __future__ import annotations

import numpy as np

SCALE_BITS = 18
LANES = 4096
#: States stay at or above this and below its square.
LOW = np.uint64(1 << 32)
WORD = np.uint64(32)
SCALE = np.uint64(SCALE_BITS)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies that sum to ``2**SCALE_BITS``, at least 1 for each counted token."""
    if np.count_nonzero(counts) > 1 << SCALE_BITS:
        raise ValueError("Too many different tokens for one frequency table")
    used = counts > 0
    scaled = np.where(used, np.maximum((counts * ((1 << SCALE_BITS) / max(counts.sum(), 1))).astype(np.int64), 1), 0)
    while (over := int(scaled.sum()) - (1 << SCALE_BITS)) > 0:
        scaled = np.where(used, np.maximum(scaled - -(-scaled * over >> SCALE_BITS), 1), 0)
    if used.any():
        scaled[scaled.argmax()] -= over
    return scaled


class FrequencyTable:
    """Scaled frequencies with what coding and decoding look up in them."""

    def __init__(self, scaled: np.ndarray):
        self.scaled = scaled.astype(np.uint64)
        self.starts = np.cumsum(self.scaled) - self.scaled
        self.tokens = np.repeat(np.arange(len(scaled), dtype=np.uint32), scaled)

    def encode(self, tokens: np.ndarray) -> bytes:
        """One block: its states, then the words that decoding takes in."""
        states, words = np.full(LANES, LOW, np.uint64), []
        for start in range((len(tokens) - 1) // LANES * LANES, -1, -LANES):
            step = tokens[start : start + LANES]
            x, often = states[: len(step)], self.scaled[step]
            full = x >= often << (np.uint64(64) - SCALE)
            words.append(x[full].astype("<u4"))
            x[full] >>= WORD
            whole = x // often
            x += whole * (np.uint64(1 << SCALE_BITS) - often) + self.starts[step]
        return states.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))

    def decode(self, block: bytes, count: int) -> np.ndarray:
        """The ``count`` tokens of a block."""
        states = np.frombuffer(block, "<u8", LANES).astype(np.uint64)
        words, at = np.frombuffer(block, "<u4", offset=8 * LANES), 0
        tokens, low = np.empty(count, np.uint32), np.uint64((1 << SCALE_BITS) - 1)
        for start in range(0, count, LANES):
            x = states[: count - start]
            place = x & low
            step = self.tokens[place]
            tokens[start : start + LANES] = step
            x[:] = self.scaled[step] * (x >> SCALE) + place - self.starts[step]
            short = np.flatnonzero(x < LOW)
            x[short] = x[short] << WORD | words[at : at + len(short)]
            at += len(short)
        return tokens
