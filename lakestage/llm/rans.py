"""Static range asymmetric numeral coder for token ids, many interleaved lanes at a time.

Token ``i`` of a block belongs to lane ``i % LANES``; all lanes advance together
as numpy vectors and share one stream of 32-bit words.  Blocks are independent
of each other.  Each keeps checkpoints (lane states and stream position), from
which decoding can start in its middle, and a checksum.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LANES = 2048
STEPS_PER_CHECKPOINT = 128
SCALE_BITS = 16
LOWEST = np.uint64(1 << 31)


class Frequencies:
    """Frequencies of the ids that occur, scaled to a sum of 65,536."""

    def __init__(self, ids: np.ndarray, scaled: np.ndarray):
        self.ids, self.scaled = ids.astype(np.int32), scaled.astype(np.int64)
        size = int(self.ids.max()) + 1 if len(ids) else 1
        starts = np.cumsum(self.scaled) - self.scaled
        self.of_id = np.zeros(size, np.uint64)
        self.start = np.zeros(size, np.uint64)
        self.of_id[self.ids], self.start[self.ids] = self.scaled, starts
        self.at = np.repeat(self.ids, self.scaled)

    @classmethod
    def count(cls, tokens: np.ndarray) -> Frequencies:
        counts = np.bincount(tokens)
        ids = np.flatnonzero(counts)
        total = 1 << SCALE_BITS
        if len(ids) > total:
            raise ValueError(f"more than {total} different ids")
        if not len(ids):
            return cls(ids, ids)
        scaled = np.maximum(1, counts[ids] * total // len(tokens))
        excess = int(scaled.sum()) - total
        order = np.argsort(-scaled, kind="stable")
        if excess > 0:  # taken from the most frequent, which all keep 1
            room = np.cumsum(scaled[order] - 1)
            scaled[order] -= np.diff(np.minimum(room, excess), prepend=0)
        else:
            scaled[order[0]] -= excess
        return cls(ids, scaled)

    def to_bytes(self) -> bytes:
        return self.ids.astype("<i4").tobytes() + (self.scaled - 1).astype("<u2").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Frequencies:
        n = len(data) // 6
        return cls(np.frombuffer(data, "<i4", n), np.frombuffer(data, "<u2", n, 4 * n).astype(np.int64) + 1)


@dataclass
class Block:
    """One coded block: its length and checksum, checkpoints and word stream."""

    n_tokens: int
    crc32: int
    positions: bytes
    states: bytes
    words: bytes


def encode(tokens: np.ndarray, table: Frequencies) -> Block:
    state = np.full(LANES, LOWEST)
    out, marks = [], []
    steps = -(-len(tokens) // LANES)
    for step in range(steps - 1, -1, -1):
        own = tokens[step * LANES:(step + 1) * LANES]
        f = table.of_id[own]
        x = state[:len(own)]
        full = x >= f << np.uint64(63 - SCALE_BITS)
        out.append(x[full].astype(np.uint32))
        x = np.where(full, x >> np.uint64(32), x)
        turns = x // f
        state[:len(own)] = (turns << np.uint64(SCALE_BITS)) + (x - turns * f) + table.start[own]
        if step % STEPS_PER_CHECKPOINT == 0:
            marks.append((len(out), state.copy()))
    sizes = np.cumsum([0, *(len(w) for w in reversed(out))])
    return Block(
        len(tokens), zlib.crc32(tokens.astype("<u4")),
        np.array([sizes[len(out) - k] for k, _ in reversed(marks)], "<u4").tobytes(),
        b"".join(s.astype("<u8").tobytes() for _, s in reversed(marks)),
        b"".join(w.astype("<u4").tobytes() for w in reversed(out)))


def decode(block: Block, table: Frequencies, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Tokens ``start .. stop - 1`` of a block, from the checkpoint before ``start`` on.

    A whole block is compared with its checksum.  Its checkpoints tell how many lanes it has.
    """
    stop = block.n_tokens if stop is None else min(stop, block.n_tokens)
    if start >= stop:
        return np.empty(0, np.int32)
    lanes = len(block.states) // (2 * len(block.positions))
    mark = start // (lanes * STEPS_PER_CHECKPOINT)
    at = int(np.frombuffer(block.positions, "<u4")[mark])
    state = np.frombuffer(block.states, "<u8", lanes, mark * lanes * 8).astype(np.uint64)
    words = np.frombuffer(block.words, "<u4")
    first = mark * STEPS_PER_CHECKPOINT * lanes
    out = np.empty(stop - first, np.int32)
    for i in range(first, stop, lanes):
        n = min(lanes, block.n_tokens - i)
        slot = state[:n] & np.uint64((1 << SCALE_BITS) - 1)
        own = table.at[slot.astype(np.int64)]
        x = table.of_id[own] * (state[:n] >> np.uint64(SCALE_BITS)) + slot - table.start[own]
        low = np.flatnonzero(x < LOWEST)
        x[low] = x[low] << np.uint64(32) | words[at:at + len(low)]
        at += len(low)
        state[:n] = x
        out[i - first:i - first + n] = own[:stop - i]
    if not start and stop == block.n_tokens and zlib.crc32(out.astype("<u4")) != block.crc32:
        raise ValueError("a token block does not match its checksum")
    return out[start - first:]
