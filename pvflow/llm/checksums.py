"""CRC-32C of many byte spans at once, and the masked form used in length-delimited record files.

A CRC is linear: blocks are summed side by side from a zero state, and each
block's sum is then carried over the bytes that follow it.
"""

from __future__ import annotations

from functools import cache

import numpy as np

_BLOCK = 64
_POLYNOMIAL = 0x82F63B78  # Castagnoli, bits reversed


@cache
def _two_bytes() -> np.ndarray:
    """The state reached from each 16-bit state after two zero bytes."""
    state = np.arange(65536, dtype=np.uint32)
    for _ in range(16):
        state = (state >> np.uint32(1)) ^ np.where(state & np.uint32(1), np.uint32(_POLYNOMIAL), np.uint32(0))
    return state


@cache
def _carry(power: int) -> np.ndarray:
    """Tables (low and high half of a state) that carry a state over ``2 ** power`` zero bytes."""
    low = np.arange(65536, dtype=np.uint32)
    both = np.stack([low, low << np.uint32(16)])
    if power == 0:
        for _ in range(8):
            both = (both >> np.uint32(1)) ^ np.where(both & np.uint32(1), np.uint32(_POLYNOMIAL), np.uint32(0))
        return both
    return _apply(_carry(power - 1), _carry(power - 1))


def _apply(tables: np.ndarray, state: np.ndarray) -> np.ndarray:
    return tables[0][state & np.uint32(0xFFFF)] ^ tables[1][state >> np.uint32(16)]


def _over_zeros(state: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Carry each state over ``count`` zero bytes."""
    for power in range(int(count.max(initial=0)).bit_length()):
        chosen = (count >> power) & 1 == 1
        state[chosen] = _apply(_carry(power), state[chosen])
    return state


def crc32c(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32C of each span ``data[start:start + length]``."""
    blocks = -(-lengths // _BLOCK)
    ends = np.cumsum(blocks) * _BLOCK
    padded = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)  # zeros before a span leave its sum alone
    for start, length, end in zip(starts.tolist(), lengths.tolist(), ends.tolist()):
        padded[end - length : end] = data[start : start + length]
    pairs = padded.view("<u2").reshape(-1, _BLOCK // 2).T.astype(np.uint32)
    state, table = np.zeros(pairs.shape[1], np.uint32), _two_bytes()
    for pair in pairs:
        state = table[(state ^ pair) & np.uint32(0xFFFF)] ^ (state >> np.uint32(16))
    last = np.repeat(np.cumsum(blocks), blocks)
    state = _over_zeros(state, (last - 1 - np.arange(len(state))) * _BLOCK)
    out = _over_zeros(np.full(len(lengths), 0xFFFFFFFF, np.uint32), lengths.copy())
    full = np.flatnonzero(blocks)
    if len(full):
        out[full] ^= np.bitwise_xor.reduceat(state, (np.cumsum(blocks) - blocks)[full])
    return ~out


def masked(crc: np.ndarray) -> np.ndarray:
    """Rotate and shift a checksum, so that sums of data holding sums stay strong."""
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)
