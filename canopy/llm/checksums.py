"""CRC-32C of many byte strings at once.

A checksum that starts from zero is not changed by leading zero bytes, and that of
a long string follows from those of its parts.  So all strings are cut into equal
blocks, the blocks are run side by side, and the results are joined per string.
"""

from __future__ import annotations

import numpy as np

_POLYNOMIAL = 0x82F63B78
_BLOCK = 256


def _after_zero_bytes(state: np.ndarray, count: int) -> np.ndarray:
    for _ in range(count):
        state = _BYTE[state & 0xFF] ^ (state >> 8)
    return state


def _byte_table() -> np.ndarray:
    state = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        state = np.where(state & 1, (state >> 1) ^ np.uint32(_POLYNOMIAL), state >> 1).astype(np.uint32)
    return state


_BYTE = _byte_table()
#: What two message bytes, and a whole block of zero bytes, make of a state.
_PAIR = _after_zero_bytes(np.arange(65536, dtype=np.uint32), 2)
_SKIP = [_after_zero_bytes(np.arange(256, dtype=np.uint32) << np.uint32(8 * k), _BLOCK) for k in range(4)]


def crc32c(strings: list[bytes]) -> np.ndarray:
    """The CRC-32C of each string; all must hold at least four bytes."""
    blocks = np.array([-(-len(s) // _BLOCK) for s in strings], np.int64)
    ends = np.cumsum(blocks)
    padded = np.zeros(int(blocks.sum()) * _BLOCK, np.uint8)
    for s, end in zip(strings, ends):
        at = int(end) * _BLOCK - len(s)
        padded[at : at + len(s)] = np.frombuffer(s, np.uint8)
        padded[at : at + 4] ^= 0xFF  # the same as starting from all ones
    pairs = np.ascontiguousarray(padded.view("<u2").reshape(-1, _BLOCK // 2).T)
    state = np.zeros(pairs.shape[1], np.uint32)
    for pair in pairs:
        state = _PAIR[(state ^ pair) & 0xFFFF] ^ (state >> 16)
    joined, order = np.zeros(len(strings), np.uint32), np.argsort(-blocks, kind="stable")
    for k in range(int(blocks.max(initial=0))):
        order = order[: np.searchsorted(-blocks[order], -k)]  # those with more than k blocks
        old = joined[order]
        old = _SKIP[0][old & 0xFF] ^ _SKIP[1][old >> 8 & 0xFF] ^ _SKIP[2][old >> 16 & 0xFF] ^ _SKIP[3][old >> 24]
        joined[order] = old ^ state[ends[order] - blocks[order] + k]
    return joined ^ np.uint32(0xFFFFFFFF)


def masked(checksums: np.ndarray) -> np.ndarray:
    """Rotated and shifted checksums, safe to store inside data that is checked again."""
    return (checksums >> np.uint32(15) | checksums << np.uint32(17)) + np.uint32(0xA282EAD8)
