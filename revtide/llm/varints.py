"""Varint (LEB128) encoding of runs of unsigned 64-bit integers, as binary values that are cheap to shuffle.

Each byte holds seven bits of a number, least significant first, and its high bit is the continuation flag.
Run i is ``numbers[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa

from revtide.llm.batches import flatten, unflatten

# The smallest number that needs two bytes, three bytes, and so on.
_VARINT_THRESHOLDS = np.array([128**n for n in range(1, 10)], np.uint64)


def encode(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each run as one binary value."""
    remaining = numbers.astype(np.uint64)
    starts = np.append(
        0, np.cumsum(np.searchsorted(_VARINT_THRESHOLDS, remaining, "right") + 1)
    )
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(remaining):
        has_more = remaining > 127
        data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        remaining = remaining[has_more] >> 7
        positions = positions[has_more] + 1
    return unflatten(data, starts[offsets])


def decode(runs: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode`` back into numbers and offsets."""
    data, offsets = flatten(runs)
    starts = np.append(0, np.flatnonzero(data < 128) + 1)
    numbers = np.zeros(len(starts) - 1, np.uint64)
    pending = np.arange(len(starts) - 1)
    byte_index = 0
    while len(pending):
        byte_values = data[starts[pending] + byte_index]
        numbers[pending] |= (byte_values & 127).astype(np.uint64) << 7 * byte_index
        pending = pending[byte_values > 127]
        byte_index = byte_index + 1
    return numbers, np.searchsorted(starts, offsets)


def encode_sorted(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like ``encode``, but delta-encode each number after the first in its run."""
    run_starts = offsets[offsets < len(numbers)]
    deltas = np.diff(numbers, prepend=np.uint64(0))
    deltas[run_starts] = numbers[run_starts]
    return encode(deltas, offsets)


def decode_sorted(runs: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_sorted`` back into numbers and offsets."""
    deltas, offsets = decode(runs)
    prefix_sums = np.append(np.uint64(0), np.cumsum(deltas))
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )
