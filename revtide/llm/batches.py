"""Helpers for processing a partition's texts as flat byte arrays, in chunks of bounded size."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

# Arrays derived from a chunk use about 20x its size in memory. A text larger than this gets its own chunk.
CHUNK_BYTES = 4 << 20

WHITESPACE = b" \t\n\x0b\x0c\r"


class TextBatch(NamedTuple):
    """Documents in one contiguous buffer. The text for ``keys[i]`` is ``data[offsets[i]:offsets[i + 1]]``."""

    keys: pa.Array
    data: bytes
    offsets: np.ndarray


def to_text_batch(batch: pa.RecordBatch) -> TextBatch:
    """Build a ``TextBatch`` from the ``key`` and binary ``text`` columns of a record batch."""
    data, offsets = flatten(batch["text"])
    return TextBatch(batch["key"], data.tobytes(), offsets)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[TextBatch]:
    """Yield all rows in order, in chunks of about ``max_bytes``. Rows are never split across chunks."""
    for batch in batches:
        _, offsets = flatten(batch["text"])
        start = 0
        while start < batch.num_rows:
            end = max(
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
                start + 1,
            )
            yield to_text_batch(batch.slice(start, end - start))
            start = end


def flatten(
    values: pa.Array | pa.ChunkedArray, dtype: str | np.dtype = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return binary values as one flat ``dtype`` array, plus each value's start offset and the final end offset."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def unflatten(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the slices of ``flat`` between consecutive offsets as binary values. Inverse of ``flatten``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert binary values to a list of ``bytes``. Going through NumPy is several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that belong to ``byte_set``."""
    return np.frombuffer(
        data.translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def split_words(texts: TextBatch, separators: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split all texts into ASCII-lowercased words. Return the words and each text's offset into them."""
    in_word = ~byte_mask(texts.data, separators)
    follows_boundary = np.append(True, ~in_word)
    follows_boundary[texts.offsets] = True
    is_word_start = in_word & follows_boundary[:-1]
    word_bytes = np.frombuffer(texts.data.lower().translate(None, separators), np.uint8)
    words = unflatten(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), texts.offsets)


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values in a sorted array."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finalizer, a bijection that distributes them uniformly."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def fixed_width_keys(values: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode each binary value's prefix and length as a ``width``-byte row of 64-bit words. Return keys and hashes.

    Keys are collision-free for values shorter than ``width``, and only an empty value has the all-zero key.
    """
    data, offsets = flatten(values)
    lengths = np.minimum(np.diff(offsets), width).astype(np.uint8)
    keys = sliding_window_view(np.pad(data, (0, width)), width)[offsets[:-1]]
    keys *= np.arange(width, dtype=np.uint8) < lengths[:, None]
    keys[:, -1] = lengths
    keys, hashes = keys.view(np.uint64), np.zeros(len(keys), np.uint64)
    for word in keys.T:
        hashes = mix64(hashes + word)
    return keys, hashes


def split_hash_ranges(
    sorted_hashes: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split sorted 64-bit hashes into ``count`` equal-width ranges. Return the non-empty ranges' IDs and offsets."""
    range_ids = (sorted_hashes >> 32) * count >> 32
    starts = np.flatnonzero(run_start_mask(range_ids))
    return range_ids[starts].astype(np.int32), np.append(starts, len(sorted_hashes))
