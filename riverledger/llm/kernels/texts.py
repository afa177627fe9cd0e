"""Utilities for slicing Arrow text columns and converting them to NumPy byte buffers and hashes."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Kernels use tens of bytes of memory per byte of text, so they process batches in slices of about this size.
SLICE_BYTES = 2**20

# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the end index of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `SLICE_BYTES` of text. A single longer text is never split."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(find_run_bounds(cumulative_bytes // SLICE_BYTES)):
            yield batch.slice(start, end - start)
    # The Python worker outlives the task, so Arrow's memory pool would otherwise retain the kernel's peak allocation.
    pa.default_memory_pool().release_unused()


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def strings_from_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an array of the strings between consecutive `bounds`, without copying `data`."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a polynomial hash of each sliding window of `width` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:n_windows].copy()
    for offset in range(1, width):
        windows *= _HASH_MULTIPLIER
        windows += hashes[offset : offset + n_windows]
    return windows


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, origins: np.ndarray
) -> np.ndarray:
    """Hash each span `hashes[start:end]` relative to its origin. Prefix sums make the cost per span constant."""
    powers = np.cumprod(np.full(len(hashes), _HASH_MULTIPLIER))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(int(_HASH_MULTIPLIER), -1, 2**64), np.uint64)
    )
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[origins]
