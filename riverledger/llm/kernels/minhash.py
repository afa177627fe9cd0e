"""Compute word-shingle sets and their b-bit MinHash signatures (Li and König, 2010)."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riverledger.llm.kernels.texts import (
    find_run_bounds,
    slice_batches,
    hash_strings,
    to_utf8_buffer,
    hash_windows,
)

# Number of shingles permuted at a time, chosen so that the products fit in the CPU cache.
_STEP = 1024


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes. A text under `width` words is a single shingle."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    hashes = hash_strings(words.dictionary)[words.indices.to_numpy()]
    row_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    for start, end in pairwise(np.searchsorted(row_indices, np.arange(len(texts) + 1))):
        shingles = np.sort(hash_windows(hashes[start:end], min(width, end - start)))
        yield shingles[find_run_bounds(shingles)[:-1]]


def sketch(
    batches: Iterable[pa.RecordBatch],
    width: int,
    symbols: int,
    bits: int,
    with_sets: bool,
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with `n_shingles`, `signature` and either the `shingles` or their 128-bit `fingerprint`.

    A signature has `symbols` two-byte values, each the low `bits` bits of the minimum hash under one permutation.
    """
    multipliers = np.array(
        [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(symbols)], np.uint32
    )

    def compute_signature(shingles: np.ndarray) -> bytes:
        values = (shingles >> 32).astype(np.uint32)
        minima = np.full(symbols, 2**32 - 1, np.uint32)
        for start in range(0, len(values), _STEP):
            np.minimum(
                minima,
                np.multiply.outer(multipliers, values[start : start + _STEP]).min(
                    axis=1
                ),
                out=minima,
            )
        return (minima & (2**bits - 1)).astype(np.uint16).tobytes()

    for batch in slice_batches(batches):
        shingle_sets = list(iter_shingle_sets(batch["text"], width))
        column, encode = (
            ("shingles", np.ndarray.tobytes)
            if with_sets
            else ("fingerprint", xxhash.xxh3_128_digest)
        )
        yield (
            batch.drop_columns("text")
            .append_column("n_shingles", pa.array(map(len, shingle_sets), pa.int64()))
            .append_column(
                "signature", pa.array(map(compute_signature, shingle_sets), pa.binary())
            )
            .append_column(column, pa.array(map(encode, shingle_sets), pa.binary()))
        )


def postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode the packed `shingles` column from `sketch` into one row per `shingle`."""
    for batch in filter(len, batches):
        data, offsets = to_utf8_buffer(batch["shingles"])
        row_indices = np.repeat(np.arange(len(batch)), np.diff(offsets) // 8)
        yield batch.drop_columns("shingles").take(row_indices).append_column(
            "shingle", pa.array(data.view(np.int64))
        )
