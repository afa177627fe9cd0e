"""Count and score the byte trigrams of words, hashed into a fixed number of buckets."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from riverledger.llm.kernels.texts import slice_batches, to_utf8_buffer

NUM_BUCKETS = 2**16

# Samples a task buffers before flushing its counts (64 MB), and the cell limit for each scoring matrix.
MAX_BUFFERED_SAMPLES = 128
BATCH_CELLS = 2**21

# Maps every non-letter ASCII byte to a space.
_BYTE_FOLDING_TABLE = np.array(
    [
        byte if byte > 127 or chr(byte) in string.ascii_letters else 32
        for byte in range(256)
    ],
    np.uint32,
)

# An odd multiplier with well-mixed bits: 2 ** 32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LogRatios(NamedTuple):
    """Sparse log ratios for one language: `seen` for its observed `buckets`, and `unseen` for all others."""

    buckets: np.ndarray
    seen: np.ndarray
    unseen: float


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket of the trigram centered on each byte (`NUM_BUCKETS` for non-letters) and the text offsets."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]", " "
    )
    data, bounds = to_utf8_buffer(
        pc.binary_join_element_wise(space, normalized, space, empty)
    )
    folded = _BYTE_FOLDING_TABLE[data]
    buckets = np.empty(len(folded), np.intp)
    buckets[1:-1] = (
        (folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]) * _HASH_MULTIPLIER
    ) >> 16
    np.putmask(buckets, folded == 32, NUM_BUCKETS)
    return buckets, bounds


def _iter_count_batches(totals: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for sample, counts in totals.items():
        buckets = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {
                "sample": np.full_like(buckets, sample),
                "bucket": buckets,
                "count": counts[buckets],
            }
        )


def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial trigram counts per `sample` and `bucket`, from texts labeled with their sample id."""
    totals: dict[int, np.ndarray] = {}
    for batch in slice_batches(batches):
        samples = batch["sample"].to_numpy()
        for sample in np.unique(samples):
            buckets, _ = _hash_trigrams(batch["text"].filter(samples == sample))
            totals[sample] = (
                totals.get(sample, 0)
                + np.bincount(buckets, minlength=NUM_BUCKETS)[:NUM_BUCKETS]
            )
            if len(totals) >= MAX_BUFFERED_SAMPLES:
                yield from _iter_count_batches(totals)
                totals = {}
    yield from _iter_count_batches(totals)


def _score_texts(
    batch: pa.RecordBatch, language_ratios: list[LogRatios]
) -> Iterator[pa.RecordBatch]:
    """Count trigrams once, then score each language using only the buckets it shares with the batch."""
    buckets, bounds = _hash_trigrams(batch["text"])
    is_present = np.bincount(buckets, minlength=NUM_BUCKETS + 1) > 0
    if (
        len(batch) > 1
        and len(batch) * max(is_present.sum(), len(language_ratios)) > BATCH_CELLS
    ):
        yield from _score_texts(batch.slice(0, len(batch) // 2), language_ratios)
        yield from _score_texts(batch.slice(len(batch) // 2), language_ratios)
        return
    bucket_to_row = np.cumsum(is_present) - 1
    flat_indices = (bucket_to_row * len(batch))[buckets] + np.repeat(
        np.arange(len(batch)), np.diff(bounds)
    )
    counts = (
        np.bincount(flat_indices, minlength=is_present.sum() * len(batch))
        .reshape(-1, len(batch))
        .astype(float)
    )
    n_trigrams = np.diff(bounds) - counts[bucket_to_row[NUM_BUCKETS]]
    scores = np.empty((len(batch), len(language_ratios)))
    for lang_index, ratios in enumerate(language_ratios):
        in_batch = is_present[ratios.buckets]
        deltas = ratios.seen[in_batch].astype(float) - ratios.unseen
        scores[:, lang_index] = (
            ratios.unseen * n_trigrams
            + deltas @ counts[bucket_to_row[ratios.buckets[in_batch]]]
        )
    offsets = np.arange(len(bounds), dtype=np.int32) * len(language_ratios)
    yield (
        batch.drop_columns(["text", "fold"])
        .append_column("n_trigrams", pa.array(n_trigrams.astype(np.int64)))
        .append_column("likelihoods", pa.ListArray.from_arrays(offsets, scores.ravel()))
    )


def score(
    batches: Iterable[pa.RecordBatch], log_ratios: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Replace `text` and `fold` with `n_trigrams` and `likelihoods`, the fold's `log_ratios` summed per language."""
    for batch in slice_batches(batches):
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds):
            yield from _score_texts(batch.filter(folds == fold), log_ratios.value[fold])
