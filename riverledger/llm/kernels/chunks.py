"""Prefix-free parsing (Boucher et al., 2019): split texts into overlapping chunks at content-defined boundaries.

Each word in a chunk is followed by one marker: a period if punctuation, a line break or the end of the text
follows it, and a space otherwise.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riverledger.llm.kernels.texts import (
    strings_from_buffer,
    slice_batches,
    hash_strings,
    to_utf8_buffer,
    hash_windows,
)

SPACE, STOP = b" ."

# Maps each byte to its boundary marker, or to 0 if it is part of a word.
BOUNDARY_MARKERS = np.zeros(256, np.uint8)
BOUNDARY_MARKERS[list(b" \t")] = SPACE
BOUNDARY_MARKERS[list(b".,;:!?\n\v\f\r")] = STOP


def append_suffix(strings: pa.Array, suffix: str) -> pa.Array:
    """Append `suffix` to each string."""
    suffix, separator = (pa.scalar(text, pa.large_string()) for text in (suffix, ""))
    return pc.binary_join_element_wise(
        strings.cast(pa.large_string()), suffix, separator
    )


def _split_words_with_markers(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words, each with its trailing marker, and each text's offsets into that array."""
    data, bounds = to_utf8_buffer(append_suffix(pc.ascii_lower(texts), "."))
    markers = BOUNDARY_MARKERS[data]
    keep_mask = markers == 0
    word_ends = np.flatnonzero(keep_mask[:-1] & ~keep_mask[1:]) + 1
    word_before_stop = (
        np.searchsorted(word_ends, np.flatnonzero(markers == STOP), side="right") - 1
    )
    data = data.copy()
    data[word_ends], keep_mask[word_ends] = SPACE, True
    data[word_ends[word_before_stop[word_before_stop >= 0]]] = STOP
    return strings_from_buffer(
        data[keep_mask], np.append(0, np.flatnonzero(markers[keep_mask]) + 1)
    ), np.searchsorted(word_ends, bounds)


def parse(
    batches: Iterable[pa.RecordBatch], overlap: int, mean_words: int
) -> Iterator[pa.RecordBatch]:
    """Split (`lang`, `text`) rows into (`lang`, `chunk`, `owns`), where `owns` counts the leading words a chunk owns.

    About one in `mean_words` windows of `overlap` words is a trigger, based only on its hash. A trigger ends one chunk
    and starts the next, which owns it. A passage is therefore chunked the same wherever it appears, except at its ends.
    """
    for batch in slice_batches(batches):
        words, bounds = _split_words_with_markers(batch["text"])
        row_indices = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
        encoded_words = words.dictionary_encode()
        window_hashes = hash_windows(
            hash_strings(encoded_words.dictionary)[encoded_words.indices.to_numpy()],
            overlap,
        )
        triggers = np.flatnonzero((window_hashes >> 32) % mean_words == 0)
        triggers = triggers[
            row_indices[triggers] == row_indices[triggers + overlap - 1]
        ]
        split_points = np.union1d(bounds, triggers)
        starts = split_points[:-1]
        sizes = (
            np.minimum(split_points[1:] + overlap, bounds[row_indices[starts] + 1])
            - starts
        )
        chunk_offsets = np.append(0, np.cumsum(sizes))
        data, word_bounds = to_utf8_buffer(
            words.take(
                np.arange(chunk_offsets[-1])
                + np.repeat(starts - chunk_offsets[:-1], sizes)
            )
        )
        columns = [
            batch["lang"].take(row_indices[starts]),
            strings_from_buffer(data, word_bounds[chunk_offsets]).cast(pa.string()),
            np.diff(split_points),
        ]
        yield pa.record_batch(columns, ["lang", "chunk", "owns"])
